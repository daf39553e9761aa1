"""Test that the integrity report scans each table once."""

from reelyard import open_tables
from reelyard.quality.report import build_integrity_report
from reelyard.schema import TABLES
from tests.messy import generate_messy_tables
from tests.support import bag, plan_metrics


def test_report_scans_each_table_once_and_supports_table_subset(spark, messy):
    tables = open_tables(spark, messy)
    input_rows = generate_messy_tables()
    full_report_df = build_integrity_report(tables)
    scan_row_counts = plan_metrics(full_report_df, "Scan parquet", "numOutputRows")
    assert sorted(scan_row_counts) == sorted(len(input_rows[name]) for name in TABLES)
    table_subset = ["movie_comments", "genres"]
    expected = (
        row for row in full_report_df.collect() if row.table_name in table_subset
    )
    assert bag(build_integrity_report(tables, table_subset)) == bag(expected)
