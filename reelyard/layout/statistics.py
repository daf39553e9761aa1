"""Collect and read catalog statistics for Spark's cost-based optimizer (CBO).

`ANALYZE TABLE` stores a table's size and row count, and each column's min/max, null count, distinct
count and histogram. With CBO enabled, Spark uses them to estimate filter and join cardinalities,
so it can reorder joins and broadcast a filtered table at planning time.
"""

import dataclasses
import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelyard.concurrency import map_concurrently
from reelyard.layout.entries import Entry
from reelyard.operators.frames import literal_frame
from reelyard.schema import MOMENT, TEXT
from reelyard.session import clone_session

STATISTICS_TABLE = "optimizer_statistics"

# Histograms are equi-height, so with this many bins their boundaries are the percentiles.
HISTOGRAM_BINS = 100

CBO_CONF = {
    "spark.sql.cbo.enabled": "true",
    "spark.sql.cbo.joinReorder.enabled": "true",
}

_ANALYZE_CONF = {
    "spark.sql.statistics.histogram.enabled": "true",
    "spark.sql.statistics.histogram.numBins": str(HISTOGRAM_BINS),
    "spark.sql.statistics.percentile.accuracy": "10000",
}
_STATISTICS_SCHEMA = (
    "table_name string, column_name string, data_type string, table_bytes bigint, row_count bigint,"
    " null_count bigint, distinct_estimate bigint, boundaries array<double>"
)
_HISTOGRAM_BIN_PATTERN = re.compile(r"lower_bound: (\S+), upper_bound: (\S+),")


def collect_statistics(spark: SparkSession, entries: Mapping[str, Entry]) -> DataFrame:
    """Analyze the entries that have no statistics yet, and return catalog statistics per column.

    `boundaries` holds the histogram bin edges. It is empty for string and all-null columns.
    """
    session = clone_session(spark, _ANALYZE_CONF)
    stats = map_concurrently(
        spark, lambda name: _collect_table_statistics(session, entries[name]), entries
    )
    return literal_frame(
        spark, (row for rows in stats.values() for row in rows), _STATISTICS_SCHEMA
    )


def compute_percentiles(statistics: DataFrame) -> DataFrame:
    """Return percentiles 0 to 100 of each numeric and timestamp column in `statistics`.

    Timestamps are in epoch microseconds. A frequent value spans several consecutive percentiles.
    """
    return (
        statistics.where(f"data_type <> '{TEXT.simpleString()}'")
        .selectExpr("*", f"explode(sequence(0, {HISTOGRAM_BINS})) AS percentile_no")
        .selectExpr(
            "table_name",
            "column_name",
            "percentile_no",
            "row_count - null_count AS value_count",
            "get(boundaries, percentile_no) AS boundary_value",
        )
    )


def _collect_table_statistics(session: SparkSession, entry: Entry) -> list[tuple]:
    """Return one row of statistics per column of a table.

    Timestamp columns are analyzed under a second catalog entry for the same files, because Spark
    4.1's CBO fails on any comparison of a TIMESTAMP_NTZ column that has statistics.
    """
    table = entry.of
    ts_columns = [field.name for field in table.fields if field.type == MOMENT]
    column_stats = _analyze_columns(
        session, entry, [c for c in table.columns if c not in ts_columns]
    )
    if ts_columns:
        ts_entry = dataclasses.replace(
            entry, of=dataclasses.replace(table, name=f"{table.name}_times")
        )
        column_stats |= _analyze_columns(session, ts_entry, ts_columns)
    table_info = json.loads(
        session.sql(f"DESCRIBE EXTENDED {entry.table} AS JSON").collect()[0][0]
    )
    return [
        (
            table.name,
            column.name,
            column.type.simpleString(),
            table_info["statistics"]["size_in_bytes"],
            table_info["statistics"]["num_rows"],
            int(column_stats[column.name]["num_nulls"]),
            int(column_stats[column.name]["distinct_count"]),
            _parse_histogram_boundaries(column_stats[column.name]),
        )
        for column in table.fields
    ]


def _analyze_columns(
    session: SparkSession, entry: Entry, columns: Sequence[str]
) -> dict[str, dict]:
    def describe(column: str) -> dict[str, str]:
        return dict(session.sql(f"DESCRIBE EXTENDED {entry.table} {column}").collect())

    entry.declared()
    if describe(columns[0])["num_nulls"] == "NULL":
        column_list = ", ".join(columns)
        session.sql(
            f"ANALYZE TABLE {entry.table} COMPUTE STATISTICS FOR COLUMNS {column_list}"
        )
        entry.spark.catalog.refreshTable(entry.table)
    return {column: describe(column) for column in columns}


def _parse_histogram_boundaries(stats: Mapping[str, str]) -> list[float]:
    bins = [
        _HISTOGRAM_BIN_PATTERN.match(text)
        for name, text in stats.items()
        if name.startswith("bin_")
    ]
    return [float(match[1]) for match in bins[:1]] + [float(match[2]) for match in bins]
