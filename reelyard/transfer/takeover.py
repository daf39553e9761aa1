"""Load a dump with full validation, and trace each rejected row to its INSERT statement."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from reelyard.concurrency import map_concurrently
from reelyard.operators.frames import union_all
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import checkpoint, save
from reelyard.operators.matching import prefiltered_join
from reelyard.plans.loading import quarantine_of, overwrite_with_valid_rows
from reelyard.quality.screening import REJECTION_REASONS
from reelyard.schema import TABLES
from reelyard.sources.store import Draft
from reelyard.transfer.restore import DumpReader


def load_dump(draft: Draft, path: str, names: Mapping[str, str]) -> DataFrame:
    """Overwrite the ten tables with the dump's valid rows, and quarantine the rest.

    Returns one row per INSERT statement, with its row counts by validation result.
    """
    dump = DumpReader(draft.spark, path, names, numbered=True)
    staged = map_concurrently(
        draft.spark, lambda name: save(dump.rows(name), as_table=True), TABLES
    )
    dump.check_manifest({name: saved.count for name, saved in staged.items()})
    source_tables = {name: saved.rows for name, saved in staged.items()}
    overwrite_with_valid_rows(
        draft, source_tables, partial(_map_rejections_to_statements, dump=dump)
    )
    draft.next_ids.update(dump.next_ids)

    statements = union_all(
        dump.statement_nos(saved.rows).select(
            "statement_no",
            lit(names.get(name, name)).alias("dump_table"),
            lit(name).alias("table_name"),
        )
        for name, saved in staged.items()
    )
    rejected = (
        draft[quarantine_of(name)]["statement_no", "verdict", "copies"]
        for name in TABLES
    )
    return _build_statement_report(statements, union_all(rejected))


def _map_rejections_to_statements(
    rejected: DataFrame, dumped: DataFrame, dump: DumpReader
) -> DataFrame:
    """Attribute each rejected row's rejection reasons to the statements in which the row occurs.

    `dumped` must include every occurrence of those rows, each with its `line`. Among valid
    occurrences, all but the first in the dump are duplicates.
    """
    row = struct(*dumped.drop("line").columns).alias("row")
    rejections = save(
        rejected.groupBy(row).agg(
            expr("sum(copies) AS rejections"),
            expr("max(nullif(verdict, 'duplicate')) fault"),
        )
    )
    lines = dumped.select(row, "line")
    occurrences = dump.with_statement_no(prefiltered_join(lines, rejections, "row"))
    counts_by_statement = checkpoint(
        occurrences.groupBy(*occurrences.columns).agg(expr("count(*) AS here"))
    )
    row_stats = counts_by_statement.groupBy("row").agg(
        expr("min(statement_no) AS first"), expr("sum(here) AS total")
    )
    has_first_valid = "statement_no = first AND NOT fault <=> 'invalid'"
    return (
        skew_join(counts_by_statement, row_stats, "row")
        .withColumn("leading", expr(has_first_valid).cast("long"))
        .selectExpr(
            "row.*",
            """stack(2, coalesce(fault, IF(rejections = total, 'duplicate', NULL)), leading,
                        IF(fault = 'invalid', fault, 'duplicate'), here - leading)
               AS (verdict, copies)""",
            "statement_no",
        )
        .where("verdict IS NOT NULL AND copies > 0")
    )


def _build_statement_report(statements: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count rows per statement. A multi-table insert is listed under its first table by name."""
    count_columns = {reason: f"{reason}_rows" for reason in REJECTION_REASONS}
    row_counts = statements.groupBy("statement_no").agg(
        expr("min_by(dump_table, table_name) AS dump_table"),
        expr("min(table_name) AS table_name"),
        expr("count(*) AS row_count"),
    )
    rejection_counts = rejected.groupBy("statement_no").agg(
        *(
            expr(f"sum(IF(verdict = '{reason}', copies, 0)) AS {name}")
            for reason, name in count_columns.items()
        )
    )
    report = join_aggregates(
        row_counts, "statement_no", rejection_counts, zero=list(count_columns.values())
    )
    return report.withColumn(
        "loaded_rows", expr(" - ".join(["row_count", *count_columns.values()]))
    )
