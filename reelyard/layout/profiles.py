"""Data profiling statistics for choosing a storage layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelyard.functions.numbers import SKETCH_BITS
from reelyard.operators.frames import union_all
from reelyard.operators.numbering import number_rows
from reelyard.quality.parents import count_foreign_key_references
from reelyard.schema import TABLES, TEXT, Field

VALUE_FILES = "value_files"


def compute_value_scatter(
    df: DataFrame, key: str, columns: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Compute the share of rows and key-ordered blocks for each value of the given string columns.

    A rare value that appears in most blocks gains nothing from data skipping and needs a dedicated
    layout.
    """
    ordered = number_rows(df.select(key, *columns), [key], "place", start=0)
    num_blocks = -(-ordered.count // rows_per_block)
    return (
        ordered.rows.withColumn("block", expr(f"place DIV {rows_per_block}"))
        .unpivot("block", list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT block) AS blocks_touched"),
        )
        .selectExpr(
            "column_name",
            "column_value",
            "row_count",
            f"row_count / {ordered.count} AS row_share",
            "blocks_touched",
            f"blocks_touched / {num_blocks} AS block_share",
        )
    )


def with_file(scanned: DataFrame) -> DataFrame:
    """Preserve each row's source file path through joins and unions, for use by `value_files`."""
    return scanned.selectExpr(
        "*", "named_struct('file_path', _metadata.file_path) AS _metadata"
    )


def value_files(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the share of rows and physical files for each value of the given columns.

    A filter on a value that appears in nearly all files cannot skip them, however rare the value.
    """
    num_files = len(df.inputFiles())
    file_path = F.col("_metadata.file_path") if num_files else lit(None)
    string_columns = (F.col(col).cast("string") for col in columns)
    return (
        df.select(file_path.alias("_file"), *string_columns)
        .unpivot("_file", list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT _file) AS files_touched"),
        )
        .selectExpr(
            "column_name",
            "column_value",
            "row_count",
            f"row_count / {df.count()} AS row_share",
            "files_touched",
            f"files_touched / {max(num_files, 1)} AS file_share",
        )
    )


def hot_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct id count and most frequent id of each foreign key in use.

    Averages hide skew: a single movie or account can slow down a join or inflate a bucket.
    """
    return (
        count_foreign_key_references(tables, TABLES.values())
        .groupBy("rule_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("count(*) AS distinct_ids"),
            expr("min(struct(-count, id)).id AS hottest_id"),
            expr("max(count) AS hottest_rows"),
            expr("max(count) / sum(count) AS hottest_share"),
        )
    )


def column_statistics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, max length and distinct estimate in one scan."""

    def build_stats_expr(column: Field) -> str:
        name = column.name
        max_length = (
            f"max(length({name}))" if column.type == TEXT else "CAST(NULL AS INT)"
        )
        # Hash first so the sketch accepts timestamps and does not skip empty strings.
        sketch = f"hll_sketch_agg(nvl2({name}, xxhash64({name}), NULL), {SKETCH_BITS})"
        return f"""struct('{name}' AS column_name, count(*) AS row_count,
                          count(*) - count({name}) AS null_count, {max_length} AS max_length,
                          hll_sketch_estimate({sketch}) AS distinct_estimate)"""

    return union_all(
        tables[name]
        .selectExpr(
            f"array({', '.join(map(build_stats_expr, table.fields))}) AS columns"
        )
        .selectExpr(f"'{name}' AS table_name", "inline(columns)")
        for name, table in TABLES.items()
    )
