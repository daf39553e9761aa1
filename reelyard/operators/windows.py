"""Window functions for groups that may be too large for one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, row_number

# A single task can comfortably process a group, or a chunk of one, with up to this many rows.
STRETCH_ROWS = 65_536

# SQL that combines the running aggregate within a chunk with the aggregate of preceding chunks.
_COMBINE = {
    "sum": "coalesce(_within + _carried, _within, _carried)",
    "min": "least(_within, _carried)",
    "max": "greatest(_within, _carried)",
}


def id_chunk_sql(column: str) -> str:
    """Build the SQL that assigns consecutive numbers to chunks of `STRETCH_ROWS` rows."""
    return f"{column} DIV {STRETCH_ROWS}"


def add_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Literal["sum", "min", "max"],
    value: str,
    *,
    by: Sequence[str],
    order_by: Sequence[str],
    stretch: str | None,
    backwards: bool = False,
) -> DataFrame:
    """Add column `name`: the running sum, min or max of `value` per group, including the current row.

    A plain window sends each group to one task. To avoid skew, `stretch`, an SQL expression that is
    non-decreasing along `order_by`, splits the group into chunks that are aggregated separately. A
    second window over the chunk totals supplies the aggregate of the preceding chunks. Pass
    `stretch=None` only if all groups have been measured to be small.

    The `by` columns and `stretch` must not be null. `backwards` reverses the sort order.
    """
    sort_order = desc if backwards else asc

    def running_agg(
        expr: str,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        frame_end: int,
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(sort_order, order_cols)
        )
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return F.expr(f"{agg_func}({expr})").over(frame)

    if stretch is None:
        return rows.withColumn(name, running_agg(value, by, order_by, frame_end=0))
    chunk_keys = [*by, "_stretch"]
    chunked = rows.withColumn("_stretch", F.expr(stretch))
    preceding_totals = (
        chunked.groupBy(*chunk_keys)
        .agg(F.expr(f"{agg_func}({value}) AS _total"))
        .select(
            *chunk_keys,
            running_agg("_total", by, ["_stretch"], frame_end=-1).alias("_carried"),
        )
        .where("_carried IS NOT NULL")
    )
    return (
        chunked.withColumn(
            "_within", running_agg(value, chunk_keys, order_by, frame_end=0)
        )
        .join(preceding_totals, chunk_keys, "left")
        .selectExpr(*rows.columns, f"{_COMBINE[agg_func]} AS {name}")
    )


def top_per_group(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str | Column], keep: int
) -> DataFrame:
    """Return the first `keep` rows of each group, with their 1-based rank as `rank_no`.

    Spark applies the limit in every input partition before the shuffle, so a hot group sends at
    most `keep` rows per partition to the task that ranks it.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank_no", rank).where(f"rank_no <= {keep}")
