"""Assign consecutive row numbers across a table without moving it to a single partition."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, spark_partition_id, when

from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.windows import STRETCH_ROWS
from reelyard.session import shuffle_partitions

# `monotonically_increasing_id` stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
_PARTITION = f"CAST(shiftright(_position, {_ROW_BITS}) AS INT)"
_ROW_IN_PARTITION = f"(_position & {2**_ROW_BITS - 1})"


def number_rows(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    start: int = 1,
    count: int | None = None,
    columns: Sequence[str] = ("*",),
    **metrics: str,
) -> Saved:
    """Add a gapless row number column `name`, counting from `start` in the given order.

    The rows are range-partitioned, sorted and materialized. Each partition is then offset by the
    sizes of the preceding ones, so only one count per partition is collected. `order_by` must break
    all ties between non-identical rows. The result stays sorted within and across partitions.

    Materialized input whose `count` is given and fits in one task is sorted without a shuffle.
    `columns` lists the SQL expressions to save for each sorted row, and `metrics` are evaluated on
    that projection. An extra metric, `range_starts`, holds the first number of each partition.
    """
    if count is not None and count <= STRETCH_ROWS:
        sorted_df = rows.coalesce(1).sortWithinPartitions(*order_by)
    else:
        sorted_df = rows.orderBy(*order_by)
    saved = save(
        sorted_df.selectExpr(*columns, "monotonically_increasing_id() AS _position"),
        last_partition=f"coalesce(max({_PARTITION}), 0)",
        **metrics,
    )
    last_partition = saved.metrics.pop("last_partition")
    partition_sizes = (
        dict(saved.rows.groupBy(expr(_PARTITION)).count().collect())
        if last_partition
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(partition, 0) for partition in range(last_partition)),
            initial=start,
        )
    )
    saved.metrics["range_starts"] = offsets
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[{_PARTITION}]"
    numbered = saved.rows.withColumn(name, expr(f"{offset_sql} + {_ROW_IN_PARTITION}"))
    return replace(saved, rows=numbered.drop("_position"))


def add_conditional_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    counters: Mapping[str, tuple[str, int]],
    count: int,
) -> Saved:
    """Add several gapless row numbers in one ordered pass over at most `count` materialized rows.

    `counters` maps each output column to a SQL condition selecting the rows to number and a start
    value. Other rows get null. The result's `metrics` hold the count of numbered rows per column.
    """
    num_partitions = (
        1 if count <= STRETCH_ROWS else shuffle_partitions(rows.sparkSession)
    )
    if num_partitions == 1:
        partitioned = rows.coalesce(1).withColumn("_range", spark_partition_id())
    else:
        partitioned = rows.repartitionByRange(num_partitions, *order_by)
        partitioned = partitioned.withColumn(
            "_range", spark_partition_id()
        ).repartitionById(num_partitions, "_range")
    window = Window.partitionBy("_range").orderBy(*order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    local_indexes = {
        name: when(expr(condition), count_if(expr(condition)).over(preceding_rows))
        for name, (condition, _) in counters.items()
    }
    saved = save(
        partitioned.withColumns(local_indexes),
        **{name: f"count({name})" for name in counters},
    )
    counts_df = saved.rows.groupBy("_range").agg(
        *(F.count(name).alias(name) for name in counters)
    )
    partition_counts = (
        {row["_range"]: row for row in counts_df.collect()}
        if num_partitions > 1
        else {}
    )
    row_numbers = {}
    for name, (_, start) in counters.items():
        preceding_counts = (
            partition_counts[i][name] if i in partition_counts else 0
            for i in range(num_partitions - 1)
        )
        offsets_sql = ", ".join(
            f"{offset}L" for offset in accumulate(preceding_counts, initial=start)
        )
        row_numbers[name] = expr(f"array({offsets_sql})[_range] + {name}")
    return replace(saved, rows=saved.rows.withColumns(row_numbers).drop("_range"))


def add_group_row_numbers(
    rows: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> Saved:
    """Add a 1-based row number (`place`) and the group size (`length`), for groups of any size."""
    numbered = number_rows(rows, [group_col, *order_by], "_number").rows
    group_stats = save(numbered.groupBy(group_col).agg(F.min("_number"), F.count("*")))
    joined = skew_join(
        numbered, group_stats.lookup.toDF(group_col, "_first", "length"), group_col
    )
    return save(
        joined.selectExpr(*rows.columns, "_number - _first + 1 AS place", "length")
    )
