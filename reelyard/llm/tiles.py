"""Tiled pairwise comparison within groups, keeping task size bounded even for very large groups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, struct

from reelyard.llm.memory import release_python_memory
from reelyard.operators.joins import skew_join

# Comparing a tile uses many times its size in memory, which is worth releasing from this size up.
_LARGE_TILE_BYTES = 512 << 10


def plan_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition each group of `members` (`group`, `node`, `label`, `weight`) into parts.

    Nodes with the same label do not need to be compared. Groups with a single label are therefore
    dropped, and the parts of a group's highest-weight label are compared only with the other parts.
    A million duplicates with a few outliers thus cost a million comparisons per outlier and none
    between the duplicates.
    """
    label_weights = members.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    group_plans = (
        label_weights.groupBy("group")
        .agg(
            F.sum("weight").alias("total"),
            F.max(struct("weight", "label")).alias("main"),
        )
        .where("total > main.weight")
        .selectExpr(
            "group",
            f"IF(total > {capacity}, main.label, NULL) AS main_label",
            f"int(ceil((total - main.weight) / {capacity})) AS mixed_parts",
            f"IF(total > {capacity}, int(ceil(main.weight / {capacity})), 0) AS main_parts",
        )
    )
    part_expr = """IF(label <=> main_label,
                 mixed_parts + pmod(xxhash64(node), main_parts),
                 pmod(xxhash64(node), mixed_parts))"""
    return skew_join(members, group_plans, "group").selectExpr(
        *members.drop("weight").columns,
        f"int({part_expr}) AS part",
        "mixed_parts + IF(label <=> main_label, 0, main_parts) AS partners",
    )


def compare_in_tiles(
    planned: DataFrame,
    compare: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
    columns: str,
) -> DataFrame:
    """Call `compare` on each planned pair of parts, with their rows and each part's row indices."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        part_ids = tile["part"].to_numpy()
        side_indices = (
            np.flatnonzero(part_ids == tile[side][0].as_py())
            for side in ("low", "high")
        )
        result = compare(tile, *side_indices)
        if tile.nbytes >= _LARGE_TILE_BYTES:
            release_python_memory()
        return result

    return (
        planned.withColumn("partner", expr("explode(sequence(0, partners - 1))"))
        .withColumns(
            {"low": least("part", "partner"), "high": greatest("part", "partner")}
        )
        .drop("partner", "partners")
        .groupBy("group", "low", "high")
        .applyInArrow(compare_tile, columns)
    )
