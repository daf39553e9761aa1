"""Shard assignment by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential waiting time from a hash of the key and the child's
name, with its weight as the rate, and the smallest draw is selected (CRUSH's straw2 algorithm).
Draws are independent of the other children. When a weight changes, rows therefore move only into
or out of the subtrees that contain it, and adding a shard in a new region moves rows only to that
shard.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from reelyard.llm.columns import large_literal
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import save
from reelyard.operators.numbering import number_rows

_FRACTION_BITS = 52


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. A rack's or region's weight is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions sequentially."""
    return [
        Shard(
            n,
            f"region-{n // (shards_per_rack * racks_per_region)}",
            f"rack-{n // shards_per_rack}",
        )
        for n in range(num_shards)
    ]


def get_shard_id(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for `key`, at the cost of one hash per child of each visited node.

    Keys are cast to strings before hashing, so their type does not matter. Equal keys map to the
    same shard, as do all nulls. Shards with weight 0 receive no rows.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique")
    weights = [shard.weight for shard in tree]
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite, not negative, and not all zero")
    key_hash = xxhash64(key.cast("string"))
    node = lit(0)
    for level in _get_tree_levels([shard for shard in tree if shard.weight]):
        children = large_literal(
            level, "array<array<struct<name:string,weight:double,node:int>>>"
        )
        node = _select_child_by_hash(key_hash, children[node])
    return node


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, its contiguous zero-based index in the shard by key order.

    Existing columns with those names are replaced. Null keys sort first, and rows with equal keys
    get adjacent slots. Slots are numbered per key range, so no single task has to process an entire
    shard. Texts of any length are passed through unchanged, and empty input gives empty output.
    """
    packed_df = df.select(
        get_shard_id(df[key], tree).alias("shard"),
        df[key].alias("key"),
        struct(*(f"`{name}`" for name in df.drop("shard", "slot").columns)).alias(
            "row"
        ),
    )
    numbered_df = number_rows(packed_df, ["shard", "key"], "number").rows
    shard_offsets = save(
        numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
    )
    return skew_join(numbered_df, shard_offsets.lookup, "shard").selectExpr(
        "row.*", "shard", "number - first AS slot"
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], output_dir: str, key: str = "doc_id"
) -> None:
    """Write Parquet files sorted by `key` to a new directory, partitioned as `shard=N`."""
    sharded_df = df.withColumn("shard", get_shard_id(df[key], tree))
    sharded_df.orderBy("shard", key).write.partitionBy("shard").parquet(output_dir)


def _get_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the nodes of the region, rack and shard levels, each grouped by parent node."""
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        children: dict[tuple, dict] = {}
        for shard in tree:
            path = (shard.region, shard.rack, str(shard.number))[:depth]
            node = shard.number if depth == 3 else len(children)
            child = children.setdefault(
                path, {"name": "/".join(path), "weight": 0, "node": node}
            )
            child["weight"] += shard.weight
        levels.append([[] for _ in parents])
        for path, child in children.items():
            levels[-1][parents[path[:-1]]].append(child)
        parents = {path: child["node"] for path, child in children.items()}
    return levels


def _select_child_by_hash(key_hash: Column, children: Column) -> Column:
    def draw_wait_time(child: Column) -> Column:
        bits = shiftrightunsigned(
            xxhash64(key_hash, child["name"]), 64 - _FRACTION_BITS
        )
        wait_time = -log((bits + 0.5) / 2**_FRACTION_BITS) / child["weight"]
        return struct(wait_time.alias("wait"), child["node"].alias("node"))

    return array_min(transform(children, draw_wait_time))["node"]
