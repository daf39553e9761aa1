"""Test that shard sizes follow their weights and that tree changes cause minimal data movement."""

import math
import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from reelyard.llm.jobs import shard_placement
from reelyard.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    get_shard_id,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, write
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, bag, settings

NUM_ROWS = 40_000


def _count_shard_moves(spark, old_tree, new_tree):
    assignments_df = spark.range(NUM_ROWS).select(
        get_shard_id(col("id"), old_tree), get_shard_id(col("id"), new_tree)
    )
    return Counter(map(tuple, assignments_df.toDF("before", "after").collect()))


def _expected_shard(doc_id, num_shards):
    """Return a key's shard by applying weighted rendezvous hashing at each level of the tree."""
    seed = xxh64_intdigest(
        xxh64_intdigest(str(doc_id).encode(), 42).to_bytes(8, "little"), 42
    )
    paths = [
        (shard.region, shard.rack, str(shard.number))
        for shard in build_uniform_tree(num_shards)
    ]
    for depth in (1, 2, 3):
        weights = Counter(path[:depth] for path in paths)
        hashes = {
            child: xxh64_intdigest("/".join(child).encode(), seed) >> 12
            for child in weights
        }
        scores = {
            child: -math.log((hashes[child] + 0.5) / 2**52) / weights[child]
            for child in hashes
        }
        paths = [path for path in paths if path[:depth] == min(scores, key=scores.get)]
    return int(paths[0][2])


def test_job_matches_reference_tree_traversal(spark, tmp_path):
    rows = [(n * 2**30, EDGE_CASE_TEXTS[n % 6]) for n in range(-50, 250)]
    expected, sizes = [], Counter()
    for doc_id, text in rows:
        data = (text or "").encode()
        shard = _expected_shard(doc_id, 8)
        placement = (shard, sizes[shard], _expected_shard(doc_id, 9))
        expected.append((doc_id, len(data) + 1, zlib.crc32(data), "key", *placement))
        sizes[shard] += 1
    source = write(tmp_path, documents=documents(spark, rows))
    assert bag(shard_placement(spark, source)) == bag(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number) for shard in build_uniform_tree(7)]
    sizes = {
        shard: row_count
        for (shard, _), row_count in _count_shard_moves(spark, tree, tree).items()
    }
    assert sizes == {n: pytest.approx(NUM_ROWS * n / 21, rel=0.08) for n in range(1, 7)}


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved = {
        k: n
        for k, n in _count_shard_moves(
            spark, build_uniform_tree(8), build_uniform_tree(9)
        ).items()
        if k[0] != k[1]
    }
    assert moved.keys() == {(shard, 8) for shard in range(8)}
    assert sum(moved.values()) == pytest.approx(NUM_ROWS / 9, rel=0.05)


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    first, second, *others = tree = build_uniform_tree(8)
    reweighted_tree = [
        *reversed(others),
        replace(first, weight=1.5),
        replace(second, weight=0.5),
    ]
    assert [
        move
        for move in _count_shard_moves(spark, tree, reweighted_tree)
        if move[0] != move[1]
    ] == [(1, 0)]


def test_slots_are_contiguous_and_written_shards_match_assignment(spark, tmp_path):
    rows = [(n, EDGE_CASE_TEXTS[n % 6]) for n in range(200)] + [
        (7, "x" * 10**6),
        (None, "a"),
    ] * 3
    docs = documents(spark, rows).withColumn("shard", lit("old"))
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assigned_df = assign_shards(docs, build_uniform_tree(8))
        assert bag(assigned_df.drop("shard", "slot")) == bag(docs.drop("shard"))
    sizes = Counter(row.shard for row in assigned_df.collect())
    assert bag(assigned_df["shard", "slot"]) == bag(
        (s, n) for s in sizes for n in range(sizes[s])
    )
    write_shards(docs, build_uniform_tree(8), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert bag(written_df["doc_id", "text", "shard"]) == bag(
        assigned_df["doc_id", "text", "shard"]
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "r", "k", -1)], [Shard(0, "r", "k")] * 2]
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError):
        get_shard_id(col("id"), tree)
