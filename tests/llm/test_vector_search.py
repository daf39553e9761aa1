"""Tests that k-d tree search returns the exact top k, including ties, for any partitioning."""

import math

import numpy as np
import pytest

from reelyard.llm.kd_tree import METRICS, KDTree
from reelyard.llm.vector_search import quantise, top_k
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import add_conflicting_columns
from tests.llm.plain_lloyd import integers
from tests.support import bag


def _brute_force(points, query_id, k, metric):
    scores = points @ points[query_id]
    scores = (
        scores
        if metric == "inner_product"
        else -((points - points[query_id]) ** 2).sum(axis=1)
    )
    neighbours = sorted(
        (-int(score), n) for n, score in enumerate(scores) if n != query_id
    )[:k]
    return [
        (query_id, rank, n, -score) for rank, (score, n) in enumerate(neighbours, 1)
    ]


@pytest.mark.parametrize("metric", METRICS)
def test_top_k_is_exact_across_shards_and_blocks_with_duplicate_vectors(spark, metric):
    points = np.random.default_rng(1).integers(-4, 5, (600, 5))
    points[::3] = points[0]
    vectors_df = literal_frame(
        spark, enumerate(points.tolist()), "vec_id bigint, vector array<bigint>"
    )
    result_df = top_k(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        7,
        metric,
        shard_rows=90,
        block_rows=8,
    )
    expected = (
        row for q in range(0, 600, 20) for row in _brute_force(points, q, 7, metric)
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize("metric", METRICS)
def test_search_is_exact_and_prunes_most_leaves(metric):
    points = np.random.default_rng(2).integers(-30, 30, (8192, 3))
    points[::3] = 29
    tree = KDTree(np.arange(len(points)), points, leaf_size=16)
    for query_id in range(20):
        ids, _ = tree.search(points[query_id], 5, METRICS[metric], skip_id=query_id)
        assert ids.tolist() == [
            row[2] for row in _brute_force(points, query_id, 5, metric)
        ]
    assert tree.leaves_read < 20 * 15
    leaves_read_before = tree.leaves_read
    assert not len(tree.search(points[1], 5, METRICS[metric], bar=(10**6, 0))[0])
    assert tree.leaves_read == leaves_read_before


def test_drops_invalid_vectors_and_pads_short_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
    ]
    invalid_rows = [(4, None), (5, [None, 1.0]), (6, [math.nan]), (7, [math.inf])]
    invalid_rows += [(None, [1.0])]
    embeddings_df = literal_frame(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = quantise(add_conflicting_columns(embeddings_df))
    result_df = top_k(vectors_df, vectors_df.where("vec_id % 4 = 0"))
    assert bag(result_df) == bag(
        [(0, 1, 1, 1024 * 512), (0, 2, 2, 0), (0, 3, 3, -1024)]
    )


def _make_quantised_vectors(spark, vectors):
    return quantise(
        literal_frame(
            spark, enumerate(vectors), "vec_id bigint, embedding array<float>"
        )
    )


def test_supports_large_norm_vectors_as_queries_and_candidates(spark):
    vectors = [
        [1.0, 0.0],
        [66_000.0, 0.0],
        [70_000.0, 0.5],
        [0.5, 0.0],
        [1.0, 3e38],
        [-1e30, 0.0],
    ]
    vectors += np.random.default_rng(3).uniform(-9e4, 9e4, (600, 2)).tolist()
    points = np.array([integers(vector, 1024) for vector in vectors], object)
    quantised_df = _make_quantised_vectors(spark, vectors)
    result_df = top_k(
        quantised_df, quantised_df.where("vec_id < 2"), 500, shard_rows=400
    )
    expected = (
        row for n in (0, 1) for row in _brute_force(points, n, 500, "inner_product")
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.parametrize("other", [1e30, -1e30])
def test_raises_when_returned_score_overflows_int64(spark, other):
    vectors_df = _make_quantised_vectors(spark, [[1.0], [other]])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        top_k(vectors_df, vectors_df).collect()
