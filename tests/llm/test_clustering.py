"""Test that the threshold algorithm matches a brute-force centroid search and terminates early."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from reelyard.llm import clustering
from reelyard.operators.frames import literal_frame
from tests.llm import plain_lloyd
from tests.llm.corpus import add_conflicting_columns
from tests.support import bag


def _make_embeddings(spark, rows):
    df = literal_frame(spark, rows, "vec_id bigint, embedding array<float>")
    extra_columns = {
        name: df.vec_id for name in ("draw", "cluster", "distance", "nearest")
    }
    return add_conflicting_columns(df).withColumns(extra_columns).repartition(3)


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2**14, 2**70])
@pytest.mark.parametrize(("dimensions", "count"), [(1, 9), (2, 30), (3, 1), (64, 40)])
def test_search_is_exact_with_ties_and_large_values(size, dimensions, count):
    points = (
        np.random.default_rng(1).integers(-4, 5, (450, dimensions)).astype(object)
        * size
    )
    actual = zip(
        *(
            array.tolist()
            for array in clustering.nearest_centroids(points, points[:count])
        )
    )
    centroids = points[:count].tolist()
    assert list(actual) == [
        plain_lloyd.nearest(point, centroids) for point in points.tolist()
    ]


def test_search_continues_when_lower_bound_equals_best_distance():
    nearest, distance = clustering.nearest_centroids(
        np.array([[0]]), np.array([[2], [-2]])
    )
    assert (nearest.tolist(), distance.tolist()) == ([0], [4])


def test_search_computes_few_distances_for_well_separated_clusters():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-10_000, 10_000, (500, 4))
    index = clustering.SortedCentroidIndex(centroids, reach=10_010)
    nearest, _ = index.nearest(centroids + rng.integers(-10, 10, centroids.shape))
    assert nearest.tolist() == list(range(500)) and index.measured < 500 * 5


def test_training_matches_reference_on_edge_cases(spark):
    vectors = np.random.default_rng(3).uniform(-0.05, 0.05, (200, 3)).tolist()
    vectors[::3] = [vectors[0]] * 67
    vectors[1], vectors[2] = [70_000.0, 0.0, -1e-30], [0.0] * 3
    valid_rows = [*enumerate(vectors), (7, vectors[7]), (None, vectors[8])]
    invalid_vectors = [
        None,
        [],
        [1.0] * 4,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, 0.0, math.inf],
    ]
    embeddings = _make_embeddings(
        spark, valid_rows + list(enumerate(invalid_vectors, 1000))
    )

    points = [(n, plain_lloyd.integers(vector, 256)) for n, vector in valid_rows]
    points_by_hash = sorted(
        (_sha256(f"2:{n}"), point) for n, point in points if n is not None
    )
    expected_centroids = plain_lloyd.run_lloyd_iterations(
        [p for _, p in points], [p for _, p in points_by_hash[:12]], 5
    )
    expected = [
        (n, *plain_lloyd.nearest(point, expected_centroids)) for n, point in points
    ]
    sizes = Counter(cluster for _, cluster, _ in expected)
    inertia = Counter()
    for _, cluster, distance in expected:
        inertia[cluster] += distance

    centroids = clustering.fit_centroids(embeddings, clusters=12, dimensions=3)
    assigned_df = clustering.assign_clusters(embeddings, centroids)
    assert centroids.values[0].tolist() == expected_centroids and bag(
        assigned_df
    ) == bag(expected)
    assert bag(clustering.summarise_clusters(assigned_df, centroids)) == bag(
        (
            n,
            sizes[n],
            inertia[n],
            inertia.total(),
            _sha256(",".join(map(str, expected_centroids[n]))),
        )
        for n in sizes
    )


def test_duplicates_share_lowest_cluster_id_with_fewer_vectors_than_clusters(spark):
    embeddings = _make_embeddings(spark, [(1, [3e38]), (2, [3e38]), (3, [-3e38])])
    centroids = clustering.fit_centroids(embeddings, dimensions=1)
    first, second, other = sorted(
        clustering.assign_clusters(embeddings, centroids).collect()
    )
    assert centroids.values.shape == (1, 3, 1) and first.distance == other.distance == 0
    assert first.cluster == second.cluster == centroids.values.argmax() != other.cluster
