"""K-means clustering of embeddings, using the threshold algorithm for nearest-centroid search.

The centroids are sorted once per dimension. For each vector, the search scans these lists outward
from the vector's own values and computes the distance to every centroid it visits. An unvisited
centroid is at least as far away in each dimension as that list's frontier. So once the sum of the
squared frontier distances exceeds the best distance, no other centroid can be closer or tie.

Only rows whose `embedding` has exactly the expected number of components, all non-null and finite,
are used. Duplicate rows each count, null ids are treated like any other id, and other columns are
ignored. Empty input produces empty output.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, lit, sha2, size

from reelyard.llm import lloyd
from reelyard.llm.integer_vectors import cast_to_fit, is_finite, max_abs_value
from reelyard.llm.lloyd import Centroids
from reelyard.operators.frames import literal_frame

CLUSTERS = 40
DIMENSIONS = 64
ITERATIONS = 5
SCALE = 256
SEED = 2

# Spark ignores files whose name starts with an underscore, so this can sit beside the data files.
CENTROID_FILE = "_centroids.json"

# Vectors are searched in batches sized so that vectors x centroids x dimensions is about this.
_MAX_SEARCH_CELLS = 1 << 20

_SUMMARY_SCHEMA = (
    "cluster int, size long, cluster_inertia long, inertia long, centroid_sha256 string"
)


def fit_centroids(
    embeddings: DataFrame,
    clusters: int = CLUSTERS,
    dimensions: int = DIMENSIONS,
    iterations: int = ITERATIONS,
    scale: int = SCALE,
    seed: int = SEED,
) -> Centroids:
    """Train centroids on all vectors, quantized to integers as floor(scale * x).

    The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`, null ids
    last. If there are fewer vectors than `clusters`, each vector seeds its own cluster.
    """
    if clusters < 1 or dimensions < 1:
        raise ValueError("Clustering needs at least one cluster and one dimension")
    vectors = _filter_valid_embeddings(embeddings, dimensions)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    ordered = vectors.withColumn("draw", sample_key).orderBy(
        asc_nulls_last("draw"), "embedding"
    )
    initial = lloyd.init_centroids(
        ordered.limit(clusters), 1, dimensions, scale, nearest_centroids
    )
    return lloyd.refine_centroids(vectors, initial, iterations)


def assign_clusters(embeddings: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each `vec_id` with its nearest `cluster` and its squared `distance`.

    Ties go to the lowest cluster id. A distance that overflows 64 bits fails the job.
    """
    assignments = lloyd.assign_to_centroids(
        _filter_valid_embeddings(embeddings, centroids.width), centroids, ["vec_id"]
    )
    return assignments.selectExpr("vec_id", "nearest[0] AS cluster", "distance")


def write_clusters(
    assignments: DataFrame, centroids: Centroids, path: str
) -> DataFrame:
    """Write cluster assignments and centroids to a new directory, and read the assignments back."""
    return lloyd.write_with_centroids(assignments, centroids, path, CENTROID_FILE)


def read_centroids(spark: SparkSession, path: str) -> Centroids:
    """Load the centroids saved by `write_clusters`, to assign new vectors without retraining."""
    return lloyd.load_centroids(spark, path, CENTROID_FILE, nearest_centroids)


def summarise_clusters(assignments: DataFrame, centroids: Centroids) -> DataFrame:
    """Return one row per non-empty `cluster`, so at most one row per centroid.

    Each row has the cluster's `size`, its sum of squared distances as `cluster_inertia`, the total
    over all clusters as `inertia`, and a digest of the centroid's components as `centroid_sha256`.
    """
    totals = assignments.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
    inertia = sum(cluster_inertia for _, _, cluster_inertia in totals)
    rows = [
        (*row, inertia, lloyd.digest(centroids.values[0, row.cluster]))
        for row in totals
    ]
    return literal_frame(assignments.sparkSession, rows, _SUMMARY_SCHEMA)


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid (lowest index on ties) and its squared distance."""
    return SortedCentroidIndex(centroids, max_abs_value(points, centroids)).nearest(
        points
    )


class SortedCentroidIndex:
    """Centroids sorted per dimension, for points with no component above `reach` in magnitude.

    Each sorted list has a sentinel at both ends that is farther from any point than every centroid,
    so the search needs no bounds checks. `measured` counts the exact distances computed so far.
    """

    def __init__(self, centroids: np.ndarray, reach: int):
        num_centroids, dimensions = centroids.shape
        self._unmeasured = dimensions * (4 * reach + 1) ** 2
        self._centroids = cast_to_fit(centroids, self._unmeasured)
        order = np.argsort(self._centroids.T, axis=1, kind="stable")
        self._values = np.full(
            (dimensions, num_centroids + 2), 3 * reach + 1, self._centroids.dtype
        )
        self._values[:, 0] *= -1
        self._values[:, 1:-1] = np.take_along_axis(self._centroids.T, order, axis=1)
        self._owners = np.pad(order, ((0, 0), (1, 1))).ravel()
        self.measured = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and its squared distance."""
        points, batch_size = (
            cast_to_fit(points, self._unmeasured),
            _MAX_SEARCH_CELLS // self._centroids.size + 1,
        )
        results = [
            self._walk(points[start : start + batch_size])
            for start in range(0, len(points), batch_size)
        ]
        return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))

    def _walk(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the threshold algorithm on a batch of points.

        `below` and `above` hold each active point's next positions in every sorted list.
        """
        values = self._values.ravel()
        active = np.arange(len(points))
        distances = np.full(
            (len(points), len(self._centroids)), self._unmeasured, points.dtype
        )
        above = np.column_stack(list(map(np.searchsorted, self._values, points.T)))
        above += np.arange(len(self._values)) * self._values.shape[1]
        below = above - 1
        while len(active):
            gap_below = points[active] - values[below]
            gap_above = values[above] - points[active]
            frontier = np.minimum(gap_below, gap_above)
            active_distances = distances[active]
            is_active = np.einsum(
                "ij,ij->i", frontier, frontier
            ) <= active_distances.min(axis=1)
            is_active &= active_distances.max(axis=1) == self._unmeasured
            active = active[is_active]
            below = below[is_active]
            above = above[is_active]
            step_down = (gap_below <= gap_above)[is_active]
            candidates = self._owners[np.where(step_down, below, above)]
            self._measure(points, distances, active, candidates)
            below = below - step_down
            above = above + ~step_down
        return distances.argmin(axis=1), distances.min(axis=1)

    def _measure(
        self,
        points: np.ndarray,
        distances: np.ndarray,
        active: np.ndarray,
        candidates: np.ndarray,
    ) -> None:
        """Fill in the missing `distances` from each active point to its candidate centroids."""
        is_candidate = np.zeros(distances.shape, bool)
        is_candidate[active[:, None], candidates] = True
        rows, centroids = np.nonzero(is_candidate & (distances == self._unmeasured))
        differences = points[rows] - self._centroids[centroids]
        distances[rows, centroids] = np.einsum("ij,ij->i", differences, differences)
        self.measured += len(rows)


def _filter_valid_embeddings(embeddings: DataFrame, dimensions: int) -> DataFrame:
    vectors = embeddings.select("vec_id", "embedding")
    return vectors.where((size("embedding") == dimensions) & is_finite("embedding"))
