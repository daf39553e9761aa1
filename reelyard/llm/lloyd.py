"""Lloyd's k-means algorithm in exact integer arithmetic, with a pluggable nearest-centroid search.

Each iteration is one scan. Centroids are broadcast, each task computes partial sums of the vectors
assigned to them, and only those sums are shuffled. Integer addition is order-independent, so
results are deterministic regardless of partitioning or task retries.
"""

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelyard.llm.arrays import to_list_array
from reelyard.llm.integer_vectors import (
    rebatch_by_rows,
    to_quantized_matrix,
    cast_to_fit,
    max_abs_value,
)
from reelyard.llm.tasks import share
from reelyard.sources import files

# Tasks process blocks of about BLOCK_VALUES vector components, capped at _BLOCK_ROWS rows.
BLOCK_VALUES = 1 << 20
_BLOCK_ROWS = 1 << 14

# Sums are shuffled as signed digits of this many bits, so Spark can add any size without overflow.
_DIGIT_BITS = 32
_DIGITS = "cell long, place int, digit long"

# Maps row matrices (points, centroids) to each point's nearest centroid and squared distance.
SearchFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Centroids:
    """Centroids for each equal-width, contiguous subspace of vectors quantized as floor(scale * x).

    `values` is indexed by subspace, centroid and dimension within the subspace.
    """

    values: np.ndarray
    scale: int
    search: SearchFn

    @property
    def width(self) -> int:
        """The number of dimensions in a full vector."""
        return self.values.shape[0] * self.values.shape[2]

    @property
    def block_rows(self) -> int:
        """The number of vectors a task assigns per block."""
        return min(BLOCK_VALUES // max(self.width, 1) + 1, _BLOCK_ROWS)

    def parts_of(self, vectors: pa.Array) -> list[np.ndarray]:
        """Quantize the vectors and split them into one integer matrix per subspace."""
        return np.hsplit(
            to_quantized_matrix(vectors, self.width, self.scale), len(self.values)
        )


def init_centroids(
    seeds: DataFrame, num_subspaces: int, width: int, scale: int, search: SearchFn
) -> Centroids:
    """Initialize centroids from the `embedding` subvectors of a few seed rows, in row order."""
    points = to_quantized_matrix(
        seeds.select("embedding").toArrow()["embedding"], width, scale
    )
    return Centroids(np.stack(np.hsplit(points, num_subspaces)), scale, search)


def refine_centroids(
    vectors: DataFrame, centroids: Centroids, iterations: int
) -> Centroids:
    """Iteratively set each centroid to its cluster's floored mean. Empty clusters are unchanged."""
    for _ in range(iterations if centroids.values.size else 0):
        totals = _totals(vectors, centroids)
        sums, counts = totals[..., :-1], totals[..., -1:]
        updated = np.where(counts > 0, sums // np.maximum(counts, 1), centroids.values)
        if (updated == centroids.values).all():
            break
        centroids = replace(
            centroids, values=cast_to_fit(updated, max_abs_value(updated))
        )
    return centroids


def assign_to_centroids(
    vectors: DataFrame, centroids: Centroids, keep: Sequence[str]
) -> DataFrame:
    """Return the `keep` columns, `nearest` centroid per subspace and total squared `distance`.

    The job fails if a distance overflows 64 bits.
    """
    broadcast_model = share(vectors.sparkSession, centroids)

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for block in rebatch_by_rows(batches, model.block_rows):
            results = map(
                model.search, model.parts_of(block["embedding"]), model.values
            )
            nearest, distances = (
                np.stack(arrays, axis=1) for arrays in zip(*results, strict=True)
            )
            total = cast_to_fit(
                distances, len(model.values) * max_abs_value(distances)
            ).sum(axis=1)
            offsets = np.arange(len(block) + 1) * len(model.values)
            new_cols = [
                to_list_array(nearest.astype(np.int32).ravel(), offsets),
                total.astype(np.int64),
            ]
            yield pa.record_batch(
                [*(block[name] for name in keep), *new_cols], schema.names
            )

    passthrough_fields = [vectors.schema[name] for name in keep]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL("nearest array<int>, distance long")]
    )
    input_cols = (f"`{name}`" for name in dict.fromkeys([*keep, "embedding"]))
    return vectors.select(*input_cols).mapInArrow(assign_partition, schema)


def digest(values: np.ndarray) -> str:
    """Return the SHA-256 of the comma-joined decimal values, to compare models across runs."""
    return hashlib.sha256(
        ",".join(map(str, values.ravel().tolist())).encode()
    ).hexdigest()


def write_with_centroids(
    rows: DataFrame, centroids: Centroids, folder: str, name: str
) -> DataFrame:
    """Write rows and the centroids they reference to a new folder, then read the rows back.

    The centroid file `name` is written last and atomically, so it also acts as a success marker.
    It uses JSON to support arbitrary-precision integers.
    """
    spark = rows.sparkSession
    rows.write.parquet(folder)
    model = {
        "scale": centroids.scale,
        "shape": centroids.values.shape,
        "sha256": digest(centroids.values),
        "values": centroids.values.ravel().tolist(),
    }
    files.create_text_atomically(spark, f"{folder}/{name}", json.dumps(model))
    return spark.read.schema(rows.schema).parquet(folder)


def load_centroids(
    spark: SparkSession, folder: str, name: str, search: SearchFn
) -> Centroids:
    """Load centroids saved by `write_with_centroids`. Raise `ValueError` if missing or modified."""
    path = f"{folder}/{name}"
    if not files.exists(spark, path):
        raise ValueError(
            f"There is no {path}: the folder is unfinished or of another kind"
        )
    model = json.loads(files.read_text(spark, path))
    values = np.array(model["values"], object).reshape(model["shape"])
    if digest(values) != model["sha256"]:
        raise ValueError(f"The values in {path} do not have their digest")
    return Centroids(cast_to_fit(values, max_abs_value(values)), model["scale"], search)


def _totals(vectors: DataFrame, centroids: Centroids) -> np.ndarray:
    """Return each centroid's per-dimension vector sums, followed by its vector count."""
    num_subspaces, num_centroids, subspace_dim = centroids.values.shape
    shape = (num_subspaces, num_centroids, subspace_dim + 1)
    broadcast_model = share(vectors.sparkSession, centroids)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        sums = np.zeros(shape, object)
        for block in rebatch_by_rows(batches, model.block_rows):
            for subspace, points in enumerate(model.parts_of(block["embedding"])):
                sums[subspace] += _sum_by_centroid(
                    points,
                    model.search(points, model.values[subspace])[0],
                    num_centroids,
                )
        yield from _to_digit_batches(sums.ravel())

    digits = vectors.select("embedding").mapInArrow(sum_partition, _DIGITS)
    digit_sums = digits.groupBy("cell", "place").agg(F.sum("digit")).toArrow()
    totals = np.zeros(shape, object)
    for cell, place, digit in zip(*digit_sums.to_pydict().values(), strict=True):
        totals.flat[cell] += digit << (_DIGIT_BITS * place)
    return totals


def _sum_by_centroid(
    points: np.ndarray, nearest: np.ndarray, num_centroids: int
) -> np.ndarray:
    points = cast_to_fit(points, len(points) * max_abs_value(points))
    sums = np.zeros((num_centroids, points.shape[1]), points.dtype)
    np.add.at(sums, nearest, points)
    return np.column_stack(
        [sums, np.bincount(nearest, minlength=num_centroids)]
    ).astype(object)


def _to_digit_batches(numbers: np.ndarray) -> Iterator[pa.RecordBatch]:
    signs = np.where(numbers < 0, -1, 1)
    remaining = np.abs(numbers)
    place = 0
    while len(cells := np.flatnonzero(remaining)):
        digits = signs[cells] * (remaining[cells] % 2**_DIGIT_BITS).astype(np.int64)
        places = np.full(len(cells), place, np.int32)
        yield pa.record_batch({"cell": cells, "place": places, "digit": digits})
        remaining = remaining >> _DIGIT_BITS
        place = place + 1
