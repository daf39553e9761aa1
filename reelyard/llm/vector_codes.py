"""Product quantisation: encode each vector as one byte per subspace, a codebook entry index.

Integer components repeat often, so each dimension of a block of vectors is dictionary-encoded, and
the squared differences between its distinct values and all entries are precomputed in a lookup
table. The distances from a subvector to all entries are then a sum of one table row per dimension.

Rows whose `embedding` is null or has a null or non-finite component are skipped. Vectors are
zero-padded to the longest length, rounded up to a multiple of the subspace count. Duplicate rows
and null ids are kept, and other columns are ignored. Empty input produces empty output.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lpad, size, struct, unhex
from pyspark.sql.types import StructType

from reelyard.llm import lloyd
from reelyard.llm.arrays import to_list_array
from reelyard.llm.integer_vectors import (
    rebatch_by_rows,
    distance_bound,
    cast_to_fit,
    is_finite,
)
from reelyard.llm.lloyd import Centroids
from reelyard.llm.tasks import share
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import save, materialize_to_parquet

PARTS = 4
ENTRIES = 256
ITERATIONS = 4
SCALE = 1024

# Spark ignores files with a leading underscore, so this one can be stored alongside the codes.
CODEBOOK_FILE = "_codebooks.json"

# Blocks whose lookup tables would exceed this many cells are split in half to bound task memory.
TABLE_CELLS = 1 << 23

# Number of vectors whose distances are accumulated at once; small enough to fit in the CPU cache.
_GATHERED_ROWS = 256


def fit_codebooks(
    embeddings: DataFrame,
    num_subspaces: int = PARTS,
    entries: int = ENTRIES,
    iterations: int = ITERATIONS,
    scale: int = SCALE,
) -> Centroids:
    """Train one codebook per subspace on all vectors, quantised to the integers floor(scale * x).

    Entries are initialised from the vectors with the lowest `vec_id`, nulls last. If there are
    fewer vectors than `entries`, the codebooks have one entry per vector.
    """
    if num_subspaces < 1 or not 1 <= entries <= ENTRIES:
        raise ValueError(
            f"A code has at least one part, and a part 1 to {ENTRIES} entries"
        )
    vectors = embeddings.select("vec_id", "embedding").where(is_finite("embedding"))
    max_dim = vectors.agg(F.max(size("embedding"))).first()[0] or 0
    seeds = vectors.orderBy(asc_nulls_last("vec_id"), "embedding").limit(entries)
    initial_centroids = lloyd.init_centroids(
        seeds, num_subspaces, max_dim + -max_dim % num_subspaces, scale, nearest_entries
    )
    return lloyd.refine_centroids(vectors, initial_centroids, iterations)


def encode(
    embeddings: DataFrame, codebooks: Centroids, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Return each vector's `keep` columns, binary `code` and squared quantisation `error`.

    Ties resolve to the lowest entry index. The job fails if a vector has more dimensions than the
    codebooks or an error overflows 64 bits.
    """
    assigned = lloyd.assign_to_centroids(
        embeddings.where(is_finite("embedding")), codebooks, keep
    )
    hex_bytes = (
        lpad(F.hex(col("nearest")[i]), 2, "0") for i in range(len(codebooks.values))
    )
    return assigned.select(
        *(f"`{name}`" for name in keep),
        unhex(concat(*hex_bytes)).alias("code"),
        col("distance").alias("error"),
    )


def decode(codes: DataFrame, codebooks: Centroids) -> DataFrame:
    """Reconstruct the `embedding` of each `vec_id` from its `code`. Null codes are dropped."""
    codebooks_bc = share(codes.sparkSession, codebooks)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codebooks_bc.value
        entries = model.values.astype(np.float64) / model.scale
        for block in rebatch_by_rows(batches, model.block_rows):
            entry_indices = np.frombuffer(b"".join(block["code"].to_pylist()), np.uint8)
            values = entries[
                np.arange(len(entries)), entry_indices.reshape(len(block), len(entries))
            ]
            vectors = to_list_array(
                values.ravel(), np.arange(len(block) + 1) * model.width
            )
            yield pa.record_batch({"vec_id": block["vec_id"], "embedding": vectors})

    schema = StructType(
        [codes.schema["vec_id"], *StructType.fromDDL("embedding array<double>")]
    )
    return (
        codes.select("vec_id", "code")
        .where("code IS NOT NULL")
        .mapInArrow(decode_batches, schema)
    )


def write_codes(codes: DataFrame, codebooks: Centroids, folder: str) -> DataFrame:
    """Write the codes and their codebooks to a new folder, then read the codes back."""
    return lloyd.write_with_centroids(codes, codebooks, folder, CODEBOOK_FILE)


def read_codebooks(spark: SparkSession, folder: str) -> Centroids:
    """Load saved codebooks, to decode the stored codes or encode new vectors compatibly."""
    return lloyd.load_centroids(spark, folder, CODEBOOK_FILE, nearest_entries)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per `label`. Null labels form a single group."""
    materialized = materialize_to_parquet(codes).withColumn("_label", struct("label"))
    totals = save(
        materialized.groupBy("_label").agg(F.sum("error").alias("label_error"))
    )
    return skew_join(materialized, totals.lookup, "_label").drop("_label")


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index (the lowest on ties) and its squared distance."""
    bound = distance_bound(points, entries)
    points, entries = cast_to_fit(points, bound), cast_to_fit(entries, bound)
    dictionaries = [np.unique(values, return_inverse=True) for values in points.T]
    num_cells = len(entries) * sum(len(uniques) for uniques, _ in dictionaries)
    # Use a lower limit for Python ints: they take several times the memory, and few rows need them.
    if len(points) > 1 and num_cells > (
        TABLE_CELLS // 16 if points.dtype == object else TABLE_CELLS
    ):
        results = [nearest_entries(half, entries) for half in np.array_split(points, 2)]
        return tuple(np.concatenate(arrays) for arrays in zip(*results, strict=True))

    lookup_tables = [
        (np.square(uniques[:, None] - column), codes)
        for (uniques, codes), column in zip(dictionaries, entries.T.copy(), strict=True)
    ]
    nearest = np.empty(len(points), np.intp)
    min_distances = np.empty(len(points), points.dtype)
    for start in range(0, len(points), _GATHERED_ROWS):
        rows = slice(start, start + _GATHERED_ROWS)
        distances = np.zeros((len(nearest[rows]), len(entries)), points.dtype)
        for table, codes in lookup_tables:
            distances += table[codes[rows]]
        nearest[rows], min_distances[rows] = distances.argmin(axis=1), distances.min(
            axis=1
        )
    return nearest, min_distances
