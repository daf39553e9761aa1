"""Exact arithmetic on embeddings quantized to arbitrary-precision integer vectors.

NumPy integers overflow silently, so every computation first bounds its results and picks the
narrowest dtype that fits them, falling back to Python integers for very large components.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import forall


def is_finite(vector_col: str) -> Column:
    """Return true if every component of the vector is a finite number, otherwise false or null."""
    return forall(vector_col, lambda x: F.abs(x) < float("inf"))


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors of at most `width` components into a matrix, zero-padding shorter rows."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if len(values) == len(lengths) * width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_quantized_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, scale: int
) -> np.ndarray:
    """Return the zero-padded matrix quantized to integers as floor(scale * x), with x as a double."""
    values = np.floor(to_padded_matrix(vectors, width).astype(np.float64) * scale)
    return cast_to_fit(values, max_abs_value(values))


def max_abs_value(*arrays: np.ndarray) -> int:
    """Return the maximum absolute value across integer-valued arrays."""
    return max(
        max(int(array.max(initial=0)), -int(array.min(initial=0))) for array in arrays
    )


def cast_to_fit(values: np.ndarray, bound: int) -> np.ndarray:
    """Cast to the narrowest of int32, int64 or Python int that fits any result up to `bound`."""
    for dtype in (np.int32, np.int64):
        if bound < np.iinfo(dtype).max:
            return values.astype(dtype, copy=False)
    return np.frompyfunc(int, 1, 1)(values)


def distance_bound(*matrices: np.ndarray) -> int:
    """Return an upper bound on the squared distance or inner product of any two matrix rows."""
    return matrices[0].shape[-1] * (2 * max_abs_value(*matrices)) ** 2


def rebatch_by_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in batches of `batch_size`. The last batch may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch):
            buffer.append(batch.slice(0, remaining))
            batch = batch.slice(len(buffer[-1]))
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], batch_size
    if buffer:
        yield pa.concat_batches(buffer)
