"""Helpers for running vectorised Python on text in Spark tasks, in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from reelyard.llm.arrays import lengths_to_offsets
from reelyard.llm.memory import release_python_memory

BATCH_BYTES = 4 << 20

# Columns from `pack_rows` that an operator must preserve so `unpack_rows` can restore the rows.
PACKED_ROW_COLUMNS = ("row", "text")

# Assumed per-row overhead, excluding text. Caps the row count in batches of very short texts.
_ROW_BYTES = 1024

_ARROW_MAX_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class _SelfContainedPickle:
    """Wrapper that unpickles to its value, even where the value's class is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model, which each worker deserialises once. The caller must limit its size."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


def select_texts(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Select the `keep` columns and `text`, sanitised to be non-null and valid UTF-8."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return docs.select(
        *(f"`{name}`" for name in keep if name != "text"), text.alias("text")
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a `row` struct next to `text`, to avoid clashes with operator columns.

    The struct keeps a copy of the text only if `select_texts` would modify it.
    """
    text_if_invalid = when(is_valid_utf8("text"), "").otherwise(col("text"))
    return docs.select(
        struct("*").withField("text", text_if_invalid).alias("row"), "text"
    )


def unpack_rows(packed_df: DataFrame, new_text: str | None = None) -> DataFrame:
    """Restore the packed rows, replacing `text` with the `new_text` column where it is not null."""
    text = when(col("row.text") == "", col("text")).otherwise(col("row.text"))
    text = coalesce(new_text, text) if new_text else text
    return packed_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows, in order, into batches whose strings exceed `size` bytes by less than a row."""
    pending, remaining_bytes = [], size
    for batch in batches:
        string_columns = (
            column for column in batch.columns if column.type == batch["text"].type
        )
        lengths = (
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in string_columns
        )
        byte_offsets = lengths_to_offsets(sum(lengths) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], size
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    texts: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Sequence],
    output_schema: str,
    keep: Sequence[str] = (),
    size: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `batch_fn` to each Arrow batch of `texts`, as prepared by `select_texts`.

    `batch_fn` returns one array per column of the DDL string `output_schema`. If it produces one
    value per input row, the input columns in `keep` can be passed through ahead of its output.
    """
    _limit_arrow_batch_size(texts.sparkSession)
    passthrough_fields = [
        StructField(name, texts.schema[name].dataType) for name in keep
    ]
    parsed_schema = StructType.fromDDL(output_schema)
    types = to_arrow_schema(parsed_schema).types
    names = [*keep, *parsed_schema.names]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, size):
            arrays = [
                _to_arrow_array(*pair)
                for pair in zip(batch_fn(batch), types, strict=True)
            ]
            yield pa.record_batch([*(batch[name] for name in keep), *arrays], names)
        release_python_memory()

    return texts.mapInArrow(
        process_partition, StructType([*passthrough_fields, *parsed_schema.fields])
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the session sets its own limit.

    Spark's default is 64 MB, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_ARROW_MAX_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_MAX_BYTES_KEY, BATCH_BYTES)


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )
