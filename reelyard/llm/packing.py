"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Spark computes a histogram of chunk lengths with at most `capacity` entries. `packing_plan` uses it
to bin-pack the whole corpus, so no space is wasted at partition boundaries. Each chunk then looks
up its position by its rank among chunks of the same length. Ranks come from a range-partitioned
sort, which scales even when lengths are heavily skewed.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelyard.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from reelyard.llm.packing_plan import PackingStep, plan_packing
from reelyard.llm.tasks import map_batches, share, select_texts
from reelyard.llm.token_files import PieceEncoder
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import materialize_to_parquet
from reelyard.operators.numbering import number_rows

DEFAULT_CAPACITY = 2048

_TOKEN_ID_DTYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = DEFAULT_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize texts into chunks: `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. Every document ends with `eos_id`, which is
    the only token of a null or empty text. Documents longer than `capacity` are split so that every
    chunk but the first is full. Duplicate rows and rows with a null id are processed like any
    other. Empty input returns an empty result. Special tokens in a text are treated as plain text.
    """
    encoder = share(
        docs.sparkSession, PieceEncoder(Path(tokenizer_file).read_text("utf-8"))
    )

    def chunk_batch(batch: pa.RecordBatch) -> list:
        encoded = encoder.value.encode(batch["text"])
        token_offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), token_offsets[1:], eos_id).astype(
            _TOKEN_ID_DTYPE
        )
        num_full_chunks, remainder = np.divmod(np.diff(token_offsets), capacity)
        first_chunk_idx = lengths_to_offsets(num_full_chunks + 1)
        doc_idx = offsets_to_row_indices(first_chunk_idx)
        chunk_idx = np.arange(len(doc_idx)) - first_chunk_idx[doc_idx]
        chunk_offsets = lengths_to_offsets(
            np.where(chunk_idx == 0, remainder[doc_idx] + 1, capacity)
        )
        buffers = [
            None,
            pa.py_buffer(chunk_offsets * _TOKEN_ID_DTYPE.itemsize),
            pa.py_buffer(ids),
        ]
        return [
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            chunk_offsets[:-1] - chunk_offsets[first_chunk_idx[doc_idx]],
            np.diff(chunk_offsets),
            pa.Array.from_buffers(pa.large_binary(), len(chunk_idx), buffers),
        ]

    return map_batches(select_texts(docs), chunk_batch, _PIECE_SCHEMA)


def assign_to_sequences(
    chunks: DataFrame, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and a contiguous `offset`, based on `length`.

    Existing columns with those two names are replaced. Chunks of equal length are ordered by a hash
    of `doc_id` and `piece`, which mixes sources and makes the result independent of partitioning.
    Duplicate rows each get their own position. Raises `ValueError` if a length is null or not
    between 1 and `capacity`.
    """
    row = struct(
        *(f"`{name}`" for name in chunks.drop("sequence_id", "offset").columns)
    )
    materialized = materialize_to_parquet(
        chunks.select(
            col("length").cast("long"),
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("copy"),
            row.alias("row"),
        )
    )
    by_length = materialized.groupBy(
        when(col("length").between(1, capacity), col("length"))
    )
    counts = dict(by_length.count().collect())
    steps = plan_packing(counts, capacity)
    rank_offsets = lengths_to_offsets(
        [counts[length] for length in sorted(counts)]
    ).tolist()
    first_rank = dict(zip(sorted(counts), rank_offsets, strict=False))
    plan = literal_frame(
        chunks.sparkSession,
        (
            step._replace(first_item=first_rank[step.length] + step.first_item)
            for step in steps
        ),
        ", ".join(f"{name} long" for name in PackingStep._fields),
    )
    return (
        number_rows(materialized, ["length", "draw", "copy"], "rank", start=0)
        .rows.join(broadcast(plan), "length")
        .where("rank - first_item BETWEEN 0 AND items - 1")
        .selectExpr(
            "row.*",
            "first_bin + (rank - first_item) DIV per_bin AS sequence_id",
            "fill + (rank - first_item) % per_bin * length AS offset",
        )
    )


def pack_sequences(chunks: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Pack the output of `chunk_documents` into sequences: `sequence_id`, `ids` and `pieces`.

    `ids` is not padded. `pieces` lists each chunk's `offset`, `doc_id`, `piece`, `start` and
    `length` in order, for building attention masks. The token ids bypass the ranking sort.
    """
    metadata_cols = ["doc_id", "piece", "start", "length"]
    keyed = chunks.select(
        *metadata_cols, "ids", monotonically_increasing_id().alias("_key")
    )
    materialized = materialize_to_parquet(keyed)
    assigned = assign_to_sequences(materialized.drop("ids"), capacity).join(
        materialized["_key", "ids"], "_key"
    )
    contents = sort_array(collect_list(struct("offset", *metadata_cols, "ids")))
    return (
        assigned.groupBy("sequence_id")
        .agg(contents.alias("contents"))
        .select(
            "sequence_id",
            aggregate("contents.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            transform("contents", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per chunk, with its `sequence_id` and `offset`."""
    ids_expr = f"substr(ids, int(offset) * {_TOKEN_ID_DTYPE.itemsize} + 1, int(length) * {_TOKEN_ID_DTYPE.itemsize})"
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", expr(ids_expr)
    )
