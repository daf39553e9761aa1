"""Store a corpus as a single stream of token ids in document order, packed with Simple-8b.

The output folder holds two Parquet tables, so Spark's commit protocol makes task retries safe:

- `segments` has one file per `part`, which is a range partition of `doc_id`. Each row holds
  consecutive documents: their `doc_ids` and `lengths`, the `offset` of their first token within
  the partition, and the four fields of `simple8b.PackedIds`.
- `parts` has the `start` offset of each partition in the full stream. It is written last.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from reelyard.llm import simple8b
from reelyard.llm.arrays import (
    to_list_array,
    gather_lists,
    lengths_to_offsets,
    one_list,
)
from reelyard.llm.tasks import rebatch, share, select_texts
from reelyard.llm.words import bytes_to_texts, split_for_tokenizing, text_bytes
from reelyard.operators.frames import literal_frame

_SEGMENT_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "words binary, escapes binary, word_offsets array<long>, escape_offsets array<long>"
)
_PART_SCHEMA = "part int, start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Each worker caches the token ids of text pieces, and clears the cache once it exceeds this size.
_MAX_CACHE_BYTES = 24 << 20
_PIECES_PER_CALL = 64


def write_token_files(
    docs: DataFrame, tokenizer_file: str, folder: str, eos_id: int = 0
) -> int:
    """Tokenize all texts, write the ids to a new folder, and return the total token count.

    `tokenizer_file` defines a byte-level tokenizer for the `tokenizers` library. Special tokens in
    the input are encoded as plain text. Every document ends with `eos_id`, the only token of a null
    or empty text. Null `doc_id`s sort first, and rows with a duplicate `doc_id` are all written,
    ordered by text hash. Texts are never truncated. Empty input writes a folder with no documents.
    """
    spark = docs.sparkSession
    encoder_bc = share(
        spark, PieceEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def to_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in rebatch(batches):
            encoded = encoder_bc.value.encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_id)
            yield _encode_segment(
                offset, batch["doc_id"], np.diff(doc_offsets) + 1, ids
            )
            offset += len(ids)

    texts = select_texts(docs).withColumn("doc_id", col("doc_id").cast("long"))
    segments = texts.orderBy("doc_id", xxhash64("text")).mapInArrow(
        to_segments, _SEGMENT_SCHEMA
    )
    # Rows hold megabytes of bit-packed data: check the page size after every row, and disable
    # compression and dictionary encoding.
    parquet_options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(16 << 20),
        "parquet.page.size.row.check.min": "1",
    }
    segments.write.options(**parquet_options).parquet(f"{folder}/segments")

    sizes = sorted(
        _read_segments(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    starts = lengths_to_offsets([size for _, size in sizes]).tolist()
    parts = [(part, start) for (part, _), start in zip(sizes, starts, strict=False)]
    literal_frame(spark, parts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/parts"
    )
    return starts[-1]


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids`.

    `start` is the document's offset in the token stream. The checksum is computed over the decoded
    ids as little-endian unsigned 32-bit integers.
    """
    starts_bc = share(
        spark,
        dict(spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts").collect()),
    )

    def to_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_documents(
                    segment, starts_bc.value[segment["part"].as_py()], with_ids
                )

    schema = f"{_DOCUMENT_SCHEMA}, ids array<long>" if with_ids else _DOCUMENT_SCHEMA
    return _read_segments(spark, folder).mapInArrow(to_documents, schema)


class PieceEncoder:
    """Caching encoder that matches the `tokenizers` library but only calls it on cache misses."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_supported
            or config.get("normalizer")
        ):
            raise ValueError(
                "The tokenizer must be byte-level, without normalizer or added space"
            )
        self._definition = tokenizer_json
        self._tokenizer = None
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words = split_for_tokenizing(texts)
        vocab_indices = (
            pc.index_in(self._pieces, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = words.vocabulary.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._ask_library(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return gather_lists(self._ids.take(cache_indices), words.codes, words.offsets)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _ask_library(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces with the underlying tokenizer.

        Pieces that start with a single space are concatenated into one call, and the resulting ids
        are split back into pieces by byte length.
        """
        if self._tokenizer is None:
            self._load()
        data, offsets = text_bytes(pieces)
        can_concat = pc.match_substring_regex(pieces, r"^ [\pL\pN\pP]")
        is_batch_start = np.append(~can_concat.to_numpy(zero_copy_only=False), True)
        is_batch_start[::_PIECES_PER_CALL] = True
        ids = []
        for text in bytes_to_texts(data, offsets[is_batch_start]).to_pylist():
            ids += self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.uint32)
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _encode_segment(
    offset: int, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray
):
    packed = simple8b.pack(ids)
    return pa.record_batch(
        {
            "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
            "offset": [offset],
            "n_tokens": [len(ids)],
            "doc_ids": one_list(doc_ids),
            "lengths": one_list(lengths),
            "words": [packed.words.tobytes()],
            "escapes": [packed.escapes.tobytes()],
            "word_offsets": one_list(packed.word_offsets),
            "escape_offsets": one_list(packed.escape_offsets),
        }
    )


def _decode_documents(
    segment: pa.StructScalar, part_start: int, with_ids: bool
) -> pa.RecordBatch:
    doc_offsets = lengths_to_offsets(segment["lengths"].values.to_numpy())
    ids = simple8b.unpack(_to_packed_ids(segment), 0, doc_offsets[-1]).astype("<u4")
    columns = {
        "doc_id": segment["doc_ids"].values,
        "start": part_start + segment["offset"].as_py() + doc_offsets[:-1],
        "n_tokens": np.diff(doc_offsets),
        "ids_crc32": [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(doc_offsets)
        ],
    }
    if with_ids:
        columns["ids"] = to_list_array(ids.astype(np.int64), doc_offsets)
    return pa.record_batch(columns)


def _to_packed_ids(segment: pa.StructScalar) -> simple8b.PackedIds:
    return simple8b.PackedIds(
        np.frombuffer(segment["words"].as_py(), "<u8"),
        np.frombuffer(segment["escapes"].as_py(), "<u4"),
        segment["word_offsets"].values.to_numpy(),
        segment["escape_offsets"].values.to_numpy(),
    )
