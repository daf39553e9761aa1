"""Byte-level BPE built on Spark higher-order functions, matching the output of tiktoken.

Tasks pre-tokenize blocks of documents into words, and Spark applies the merges to distinct words
only. The words that occur in the most blocks are encoded once for the whole corpus and broadcast,
up to a size limit. All other words are encoded once per block that contains them. Document text is
therefore never shuffled, and a very common word costs no more than a rare one.
"""

import base64
from collections.abc import Mapping
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    count,
    flatten,
    get,
    inline,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    zip_with,
)

from reelyard.llm.arrays import (
    to_list_array,
    gather_lists,
    lengths_to_offsets,
    one_list,
)
from reelyard.llm.bpe_merges import apply_merges
from reelyard.llm.columns import large_literal, let
from reelyard.llm.memory import release_driver_memory
from reelyard.llm.tasks import map_batches, rebatch, select_texts
from reelyard.llm.words import split_for_tokenizing, text_bytes
from reelyard.operators.lineage import checkpoint

# Pre-tokenization pattern used by the vocabularies in the rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size limit for the broadcast words. With their token ids they take up to five times as much.
MAX_COMMON_BYTES = 24 << 20

_BYTES_PER_WORD = 4
_COUNT_BLOCK_BYTES = 16 << 20
_BLOCK_COUNT_THRESHOLD = 1000


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    max_common_bytes: int = MAX_COMMON_BYTES,
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each row of `docs`. Null or empty text has no ids.

    There are no special tokens. The cost of encoding a word is its length times the number of
    distinct merges in it. Texts are never truncated, and empty input produces empty output.
    """
    texts = select_texts(docs)
    merged_ids = apply_merges(col("words"), ranks)
    byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    common_words = _find_common_words(texts.select("text"), max_common_bytes)
    broadcast = docs.sparkSession.sparkContext.broadcast(
        _encode_words(common_words, merged_ids, byte_ranks)
    )
    release_driver_memory()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = map_batches(
        texts,
        lambda batch: _build_block(batch, broadcast.value, byte_ranks),
        f"words array<array<int>>, doc_ids array<{id_type}>, "
        "texts array<array<struct<word:int,following:array<int>>>>",
    )

    def assemble_documents(word_ids: Column) -> Column:
        def assemble_document(doc_id: Column, text: Column) -> Column:
            runs = transform(
                text, lambda run: array(word_ids[run["word"]], run["following"])
            )
            return struct(doc_id.alias("doc_id"), runs.alias("ids"))

        return zip_with("doc_ids", "texts", assemble_document)

    empty_word = array(array().cast("array<int>"))
    exploded = blocks.select(
        inline(let(concat(empty_word, merged_ids), assemble_documents))
    )
    return exploded.withColumn("ids", flatten(flatten("ids")))


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode token ids to bytes, which may contain incomplete UTF-8 characters.

    A null array decodes to null. Null and out-of-vocabulary ids are skipped.
    """
    by_rank = {rank: base64.b64encode(token).decode() for token, rank in ranks.items()}
    base64_tokens = [by_rank.get(rank) for rank in range(max(by_rank) + 1)]
    # Spark joins strings bytewise, and casts between string and binary preserve the bytes.
    tokens = large_literal(base64_tokens, "array<binary>").cast("array<string>")
    return array_join(transform(ids, lambda token_id: get(tokens, token_id)), "").cast(
        "binary"
    )


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Encode `docs` and add `n_tokens` and SHA-256 digests of the ids and the decoded bytes."""
    return encode(docs, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(decode(col("ids"), ranks), 256).alias("decoded_sha256"),
        "ids",
    )


def _find_common_words(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the `text` of the words that occur in the most blocks, up to `max_bytes` in total."""
    block_words = map_batches(
        texts,
        lambda batch: [_pretokenize(batch)[0]],
        "text string",
        size=_COUNT_BLOCK_BYTES,
    )
    block_count = least(count("*"), lit(_BLOCK_COUNT_THRESHOLD)).alias("uses")
    words = checkpoint(block_words.groupBy("text").agg(block_count))
    sizes = (
        words.groupBy("uses")
        .agg(F.sum(octet_length("text") + _BYTES_PER_WORD))
        .collect()
    )
    sizes.sort(reverse=True)
    running_totals = zip(sizes, accumulate(size for _, size in sizes), strict=True)
    cutoff = next((row.uses for row, total in running_totals if total > max_bytes), 0)
    return words.where(col("uses") > cutoff).select("text")


def _encode_words(
    words: DataFrame, merged_ids: Column, byte_ranks: np.ndarray
) -> pa.Table:
    """Encode the words and collect them as an Arrow table of `text` and token `ids`."""
    batches = map_batches(
        words,
        lambda batch: map(
            one_list, (batch["text"], _to_byte_ranks(batch["text"], byte_ranks))
        ),
        "text array<string>, words array<array<int>>",
    )
    encoded = batches.select(inline(arrays_zip("text", merged_ids))).toDF("text", "ids")
    return encoded.toArrow()


def _build_block(
    batch: pa.RecordBatch, common_words: pa.Table, byte_ranks: np.ndarray
) -> list[pa.Array]:
    """Pack a batch into one row: the byte ranks of its rare words, its doc ids, and its texts.

    Each text is a list of runs. A run holds the 1-based index of a rare `word` (0 for none) and
    the token ids of the common words `following` it.
    """
    words, texts = _pretokenize(batch)
    codes = texts.values.to_numpy()
    offsets = texts.offsets.to_numpy()
    positions = pc.index_in(common_words["text"], words)
    common_codes = positions.drop_null().to_numpy()
    empty_ids = pa.array([[]], common_words["ids"].type)
    common_ids = pa.concat_arrays(
        [empty_ids, *common_words["ids"].filter(positions.is_valid()).chunks]
    )
    common_index = np.zeros(len(words), np.int32)
    common_index[common_codes] = np.arange(1, len(common_ids))
    is_rare = common_index == 0
    is_run_start = np.append(is_rare[codes], True)
    is_run_start[offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    rare_index = (np.cumsum(is_rare) * is_rare)[codes[run_offsets[:-1]]]
    following = gather_lists(common_ids, common_index[codes], run_offsets)
    runs = pa.StructArray.from_arrays(
        [pa.array(rare_index), following], ["word", "following"]
    )
    rare_words = _to_byte_ranks(words.filter(is_rare), byte_ranks)
    columns = (
        rare_words,
        batch["doc_id"],
        to_list_array(runs, np.searchsorted(run_offsets, offsets)),
    )
    return list(map(one_list, columns))


def _to_byte_ranks(words: pa.Array, byte_ranks: np.ndarray) -> pa.ListArray:
    data, offsets = text_bytes(words)
    return to_list_array(byte_ranks[data], offsets)


def _pretokenize(batch: pa.RecordBatch) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct `SPLIT_PATTERN` matches, and each text as a list of indices into them."""
    pieces, counts = [], []
    for sub_batch in rebatch([batch]):
        tokenized = split_for_tokenizing(sub_batch["text"])
        pieces.append(
            pa.DictionaryArray.from_arrays(tokenized.codes, tokenized.vocabulary)
        )
        counts.append(tokenized.counts)
    pieces = pa.chunked_array(pieces).combine_chunks()
    matches = _find_split_matches(pieces.dictionary.cast(pa.string()))
    words = matches.values.dictionary_encode()
    word_codes = pa.ListArray.from_arrays(matches.offsets, words.indices)
    return words.dictionary, gather_lists(
        word_codes, pieces.indices, lengths_to_offsets(np.concatenate(counts))
    )


def _find_split_matches(pieces: pa.Array) -> pa.ListArray:
    """Return the matches in each piece. Most pieces are plain words, which need no splitting."""
    needs_split = pc.invert(pc.match_substring_regex(pieces, r"^ ?\pL+$"))
    matches = map(
        regex.compile(SPLIT_PATTERN).findall, pieces.filter(needs_split).to_pylist()
    )
    unsplit = to_list_array(pieces, np.arange(len(pieces) + 1))
    take_indices = np.arange(len(pieces))
    split_indices = np.flatnonzero(needs_split)
    take_indices[split_indices] = len(pieces) + np.arange(len(split_indices))
    return pa.concat_arrays([unsplit, pa.array(matches, unsplit.type)]).take(
        take_indices
    )
