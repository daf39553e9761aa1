"""Test token ids against reference tokenizers, and packing, file and decoding round trips."""

import zlib
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import settings as limits
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelyard.llm import byte_bpe, simple8b, token_files
from reelyard.llm.bpe_merges import build_merge_ranks
from reelyard.llm.tables import get_vocabulary_path
from reelyard.llm.words import split_for_tokenizing
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, words
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, settings

EDGE_CASE_CHARS = " \n\t\r'.-stA1é٣\u00a0\u2003\u3000€\x1c"
PROPERTY_SETTINGS = limits(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def texts():
    random_chars = np.random.default_rng(1).choice(list(EDGE_CASE_CHARS), (200, 30))
    long_words = [
        "a" * 100_001,
        " " * 5000 + "x",
        "".join(words(2, 300)),
        "ab" * 60,
        "ab" * 61,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *map("".join, random_chars),
        *long_words,
        random_prose(1, 20_000),
    ]


@PROPERTY_SETTINGS
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
def test_splitting_preserves_pretokenizer_matches(texts):
    split = split_for_tokenizing(pa.array(texts, pa.string()))
    segments = split.vocabulary.take(split.codes).to_pylist()
    pattern = regex.compile(byte_bpe.SPLIT_PATTERN)
    for text, start, stop in zip(texts, split.offsets, split.offsets[1:]):
        assert sum(map(pattern.findall, segments[start:stop]), []) == pattern.findall(
            text
        )


@PROPERTY_SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8),
    st.randoms(),
)
def test_simple8b_round_trips_any_range(runs, rng):
    random_ints = np.random.default_rng(rng.getrandbits(16)).integers
    ids = np.concatenate(
        [[], *(random_ints(2**bits // 2, 2**bits, n) for bits, n in runs)]
    ).astype("<u4")
    packed = simple8b.pack(ids)
    start, stop = sorted(rng.randint(0, len(ids)) for _ in range(2))
    assert np.array_equal(simple8b.unpack(packed, 0, len(ids)), ids)
    assert np.array_equal(simple8b.unpack(packed, start, stop), ids[start:stop])


def test_simple8b_packs_greedily_and_escapes_large_ids():
    packed = simple8b.pack(np.array([4, 2**32 - 1, 20_000, 0, 50_000], np.uint32))
    assert packed.words.tolist() == [
        12 << 60 | 1 << 45 | 20_001 << 30 | 5,
        15 << 60 | 50_001,
    ]
    assert packed.escapes.tolist() == [2**32 - 1]


def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, texts
):
    tokenizer_path = get_vocabulary_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for _, text in rows
    ]
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        total_tokens = token_files.write_token_files(
            documents(spark, reversed(rows)), tokenizer_path, output_dir
        )
    stored_rows = (
        token_files.read_token_files(spark, output_dir).orderBy("start").collect()
    )
    assert total_tokens == sum(map(len, expected_ids))
    assert list(map(tuple, stored_rows)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), ids, start in zip(
            rows, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        tokenizer_path = get_vocabulary_path("word_bpe_49k.json")
        token_files.write_token_files(
            documents(spark, []), tokenizer_path, str(tmp_path / "tokens")
        )


@pytest.mark.parametrize("max_common_bytes", [0, 2000, byte_bpe.MAX_COMMON_BYTES])
def test_bpe_matches_tiktoken_and_round_trips(spark, texts, max_common_bytes):
    ranks = byte_bpe.read_ranks(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [(None, "no id"), (1, texts[1]), *enumerate(texts)]
    encoded_df = byte_bpe.encode(documents(spark, rows), ranks, max_common_bytes)
    actual = encoded_df.withColumn(
        "bytes", byte_bpe.decode(col("ids"), ranks)
    ).collect()
    assert list(map(tuple, actual)) == [
        (doc_id, reference_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_round_trip_digests_match_ids_and_text(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"en": 256, b"end": 257}
    for row in byte_bpe.round_trip(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), ranks
    ).collect():
        assert (
            row.ids_sha256 == sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == sha256((EDGE_CASE_TEXTS[row.doc_id] or "").encode()).hexdigest()
        )
        assert row.n_tokens == len(row.ids) and (257 in row.ids) == (row.doc_id >= 4)


def test_decode_keeps_partial_utf8_and_skips_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    ids_df = spark.sql(
        "SELECT explode(array(array(195, NULL, 999, -1, 65), NULL)) AS ids"
    )
    decoded = ids_df.select(byte_bpe.decode(col("ids"), ranks).alias("bytes")).collect()
    assert [row.bytes for row in decoded] == [b"\xc3A", None]


def test_rejects_ranks_with_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="abc"):
        build_merge_ranks({bytes([byte]): byte for byte in range(256)} | {b"abc": 256})
