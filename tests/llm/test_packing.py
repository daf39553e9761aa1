"""Test that the packing plan matches sequential bin packing and that documents round-trip."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelyard.llm import jobs, packing
from reelyard.llm.packing_plan import plan_packing
from reelyard.llm.tables import get_vocabulary_path
from reelyard.operators.frames import literal_frame
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_prose,
    add_conflicting_columns,
    write,
)
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, bag


def _pack_sequentially(lengths, capacity):
    """Pack items one at a time and return the item lengths in each bin, in order."""
    large_items = sorted(n for n in lengths if 3 * n > capacity)
    bins = []
    while large_items:
        bins.append([large_items.pop()])
        if candidates := [n for n in large_items if n + bins[-1][0] <= capacity]:
            large_items.remove(candidates[-1])
            bins[-1].append(candidates[-1])
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        feasible_bins = [
            contents for contents in bins if sum(contents) + length <= capacity
        ]
        if feasible_bins:
            max(feasible_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def _reconstruct_bins(placements):
    """Rebuild bin contents from (bin, offset, length) tuples, asserting there are no gaps."""
    bins = defaultdict(list)
    for bin_id, offset, length in sorted(placements):
        assert offset == sum(bins[bin_id])
        bins[bin_id].append(length)
    assert list(bins) == list(range(len(bins)))
    return list(bins.values())


@pytest.fixture(scope="module")
def tokenizer_file():
    return get_vocabulary_path("byte_bpe_50k.json")


def _expected_pieces(tokenizer_file, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            yield doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes()


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(30, 70))
def test_plan_matches_sequential_packing(lengths, capacity):
    placements = [
        (first_bin + n // per_bin, fill + n % per_bin * length, length)
        for length, _, num_items, first_bin, per_bin, fill in plan_packing(
            Counter(lengths), capacity
        )
        for n in range(num_items)
    ]
    assert _reconstruct_bins(placements) == _pack_sequentially(lengths, capacity)


def test_plan_stays_small_for_trillions_of_items():
    counts = dict(
        enumerate(np.random.default_rng(1).integers(1, 10**10, 2048).tolist(), 1)
    )
    steps = plan_packing(counts, 2048)
    assert len(steps) < 4 * 2048 and sum(step.items for step in steps) == sum(
        counts.values()
    )


def test_assignment_is_independent_of_partitioning_with_many_duplicate_rows(spark):
    lengths = np.random.default_rng(2).integers(1, 61, 400).tolist()
    rows = [(n, 0, length) for n, length in enumerate(lengths)] + [(None, 0, 7)] * 200
    chunks_df = add_conflicting_columns(
        literal_frame(spark, rows, "doc_id long, piece int, length int")
    )
    chunks_df = chunks_df.withColumns(
        {name: chunks_df.piece for name in ("offset", "fill", "items")}
    )
    with support.settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assigned_df = packing.assign_to_sequences(chunks_df.repartition(5), 60)
    assert bag(assigned_df) == bag(
        packing.assign_to_sequences(chunks_df.coalesce(1), 60)
    )
    assert bag(assigned_df["doc_id", "piece", "length"]) == bag(rows)
    actual = _reconstruct_bins(assigned_df["sequence_id", "offset", "length"].collect())
    assert actual == _pack_sequentially([length for _, _, length in rows], 60)


@pytest.mark.parametrize("length", [None, 0, 61])
def test_rejects_invalid_length(spark, length):
    chunks_df = literal_frame(
        spark, [(1, 0, 5), (2, 0, length)], "doc_id long, piece int, length int"
    )
    with pytest.raises(ValueError, match="from 1 to 60"):
        packing.assign_to_sequences(chunks_df, 60)


def test_sequences_preserve_all_tokens_on_edge_cases(spark, tokenizer_file):
    boundary_texts = [" a" * num_tokens for num_tokens in (62, 63, 64, 127, 128)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        random_prose(1, 20_000),
        *(random_prose(n, n) for n in range(30)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "no id")]
    chunks_df = packing.chunk_documents(documents(spark, rows), tokenizer_file, 64)
    sequences_df = packing.pack_sequences(chunks_df, 64)
    unpacked_df = packing.unpack_sequences(sequences_df).select(*chunks_df.columns)
    assert bag(unpacked_df) == bag(_expected_pieces(tokenizer_file, rows, 64))
    for row in sequences_df.collect():
        assert len(row.ids) == 4 * sum(chunk.length for chunk in row.pieces) <= 4 * 64


def test_job_returns_same_rows_with_and_without_output_path(
    spark, tokenizer_file, tmp_path
):
    rows = [(n, random_prose(n, 70 * n)) for n in range(25)]
    source = write(tmp_path, documents=documents(spark, rows))
    result_df = jobs.packed_sequences(spark, source)
    assert (
        result_df.columns
        == "doc_id piece start length ids_crc32 sequence_id offset".split()
    )
    assert bag(result_df) == bag(
        jobs.packed_sequences(spark, source, str(tmp_path / "sequences"))
    )
    expected = _expected_pieces(tokenizer_file, rows, 2048)
    assert bag(r[:5] for r in result_df.collect()) == bag(
        (*r[:4], zlib.crc32(r[4])) for r in expected
    )


def test_packing_is_near_optimal_on_sample_data(spark, sample_data):
    result_df = jobs.packed_sequences(spark, str(sample_data / "sf0.01"))
    bin_sizes = [
        sum(contents)
        for contents in _reconstruct_bins(
            result_df["sequence_id", "offset", "length"].collect()
        )
    ]
    assert max(bin_sizes) <= 2048 and len(bin_sizes) <= 1.01 * sum(bin_sizes) / 2048 + 1
