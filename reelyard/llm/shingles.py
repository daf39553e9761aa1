"""Word shingle sets, with fast similarity sketches and exact intersection counts.

Texts are split on ASCII whitespace, and only A to Z are lowercased. A text's shingle set contains
its distinct n-grams of `shingle_size` words. A shorter text yields a single shingle of all its
words, and a text without words yields an empty set.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelyard.llm.arrays import (
    ODD_MULTIPLIER,
    distinct,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from reelyard.llm.words import NOT_WHITESPACE, TokenizedTexts, hash_texts, split_words

_EMPTY_BIN = np.uint64(2**64 - 1)
_ROUND_BITS = 16
_COLUMN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ShingleSets:
    """One sorted shingle set per text. Set i is `members[offsets[i] : offsets[i + 1]]`."""

    members: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of members of each set."""
        return np.diff(self.offsets)


def build_hashed_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's shingles as 64-bit hashes that are consistent across tasks."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    padded, starts, offsets = _pad_short_texts(
        words, hash_texts(words.vocabulary)[words.codes], 0, shingle_size
    )
    rolling_hashes = padded.copy()
    for shift in range(1, shingle_size):
        rolling_hashes *= ODD_MULTIPLIER
        rolling_hashes[:-shift] += padded[shift:]
    hashes = rolling_hashes[starts]
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return ShingleSets(
        hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
    )


def build_exact_shingles(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's shingles as integer ids that are collision-free within this call."""
    words = split_words(pc.ascii_lower(texts), NOT_WHITESPACE)
    padded, starts, offsets = _pad_short_texts(words, words.codes, -1, shingle_size)
    ngrams = padded[starts[:, None] + np.arange(shingle_size)]
    binary_type = pa.binary(shingle_size * ngrams.itemsize)
    ngram_bytes = pa.Array.from_buffers(
        binary_type, len(starts), [None, pa.py_buffer(ngrams.ravel())]
    )
    shingle_ids = ngram_bytes.dictionary_encode().indices.to_numpy()
    stride = len(starts) + 1
    keys = distinct(offsets_to_row_indices(offsets) * stride + shingle_ids)
    return ShingleSets(
        keys % stride, np.searchsorted(keys, np.arange(len(texts) + 1) * stride)
    )


def compute_fingerprints(sets: ShingleSets) -> list[bytes]:
    """Return a 128-bit hash of each shingle set."""
    bounds = pairwise(sets.offsets.tolist())
    return [xxhash.xxh3_128_digest(sets.members[start:stop]) for start, stop in bounds]


def compute_fast_sketches(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Compute each set's fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) as int32.

    Each round hashes every member to a bin and a value, and a bin keeps the minimum value from the
    earliest round. After the first `num_bins` rounds, another `num_bins` rounds send all members to
    each bin in turn, so no bin stays empty. Two sketches match in a bin with probability equal to
    the Jaccard similarity, and the match count is at least as concentrated as with independent
    MinHash values. A set is skipped once all its bins are filled, which takes about
    `num_bins * log(num_bins)` hashes or one round.
    """
    sketches = np.full((len(sets.sizes), num_bins), _EMPTY_BIN)
    members = sets.members
    rows = offsets_to_row_indices(sets.offsets)
    for round_index, seed in enumerate(
        splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    ):
        if not len(members):
            break
        hashes = splitmix64(members ^ seed)
        bin_indices = (
            (hashes & np.uint64(2**_ROUND_BITS - 1)).view(np.int64) * num_bins
        ) >> _ROUND_BITS
        flat_indices = rows * num_bins + (
            bin_indices if round_index < num_bins else round_index - num_bins
        )
        values = (hashes >> np.uint64(_ROUND_BITS)) | np.uint64(
            round_index << (64 - _ROUND_BITS)
        )
        np.minimum.at(sketches.ravel(), flat_indices, values)
        has_empty_bins = (sketches.max(axis=1) == _EMPTY_BIN)[rows]
        members = members[has_empty_bins]
        rows = rows[has_empty_bins]
    return sketches.astype(np.uint32).view(np.int32)


def count_paired_overlaps(sets: ShingleSets) -> np.ndarray:
    """Given 2n exact shingle sets, return the intersection size of sets i and n + i for each i."""
    num_pairs = len(sets.sizes) // 2
    stride = sets.members.max(initial=0) + 1
    keys = np.sort(
        offsets_to_row_indices(sets.offsets) % num_pairs * stride + sets.members
    )
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] // stride, minlength=num_pairs)


def count_cross_overlaps(
    sets: ShingleSets, labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` set with each `right` set, for exact shingles.

    Members that occur under only one of the `labels` are skipped, so the counts are valid only
    between sets with different labels.
    """
    order = np.argsort(sets.members, kind="stable")
    members = sets.members[order]
    rows = offsets_to_row_indices(sets.offsets)[order]
    is_shared = np.zeros(members.max(initial=0) + 1, bool)
    is_shared[
        members[1:][(members[1:] == members[:-1]) & (np.diff(labels[rows]) != 0)]
    ] = True
    shared_mask = is_shared[members]
    columns = (np.cumsum(is_shared) - 1)[members[shared_mask]]
    rows = rows[shared_mask]
    num_shared = is_shared.sum()
    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE])
        )
        membership = np.zeros(
            (len(labels), min(_COLUMN_BATCH_SIZE, num_shared - start)), np.float32
        )
        membership[rows[batch_slice], columns[batch_slice] - start] = 1
        overlaps += membership[left] @ membership[right].T
    return overlaps.astype(np.int64)


def _pad_short_texts(
    words: TokenizedTexts, values: np.ndarray, pad_value: int, shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Pad non-empty texts that have fewer than `shingle_size` words.

    Return the padded values, the start index of each shingle, and the per-text shingle offsets.
    """
    counts = words.counts
    pad_counts = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    padded = np.insert(values, np.repeat(words.offsets[1:], pad_counts), pad_value)
    shingle_counts = np.maximum(counts + pad_counts - shingle_size + 1, 0)
    return (
        padded,
        concat_ranges(lengths_to_offsets(counts + pad_counts)[:-1], shingle_counts),
        lengths_to_offsets(shingle_counts),
    )
