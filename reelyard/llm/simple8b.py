"""Simple-8b encoding (Anh and Moffat, 2010) for unsigned 32-bit ids, vectorised across blocks.

The top four bits of each 64-bit little-endian word hold a selector, which determines how many
equal-width slots the other 60 bits are split into. A slot stores its id plus one, or 0 as an escape
marker. Large ids are escaped to a separate array because they would widen every slot in their word.
Each block of `BLOCK_SIZE` ids starts a new word, and its offsets into both arrays are stored, so
any range can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 1024
ESCAPE_THRESHOLD = 2**20 - 1

# Number of slots per word for each selector. Each slot is 60 // slots bits wide.
SLOTS_PER_SELECTOR = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)

_PAYLOAD_BITS = 60


class PackedIds(NamedTuple):
    """Encoded ids. Each offsets array ends with the length of the array it indexes."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def pack(ids: np.ndarray) -> PackedIds:
    """Encode ids greedily, packing as many consecutive ids as fit into each word."""
    escape_indices = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    values = ids.astype(np.uint32) + np.uint32(1)
    values[escape_indices] = 0
    block_bounds = np.append(np.arange(0, len(ids), BLOCK_SIZE), len(ids))
    best_selectors = _find_best_selectors(values)
    word_starts = _find_word_starts(best_selectors, block_bounds)
    selectors = best_selectors[word_starts]
    words = selectors.astype("<u8") << np.uint64(_PAYLOAD_BITS)
    for word_indices, num_slots, bit_width in _group_by_selector(selectors):
        payload = np.zeros(len(word_indices), np.uint64)
        positions = word_starts[word_indices]
        for slot in range(num_slots):
            payload |= values[positions + slot].astype(np.uint64) << np.uint64(
                slot * bit_width
            )
        words[word_indices] |= payload
    offsets = np.searchsorted(word_starts, block_bounds), np.searchsorted(
        escape_indices, block_bounds
    )
    return PackedIds(words, ids[escape_indices].astype("<u4"), *offsets)


def unpack(packed: PackedIds, start: int, stop: int) -> np.ndarray:
    """Return the ids at positions [start, stop), decoding only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    stop_block = -(-stop // BLOCK_SIZE)
    words = packed.words[
        packed.word_offsets[start_block] : packed.word_offsets[stop_block]
    ]
    selectors = (words >> np.uint64(_PAYLOAD_BITS)).astype(np.uint8)
    slot_counts = np.array(SLOTS_PER_SELECTOR)[selectors]
    word_starts = np.cumsum(slot_counts) - slot_counts
    values = np.zeros(slot_counts.sum(), np.uint32)
    for word_indices, num_slots, bit_width in _group_by_selector(selectors):
        payload = words[word_indices]
        positions = word_starts[word_indices]
        mask = np.uint64(2**bit_width - 1)
        for slot in range(num_slots):
            values[positions + slot] = (payload >> np.uint64(slot * bit_width)) & mask
    ids = values - np.uint32(1)
    ids[values == 0] = packed.escapes[
        packed.escape_offsets[start_block] : packed.escape_offsets[stop_block]
    ]
    return ids[start - start_block * BLOCK_SIZE : stop - start_block * BLOCK_SIZE]


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, slot count, bit width) for each used selector with a nonzero width."""
    for selector, num_slots in enumerate(SLOTS_PER_SELECTOR):
        word_indices = np.flatnonzero(selectors == selector)
        if len(word_indices) and num_slots <= _PAYLOAD_BITS:
            yield word_indices, num_slots, _PAYLOAD_BITS // num_slots


def _find_best_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, find the selector that packs the most values in a word starting there."""
    best_selectors = np.full(len(values), len(SLOTS_PER_SELECTOR) - 1, np.uint8)
    remaining_in_block = np.resize(
        np.arange(BLOCK_SIZE, 0, -1, dtype=np.uint16), len(values)
    )
    window_max, window_size = values, 1
    for num_slots in reversed(SLOTS_PER_SELECTOR[:-1]):
        shift = num_slots - window_size
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        window_size = num_slots
        fits = (window_max < 2 ** (_PAYLOAD_BITS // num_slots)) & (
            remaining_in_block[: len(window_max)] >= num_slots
        )
        if not fits.any():
            break
        best_selectors[: len(fits)] -= fits
    return best_selectors


def _find_word_starts(
    best_selectors: np.ndarray, block_bounds: np.ndarray
) -> np.ndarray:
    """Return the start position of each word, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(best_selectors), bool)
    slot_counts = np.array(SLOTS_PER_SELECTOR)
    positions = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + slot_counts[best_selectors[positions]]
        is_active = positions < ends
        positions = positions[is_active]
        ends = ends[is_active]
    return np.flatnonzero(is_start)
