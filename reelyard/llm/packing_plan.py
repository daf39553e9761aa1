"""Bin packing for any number of items, planned from a histogram of item lengths alone.

No bin can hold three items larger than a third of its capacity, so packing those is a matching
problem: the longest remaining item is paired with the longest one that still fits. The smaller
items are then placed using best-fit decreasing.

Bins with identical contents are tracked as a single range. Each length creates only a few new
ranges, and filling a range at least halves its free space. A plan therefore has
O(capacity * log(capacity)) steps regardless of the item count, yet gives the same placement as
packing the items one by one.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class PackingStep(NamedTuple):
    """An assignment of `items` items of one `length` to consecutive bins.

    `first_item` is the starting index among the items of that length. Each bin from `first_bin`
    onward receives `per_bin` items, placed after the `fill` capacity that is already used.
    """

    length: int
    first_item: int
    items: int
    first_bin: int
    per_bin: int
    fill: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (`gap`)."""

    gap: int
    first_bin: int
    bins: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[PackingStep]:
    """Return the steps that pack `counts[length]` items of each length. Bins are zero-indexed."""
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    packer = _BinPacker(counts, capacity)
    packer.match(sorted(length for length in counts if 3 * length > capacity))
    for length in sorted(
        (length for length in counts if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.steps


class _BinPacker:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.steps: list[PackingStep] = []
        self._counts = counts
        self._left = Counter(counts)
        self._capacity = capacity
        self._by_gap: list[_BinRange] = []
        self._bins = 0

    def match(self, lengths: list[int]) -> None:
        """Pack the large items one or two per bin. `lengths` must be sorted in ascending order."""
        while lengths:
            longest = lengths[-1]
            num_fitting = bisect_right(lengths, self._capacity - longest)
            if num_fitting == len(lengths) and self._left[longest] == 1:
                num_fitting -= 1
            pair = Counter(
                [longest, lengths[num_fitting - 1]] if num_fitting else [longest]
            )
            bin_range = self._open(
                min(self._left[length] // n for length, n in pair.items())
            )
            for length, n in pair.items():
                bin_range = self._put(bin_range, length, n)
                if not self._left[length]:
                    del lengths[bisect_left(lengths, length)]
            self._shelve(bin_range)

    def best_fit(self, length: int) -> None:
        """Place all items of one length. A bin remains the best fit until no more items fit."""
        while remaining := self._left[length]:
            best_index = bisect_left(self._by_gap, (length,))
            if best_index < len(self._by_gap):
                bin_range = self._by_gap.pop(best_index)
            else:
                bin_range = self._open(-(-remaining // (self._capacity // length)))
            per_bin = min(bin_range.gap // length, remaining)
            num_bins = min(bin_range.bins, remaining // per_bin)
            self._shelve(self._put(bin_range._replace(bins=num_bins), length, per_bin))
            self._shelve(
                _BinRange(
                    bin_range.gap,
                    bin_range.first_bin + num_bins,
                    bin_range.bins - num_bins,
                )
            )

    def _open(self, num_bins: int) -> _BinRange:
        self._bins += num_bins
        return _BinRange(self._capacity, self._bins - num_bins, num_bins)

    def _put(self, bin_range: _BinRange, length: int, per_bin: int) -> _BinRange:
        num_placed = self._counts[length] - self._left[length]
        num_items = bin_range.bins * per_bin
        fill = self._capacity - bin_range.gap
        self.steps.append(
            PackingStep(
                length, num_placed, num_items, bin_range.first_bin, per_bin, fill
            )
        )
        self._left[length] -= num_items
        return bin_range._replace(gap=bin_range.gap - per_bin * length)

    def _shelve(self, bin_range: _BinRange) -> None:
        if bin_range.gap and bin_range.bins:
            insort(self._by_gap, bin_range)
