"""Top-N selection without a full sort or a single-partition bottleneck."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, shiftright

from reelyard.operators.lineage import Saved, save
from reelyard.operators.numbering import number_rows

# Each histogram pass resolves this many bits of the value, so it has at most about 2^16 bins.
_BITS_PER_PASS = 16


def rank_top_n(
    rows: DataFrame, column: str, tie_breakers: Sequence[str], keep: int, name: str
) -> Saved:
    """Return the top `keep` rows by the integer `column`, with their 1-based rank in column `name`.

    Histograms find the exact cutoff value, so only rows at or above it are sorted. Rows where
    `column` is null are dropped.
    """
    non_null = save(
        rows.dropna(subset=column), low=f"min({column})", high=f"max({column})"
    )
    candidates = non_null.rows
    candidate_count = non_null.count
    if candidate_count > keep:
        cutoff, candidate_count = find_nth_highest(
            candidates, column, max(keep, 1), **non_null.metrics
        )
        candidates = candidates.where(col(column) >= cutoff)
    ranked = number_rows(
        candidates, [desc(column), *tie_breakers], name, count=non_null.count
    )
    if candidate_count <= keep:
        return ranked
    return replace(ranked.where(f"{name} <= {keep}"), count=keep)


def find_nth_highest(
    rows: DataFrame, column: str, n: int, low: int, high: int
) -> tuple[int, int]:
    """Return the `n`th highest value of `column` and the number of rows at or above it.

    The column must hold at least `n` integers between `low` and `high`. Each pass builds a
    histogram and narrows the range to the bin containing the `n`th value, so 32-bit values take at
    most two passes regardless of ties.
    """
    value, count_above = col(column).cast("long"), 0
    while True:
        shift = max((high - low).bit_length() - _BITS_PER_PASS, 0)
        histogram = (
            rows.where(value.between(low, high))
            .groupBy(shiftright(value, shift))
            .count()
        )
        for bin_id, bin_count in sorted(histogram.collect(), reverse=True):
            if count_above + bin_count >= n:
                low = bin_id << shift
                high = (bin_id + 1 << shift) - 1
                break
            count_above += bin_count
        if not shift:
            return low, count_above + bin_count
