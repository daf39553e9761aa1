"""Deterministic random values derived from a seed and a row id.

`rand(seed)` depends on partitioning, so a retry with different input splits gives different values.
Hashing the row id does not, which makes generated tables reproducible on any cluster.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, pmod, split, when, xxhash64

from reelyard.functions.times import timestamp_ntz_literal


@dataclass(frozen=True)
class Draws:
    """A deterministic random value generator for the rows of `table`, keyed by `row`.

    Every draw has a label. Draws with different labels are independent; reusing a label returns
    the same value.
    """

    seed: int
    table: str
    row: str | Column

    def bits(self, label: str) -> Column:
        """Return 64 random bits."""
        digest = hashlib.sha256(f"{self.seed}/{self.table}/{label}".encode()).digest()
        return xxhash64(lit(int.from_bytes(digest[:8], "big", signed=True)), self.row)

    def below(self, label: str, bound: int | Column) -> Column:
        """Return a uniformly distributed integer in `[0, bound)`."""
        return pmod(self.bits(label), lit(bound))

    def one_of(self, label: str, words: Sequence[str]) -> Column:
        """Sample one of `words` uniformly at random."""
        return split(lit(" ".join(words)), " ")[self.below(label, len(words))]

    def weighted(self, label: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` with probability proportional to its weight."""
        sample = self.below(label, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()), strict=True)
        return coalesce(
            *(
                when(sample < threshold, value)
                for value, threshold in cumulative_weights
            )
        )

    def between(self, label: str, start: datetime, end: datetime) -> Column:
        """Return a random timestamp in `[start, end]`, a whole number of seconds before `end`."""
        offset_seconds = self.below(label, int((end - start).total_seconds()) + 1)
        return timestamp_ntz_literal(end) - offset_seconds * expr("INTERVAL 1 SECOND")

    def item(self, label: str, index: Column) -> "Draws":
        """Return an independent generator for the array element at `index` within the row."""
        return Draws(self.seed, self.table, xxhash64(self.bits(label), index))
