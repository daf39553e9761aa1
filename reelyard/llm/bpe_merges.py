"""Apply the ranked merges of a byte-level BPE vocabulary using Spark higher-order functions."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_repeat,
    concat,
    flatten,
    get,
    least,
    lit,
    replace,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    trim,
    when,
)

from reelyard.llm.columns import large_literal, let

_MAX_SHORT_WORD_LENGTH = 120
_POSITION_BITS = 8
_BUCKET_STEP = 2039


def apply_merges(words: Column, ranks: Mapping[bytes, int]) -> Column:
    """Return the token ids of each word in an array. A word is a non-empty array of byte ranks."""
    size = 1 << (max(ranks.values()) + 1).bit_length()
    literal = RankMap.literal(build_merge_ranks(ranks), size)
    return let(literal, lambda table: transform(words, RankMap(table, size).merge))


def build_merge_ranks(ranks: Mapping[bytes, int]) -> dict[tuple[int, int], int]:
    """Map the pair of token ids that merges into each multi-byte token to that token's rank.

    Raises `ValueError` unless the ranks come from a trained byte-level vocabulary. In such a
    vocabulary a merge only creates pairs of higher rank, so all occurrences of the lowest-ranked
    pair can be merged at once.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary has a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, rank) for left, right in pairwise(parts)
            ]
            if min(pair_ranks) >= rank:
                raise ValueError(f"No earlier merges lead to the token {token!r}")
            pos = pair_ranks.index(min(pair_ranks))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges


@dataclass(frozen=True)
class RankMap:
    """A literal lookup table from token id pairs to merge ranks, and the merge logic that uses it.

    Spark map lookups are linear scans, so the table is hashed into `size` small buckets, where
    `size` is a power of two greater than every id. Ranks are stored as negative numbers so that
    they sort before all ids, with their low bits reserved for a position in the word.
    """

    table: Column
    size: int

    @staticmethod
    def literal(merges: Mapping[tuple[int, int], int], size: int) -> Column:
        """Build the literal for `table`. Within a bucket, the left id determines the right id."""
        buckets: list[dict[int, int]] = [{} for _ in range(size)]
        for (left, right), rank in merges.items():
            buckets[(left * _BUCKET_STEP + right) % size][left] = (
                rank - size
            ) << _POSITION_BITS
        string_keyed = large_literal(
            [bucket or None for bucket in buckets], "array<map<string,int>>"
        )
        return string_keyed.cast("array<map<int,int>>")

    def merge(self, word: Column) -> Column:
        """Return the token ids after all merges. The two strategies differ only in performance."""
        is_short = F.size(word) <= _MAX_SHORT_WORD_LENGTH
        return when(is_short, self._place_by_place(word)).otherwise(
            self._rank_by_rank(word)
        )

    def _rank(self, left: Column, right: Column) -> Column:
        return self.table[(left * _BUCKET_STEP + right).bitwiseAND(self.size - 1)][left]

    def _merged_id(self, stored_rank: Column) -> Column:
        return shiftright(stored_rank, _POSITION_BITS) + self.size

    def _place_by_place(self, word: Column) -> Column:
        """Merge one pair per step, interleaving ranks with ids so each needs only two lookups."""
        sentinel = lit(self.size - 1)
        null_rank = lit(None).cast("int")

        def merge_step(acc: Column, _: Column) -> Column:
            def merge_pair(best: Column) -> Column:
                pos = best.bitwiseAND(2**_POSITION_BITS - 1)
                merged = self._merged_id(best)
                ranks = self._rank(acc[pos - 3], merged), self._rank(
                    merged, acc[pos + 3]
                )
                head = F.slice(acc, 1, pos - 2)
                tail = F.slice(acc, pos + 4, 2 * _MAX_SHORT_WORD_LENGTH)
                return concat(head, array(ranks[0], merged, ranks[1]), tail)

            # Packing positions into the ranks locates the minimum faster than `array_position`.
            best = array_min(transform(acc, lambda x, i: x + i))
            return when(array_min(acc) >= 0, acc).otherwise(let(best, merge_pair))

        def with_rank(token_id: Column, i: Column) -> Column:
            return array(token_id, self._rank(token_id, get(word, i + 1)))

        interleaved = flatten(transform(word, with_rank))
        initial = concat(array(sentinel, null_rank), interleaved, array(sentinel))
        return aggregate(
            word, initial, merge_step, lambda acc: F.filter(acc, lambda x: x < sentinel)
        )

    def _rank_by_rank(self, word: Column) -> Column:
        """Merge all occurrences of the lowest-ranked pair per step, using string replacement."""

        def make_state(ids: Column, done: bool) -> Column:
            return struct(ids.alias("ids"), lit(done).alias("done"))

        def serialize(ids: Column) -> Column:
            return concat(
                lit(" "), array_join(ids.cast("array<string>"), "  "), lit(" ")
            )

        def merge_step(state: Column, _: Column) -> Column:
            ids = state["ids"]

            def merge_best_pair(ranks: Column) -> Column:
                best = array_min(ranks)
                pair = F.slice(ids, array_position(ranks, best).cast("int"), 2)
                text = replace(
                    *map(serialize, (ids, pair, array(self._merged_id(best))))
                )
                merged = split(trim(text), "  ").cast("array<int>")
                return when(best.isNull(), make_state(ids, True)).otherwise(
                    make_state(merged, False)
                )

            pair_ranks = transform(
                ids, lambda token_id, i: self._rank(token_id, get(ids, i + 1))
            )
            return when(state["done"], state).otherwise(
                let(pair_ranks, merge_best_pair)
            )

        # Each rank is merged at most once. Spark copies the state even in no-op steps, so the
        # loop is nested to skip most of them.
        max_steps = least(F.size(word), lit(self.size))
        iterations = array_repeat(lit(0), sqrt(max_steps).cast("int") + 1)

        def run_inner_loop(state: Column, _: Column) -> Column:
            return when(state["done"], state).otherwise(
                aggregate(iterations, state, merge_step)
            )

        return aggregate(
            iterations,
            make_state(word, False),
            run_inner_loop,
            lambda state: state["ids"],
        )
