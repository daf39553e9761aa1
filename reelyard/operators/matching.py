"""Match a large table against materialized keys without shuffling non-matching rows.

Keys within the session's broadcast threshold are broadcast. For larger key sets, a Bloom filter is
broadcast instead, and only the rows that pass it enter the exact join. If the filter would also be
too large, all rows enter the join. The result is the same in each case. Keys may contain
duplicates, and nulls never match.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelyard.operators.bloom import BloomFilter
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved

# Up to this many keys are inlined in a predicate, which is pushed down to enable data skipping.
SMALL_KEY_SET_SIZE = 200

# The reader checks IN lists up to this length value by value, and longer ones only as a range.
_MAX_IN_LIST_KEYS = 10


def keep_matching(rows: DataFrame, keys: Saved) -> DataFrame:
    """Semi-join `rows` with `keys` on all columns of `keys`."""
    key_cols = keys.rows.columns
    candidates = keys.narrow_down(rows, *key_cols)
    matched = (
        candidates
        if keys.is_small
        else skew_join(candidates, keys.rows.distinct(), key_cols, "left_semi")
    )
    return matched.select(*rows.columns)


def drop_matching(rows: DataFrame, keys: Saved) -> DataFrame:
    """Anti-join `rows` with `keys`. Rows that fail the Bloom filter are rescanned, not shuffled."""

    def anti_join(df: DataFrame) -> DataFrame:
        keys_df = keys.lookup if keys.is_small else keys.rows.distinct()
        return skew_join(df, keys_df, keys_df.columns, "left_anti").select(
            *rows.columns
        )

    bloom = None if keys.is_small else BloomFilter.between(rows, keys.rows, keys.count)
    return (
        bloom.failing(rows).union(anti_join(bloom.passing(rows)))
        if bloom
        else anti_join(rows)
    )


def mark_candidates(rows: DataFrame, keys: Saved, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` for rows that may match `keys`, without a shuffle.

    `keys` must be distinct. There are no false negatives, and false positives occur only when the
    keys are too large to broadcast.
    """
    if not keys.count:
        return rows.withColumn(flag_col, lit(False))
    if keys.is_small:
        return mark_matches(rows, keys.lookup, flag_col)
    bloom = BloomFilter.between(rows, keys.rows, keys.count)
    return (
        bloom.marking(rows, flag_col) if bloom else rows.withColumn(flag_col, lit(True))
    )


def prefiltered_join(rows: DataFrame, right: Saved, *key_cols: str) -> DataFrame:
    """Inner-join on `key_cols`, optimized for when only a fraction of `rows` matches `right`."""
    return skew_join(
        rows if right.is_small else right.narrow_down(rows, *key_cols),
        right.lookup,
        key_cols,
    )


def lookup_by_keys(stored: DataFrame, keys: Saved) -> DataFrame:
    """Like `keep_matching`, for one column on which the files are sorted or have Bloom filters."""
    if keys.count > SMALL_KEY_SET_SIZE:
        return keep_matching(stored, keys)
    (column,) = keys.rows.columns
    return with_values(stored, column, [row[0] for row in keys.rows.collect()])


def with_values(stored: DataFrame, column: str, values: list) -> DataFrame:
    """Keep rows whose `column` is in `values`, using a predicate that can be pushed down."""
    values = list(dict.fromkeys(values))
    chunk_size = _MAX_IN_LIST_KEYS if len(values) <= SMALL_KEY_SET_SIZE else len(values)
    predicates = (
        col(column).isin(values[i : i + chunk_size])
        for i in range(0, len(values), chunk_size)
    )
    return stored.where(reduce(or_, predicates, lit(False)))
