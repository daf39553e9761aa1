"""A Bloom filter over join keys, built and probed using only DataFrame operations.

A key set that is too large to broadcast still fits in a few bits per key. Broadcasting those bits
lets each task identify almost all non-matching rows and exclude them from the shuffle.

This is a blocked Bloom filter: all bits of a key fall in one 64-bit word (Putze, Sanders and
Singler, 2007), so building it is an aggregation and probing it is a single lookup. The words are
broadcast in pages, one page per row.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.types import DataType, IntegralType, LongType

# Config key for the maximum size of a broadcast filter. Set it to 0 to disable Bloom filters.
MAX_BYTES_CONF_KEY = "spark.reelyard.bloomFilter.maxBytes"
DEFAULT_MAX_BYTES = 128 << 20

# The false positive rate is 1 in 200 at 16 bits per key and 1 in 4 at 3. Fewer bits don't pay off.
BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 3

_MAX_PROBES = 4
_WORDS_PER_PAGE = 1024


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `words` 64-bit words, where each row of `keys` sets `probes` bits in one word."""

    keys: DataFrame
    words: int
    probes: int

    @classmethod
    def between(
        cls, df: DataFrame, keys: DataFrame, num_keys: int
    ) -> "BloomFilter | None":
        """Create a filter over at most `num_keys` keys, for probing the same columns of `df`.

        Returns None if the filter would be too large, or if mismatched column types could make
        equal values hash differently.
        """
        max_bytes = int(
            keys.sparkSession.conf.get(MAX_BYTES_CONF_KEY, str(DEFAULT_MAX_BYTES))
        )
        num_words = min(num_keys * BITS_PER_KEY // 64 + 1, max_bytes // 8)
        bits_per_key = 64 * num_words / max(num_keys, 1)
        types_match = all(
            _hash_input_type(df, name) == _hash_input_type(keys, name)
            for name in keys.columns
        )
        if not types_match or bits_per_key < _MIN_BITS_PER_KEY:
            return None
        return cls(keys, num_words, min(round(0.6 * bits_per_key), _MAX_PROBES))

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus some false positives."""
        return self._probe(df, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows rejected by the filter, which are guaranteed not to match any key."""
        return self._probe(df, "left_anti")

    def marking(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` that is true for rows that pass the filter."""
        might_match = col("_bloom_page").isNotNull().alias(flag_col)
        return self._probe(df, "left").select(*df.columns, might_match)

    def _place(self) -> tuple[str, str]:
        """Return SQL expressions for a row's word index and its bitmask within that word."""
        key_types = {
            name: _hash_input_type(self.keys, name).simpleString()
            for name in self.keys.columns
        }
        hash_inputs = ", ".join(
            f"CAST(`{name}` AS {dtype})" for name, dtype in key_types.items()
        )
        key_hash = f"xxhash64({hash_inputs})"
        bit_offsets = (
            f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(self.probes)
        )
        masks = (f"shiftleft(1L, {offset})" for offset in bit_offsets)
        word_index = f"shiftrightunsigned({key_hash}, {6 * _MAX_PROBES}) % {self.words}"
        return f"({word_index})", f"({' | '.join(masks)})"

    def _pages(self) -> DataFrame:
        word_index, mask = self._place()
        zero_words = self.keys.sparkSession.range(self.words).selectExpr(
            "id AS word", "0L AS bits"
        )
        return (
            zero_words.union(self.keys.selectExpr(word_index, mask))
            .groupBy("word")
            .agg(expr("bit_or(bits) AS bits"))
            .groupBy(expr(f"word DIV {_WORDS_PER_PAGE} AS _bloom_page"))
            .agg(
                expr(
                    "sort_array(collect_list(struct(word, bits))).bits AS _bloom_words"
                )
            )
        )

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        # Avoid an inner join here: the optimizer would reorder the exact join ahead of it.
        word_index, mask = self._place()
        all_bits_set = f"""_bloom_page = {word_index} DIV {_WORDS_PER_PAGE}
                     AND ({mask} & ~_bloom_words[int({word_index} % {_WORDS_PER_PAGE})]) = 0"""
        return df.join(broadcast(self._pages()), expr(all_bits_set), how)


def _hash_input_type(df: DataFrame, column: str) -> DataType:
    dtype = df.schema[column].dataType
    return LongType() if isinstance(dtype, IntegralType) else dtype
