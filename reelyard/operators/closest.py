"""Exact top-k similarity search for skewed data, where hot groups contain many of the items.

Inputs have the columns `item` and `group`, with distinct rows and no nulls. The largest groups are
never expanded into pairs. They are encoded as bits of a signature, from which a join can compute
the overlap of two items.

A first pass compares each item with a few likely neighbours to get its `floor`: a lower bound on
its k-th best similarity. Signatures are then split into short parts, and an item is compared only
with candidates whose bit pattern in some part could belong to an item above that bound.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr

from reelyard.functions.numbers import exact_ratio
from reelyard.operators.frames import literal_frame, union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.numbering import number_rows
from reelyard.operators.pairs import (
    HOT_GROUP_SIZE,
    count_cooccurrences,
    repartition_for_large_join,
)
from reelyard.operators.similarity import add_set_sizes
from reelyard.operators.windows import top_per_group

# Maximum bits per signature (one for each of the largest groups) and per signature part.
SIGNATURE_BITS = 256
_PART_BITS = 10

# Number of sort orders in the first pass, and number of lowest group hashes in each sort key.
_ORDERS = 6
_SKETCH_LENGTH = 16

# Items with the same pattern are salted into tiles of this size to spread them across tasks.
_TILE_ITEMS = 4096

# Scale lower bounds by this factor so that rounding cannot prune a pair exactly on the bound.
_LEEWAY = 1 - 1e-9

# Two lossless filters on a signature part. An item above the lower bound of `a` passes each of them
# in at least one part. Prefix filter: it cannot reach the required overlap without one of the rarer
# groups of `a`. Ratio filter: a ratio of sums never exceeds the largest ratio of its terms.
_IN_PREFIX = "(prefix & pattern_b) <> 0"
_IS_ALIKE = (
    "bit_count(pattern_a & pattern_b) >= ratio * bit_count(pattern_a | pattern_b)"
)


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, with its `shared` group count."""
    both_directions = "stack(2, item_a, item_b, item_b, item_a) AS (item_a, item_b)"
    return pairs.selectExpr(both_directions, "shared")


def rank_similar_pairs(pairs: DataFrame, set_sizes: Saved, keep: int) -> DataFrame:
    """Return the top `keep` pairs per `item_a`, with `rank_no` and the union size `either`."""
    with_sizes = add_set_sizes(pairs, set_sizes).withColumn(
        "either", expr("size_a + size_b - shared")
    )
    scored = with_sizes.withColumn("exact", exact_ratio("shared", "either"))
    top_pairs = top_per_group(scored, ["item_a"], [desc("exact"), "item_b"], keep)
    return top_pairs.select(*pairs.columns, "either", "rank_no")


def top_k_similar_items(
    memberships: DataFrame,
    set_sizes: Saved,
    at_least: int,
    keep: int,
    crowd: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return the result of `rank_similar_pairs` over all pairs sharing `at_least` or more groups.

    `memberships` should be materialized. `set_sizes` holds the `size` of each `item`, which may
    include additional groups that are treated as unique to that item.
    """
    hot_groups = memberships.groupBy("group").count().where(f"count > {crowd}")
    largest_groups = (
        hot_groups.orderBy(desc("count"), "group").limit(SIGNATURE_BITS).collect()
    )
    if not largest_groups:
        return rank_similar_pairs(
            symmetrize_pairs(count_cooccurrences(memberships, at_least, crowd)),
            set_sizes,
            keep,
        )
    group_ids = [row["group"] for row in largest_groups]
    signatures = Signatures.of(memberships, set_sizes, group_ids)
    above_bound = signatures.compared(at_least, keep).where(
        f"shared >= {at_least} AND shared >= floor * (size_a + size_b - shared)"
    )
    cooccurrences = count_cooccurrences(
        memberships.where(~col("group").isin(group_ids)), 1, crowd
    )
    total_overlaps = signatures.added_to(cooccurrences).where(f"shared >= {at_least}")
    pairs = (
        union_all(
            [
                above_bound.select("item_a", "item_b", "shared"),
                symmetrize_pairs(total_overlaps),
            ]
        )
        .groupBy("item_a", "item_b")
        .agg(expr("max(shared) AS shared"))
    )
    return rank_similar_pairs(pairs, set_sizes, keep)


@dataclass(frozen=True)
class Signatures:
    """Bitmask signatures of the items that belong to any of `width` groups.

    `items` holds each item's `size`, its bit positions (`bits`) and their 64-bit bitmask words.
    """

    items: Saved
    width: int

    @classmethod
    def of(
        cls, memberships: DataFrame, set_sizes: Saved, group_ids: list
    ) -> "Signatures":
        """Build signatures with one bit per group. `group_ids` must be ordered largest first."""
        schema_ddl = (
            f"bit int, group {memberships.schema['group'].dataType.simpleString()}"
        )
        group_bits = literal_frame(
            memberships.sparkSession, enumerate(group_ids), schema_ddl
        )
        bitmask_aggs = (
            expr(f"bit_or(IF(bit DIV 64 = {i}, shiftleft(1L, bit % 64), 0L)) AS {word}")
            for i, word in enumerate(_bitmask_columns(len(group_ids)))
        )
        items = (
            skew_join(memberships, group_bits, "group")
            .groupBy("item")
            .agg(expr("sort_array(collect_list(bit)) AS bits"), *bitmask_aggs)
        )
        return cls(
            save(items.join(set_sizes.only("item", "size").lookup, "item")),
            len(group_ids),
        )

    def added_to(self, pairs: DataFrame) -> DataFrame:
        """Add the number of common signature bits to each pair's `shared` count."""
        for side in "ab":
            bitmasks = self.items.only(
                "item", "size", *_bitmask_columns(self.width)
            ).lookup
            pairs = skew_join(
                pairs, bitmasks.selectExpr(*self._as(side)), f"item_{side}", "left"
            )
        return pairs.selectExpr(
            "item_a", "item_b", f"shared + nvl({self._common}, 0) AS shared"
        )

    def compared(self, at_least: int, keep: int) -> DataFrame:
        """Return pairs that may reach the `floor` of `item_a`, with sizes and `shared` bit counts.

        Each item uses whichever filter yields fewer candidates. A pair may appear once per part.
        """
        parts = save(self._parts(at_least, keep))
        patterns = save(
            parts.rows.groupBy("part", expr("pattern AS pattern_b")).agg(
                expr("count(*) AS holders"),
                expr(f"ceil(count(*) / {_TILE_ITEMS}) AS tiles"),
            )
        )
        probes = parts.rows.where("ratio IS NOT NULL").selectExpr(
            *self._as("a"), "part", "pattern AS pattern_a", "prefix", "floor", "ratio"
        )
        probes = repartition_for_large_join(
            probes, parts.count * self.items.count, "item_a"
        )

        def join_overlapping_patterns(df: DataFrame) -> DataFrame:
            return df.join(patterns.lookup, "part").where(
                "(pattern_a & pattern_b) <> 0"
            )

        prefix_savings = f"sum(holders * (int({_IS_ALIKE}) - int({_IN_PREFIX})))"
        filter_choice = (
            join_overlapping_patterns(probes)
            .groupBy("item_a")
            .agg(expr(f"{prefix_savings} > 0 AS by_prefix"))
        )
        tiled_probes = (
            join_overlapping_patterns(checkpoint(probes.join(filter_choice, "item_a")))
            .where(f"IF(by_prefix, {_IN_PREFIX}, {_IS_ALIKE})")
            .withColumn("tile", expr("explode(sequence(0L, tiles - 1))"))
        )
        pattern_index = save(
            parts.rows.selectExpr(*self._as("b"), "part", "pattern AS pattern_b")
            .join(patterns.lookup, ["part", "pattern_b"])
            .withColumn("tile", expr("pmod(xxhash64(item_b), tiles)"))
            .drop("holders", "tiles")
        )
        return (
            skew_join(tiled_probes, pattern_index.lookup, ["part", "pattern_b", "tile"])
            .where("item_a <> item_b")
            .selectExpr(
                "item_a",
                "item_b",
                "size_a",
                "size_b",
                "floor",
                f"{self._common} shared",
            )
        )

    @property
    def _common(self) -> str:
        bit_counts = (
            f"bit_count({word}_a & {word}_b)" for word in _bitmask_columns(self.width)
        )
        return f"bigint({' + '.join(bit_counts)})"

    def _as(self, side: str) -> list[str]:
        return [
            f"{name} AS {name}_{side}"
            for name in ("item", "size", *_bitmask_columns(self.width))
        ]

    def _floors(self, items: DataFrame, at_least: int, keep: int) -> DataFrame:
        """Return each item's `keep`-th best similarity among its sort-order neighbours, or null.

        Items with the same lowest group hashes are likely to be similar. The more items there are,
        the more of those hashes adjacent items have in common.
        """
        sorted_hashes = "array_sort(transform(bits, bit -> hash(order_no, bit)))"
        sketches = (
            items.withColumn("order_no", expr(f"explode(sequence(1, {_ORDERS}))"))
            .withColumn("sketch", expr(f"slice({sorted_hashes}, 1, {_SKETCH_LENGTH})"))
            .drop("bits")
        )
        numbered = number_rows(
            sketches, ["order_no", "sketch", "size", "item"], "place"
        ).rows
        left, right = (
            numbered.selectExpr(f"place DIV {3 * keep + 2} block", *self._as(side))
            for side in "ab"
        )
        similarities = "collect_set(struct(shared / (size_a + size_b - shared) AS similarity, item_b))"
        return (
            left.join(right, "block")
            .withColumn("shared", expr(self._common))
            .where(f"item_a <> item_b AND shared >= {at_least}")
            .groupBy(expr("item_a AS item"))
            .agg(
                expr(
                    f"get(sort_array({similarities}, false), {keep - 1}).similarity AS floor"
                )
            )
        )

    def _parts(self, at_least: int, keep: int) -> DataFrame:
        """Return one row per item and non-empty signature part, with the inputs of both filters.

        `prefix` excludes the item's largest groups, one fewer than the required overlap. `ratio`
        is the minimum similarity required of the signature bits alone, or null if the item has too
        few bits to reach its lower bound.
        """
        num_parts = -(-self.width // _PART_BITS)

        def build_pattern_sql(bits_sql: str) -> str:
            mask = f"IF(bit % {num_parts} = part, shiftleft(1, int(bit DIV {num_parts})), 0)"
            return f"aggregate({bits_sql}, 0, (flags, bit) -> flags | {mask})"

        items = self.items.rows.where(f"size(bits) >= {at_least}")
        min_overlap = f"int(greatest({at_least}, ceil(floor * size)))"
        min_ratio = "floor * size(bits) / (size(bits) - floor * (size - size(bits)))"
        nonempty_parts = f"array_distinct(transform(bits, bit -> bit % {num_parts}))"
        return (
            items.join(self._floors(items, at_least, keep), "item", "left")
            .withColumn("floor", expr(f"nvl(floor, 0) * {_LEEWAY}D"))
            .withColumn("part", explode(expr(nonempty_parts)))
            .selectExpr(
                "* EXCEPT (bits)",
                f"{build_pattern_sql('bits')} AS pattern",
                f"{build_pattern_sql(f'slice(bits, {min_overlap}, {self.width})')} AS prefix",
                f"IF(size(bits) >= {min_overlap}, {min_ratio}, NULL) AS ratio",
            )
        )


def _bitmask_columns(num_bits: int) -> list[str]:
    return [f"word{i}" for i in range(-(-num_bits // 64))]
