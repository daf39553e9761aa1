"""Exact counts of the groups that two items share, with skew handling for hot groups.

Inputs have the columns `item` and `group`, with distinct rows and no nulls.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr, lit

from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import checkpoint, save
from reelyard.operators.windows import top_per_group
from reelyard.session import shuffle_partitions

# A group with more members than this is hot. Also the side length of a tile in the tiled self-join.
HOT_GROUP_SIZE = 256

_REPARTITION_PAIR_THRESHOLD = 5_000_000


def repartition_for_large_join(
    df: DataFrame, estimated_pairs: float | None, *keys: str
) -> DataFrame:
    """Repartition a join input to full parallelism if `estimated_pairs` is large.

    Spark picks the partition count from the input size, so a small input with a large join output
    would otherwise run on few tasks.
    """
    if (estimated_pairs or 0) < _REPARTITION_PAIR_THRESHOLD:
        return df
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


def count_cooccurrences(
    memberships: DataFrame,
    at_least: int,
    crowd: int = HOT_GROUP_SIZE,
    pair_filter: str = "true",
) -> DataFrame:
    """Return pairs `item_a` < `item_b` with at least `at_least` common groups, counted in `shared`.

    `crowd` is the size above which a group is hot. `pair_filter` is an SQL predicate on the two
    items. It is evaluated in the join, before the pairs are shuffled.
    """
    both_sides = memberships.selectExpr("stack(2, 'a', 'b') AS side", "item", "group")
    return _count_with_prefix_filter(
        both_sides, memberships, f"item_a < item_b AND {pair_filter}", at_least, crowd
    )


def count_cooccurrences_between(
    left_df: DataFrame, right_df: DataFrame, at_least: int, crowd: int = HOT_GROUP_SIZE
) -> DataFrame:
    """Like `count_cooccurrences`, for an `item_a` from the left and a different `item_b` from the right."""
    both_sides = union_all(
        [left_df.withColumn("side", lit("a")), right_df.withColumn("side", lit("b"))]
    )
    return _count_with_prefix_filter(
        both_sides, both_sides, "item_a <> item_b", at_least, crowd
    )


def _count_with_prefix_filter(
    both_sides: DataFrame,
    memberships: DataFrame,
    pair_filter: str,
    at_least: int,
    crowd: int,
) -> DataFrame:
    """Count co-occurrences using prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

    Each item's `at_least - 1` largest hot groups form its suffix, which is excluded from the
    self-join. Two items with `at_least` common groups still match on the smallest of them, so no
    pair is lost and the largest groups are never expanded into pairs. Suffix groups are then
    counted for the candidate pairs only.
    """
    group_sizes = save(
        memberships.groupBy("group").count(),
        most="max(count)",
        pairs="sum(pow(count, 2))",
    )
    estimated_pairs = group_sizes.metrics["pairs"]
    if (group_sizes.metrics["most"] or 0) <= crowd:
        untiled = both_sides.withColumn("tiles", lit(1))
        return _count_tiled_pairs(untiled, pair_filter, estimated_pairs).where(
            f"shared >= {at_least}"
        )

    hot_groups = save(group_sizes.rows.where(f"count > {crowd}"))
    hot_memberships = checkpoint(skew_join(both_sides, hot_groups.lookup, "group"))
    suffixes = top_per_group(
        hot_memberships, ["side", "item"], [desc("count"), "group"], at_least - 1
    )
    suffixes = checkpoint(suffixes.select("side", "item", "group"))
    prefixes = checkpoint(both_sides.join(suffixes, suffixes.columns, "left_anti"))
    tile_counts = prefixes.groupBy("group").agg(
        expr(f"ceil(count(*) / {2 * crowd}) AS tiles")
    )
    tiled = skew_join(prefixes, tile_counts.where("tiles > 1"), "group", "left").fillna(
        {"tiles": 1}
    )
    return _add_suffix_counts(
        _count_tiled_pairs(tiled, pair_filter, estimated_pairs),
        suffixes,
        hot_memberships,
        at_least,
    )


def _count_tiled_pairs(
    both_sides: DataFrame, pair_filter: str, estimated_pairs: float | None
) -> DataFrame:
    """Count common groups per pair, splitting each group's self-join into a `tiles` by `tiles` grid."""
    join_keys = ["group", "tile_a", "tile_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        tiled = both_sides.where(f"side = '{side}'").selectExpr(
            "group",
            f"item AS item_{side}",
            f"pmod(xxhash64(item), tiles) AS tile_{side}",
            f"explode(sequence(0L, tiles - 1)) AS tile_{other_side}",
        )
        return repartition_for_large_join(tiled, estimated_pairs, *join_keys)

    joined = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .where(pair_filter)
    )
    return joined.groupBy("item_a", "item_b").agg(expr("count(*) AS shared"))


def _add_suffix_counts(
    pairs: DataFrame, suffixes: DataFrame, hot_memberships: DataFrame, at_least: int
) -> DataFrame:
    """Add common groups from either item's suffix to the counts, and keep pairs reaching `at_least`."""
    suffix_arrays = suffixes.groupBy("side", "item").agg(collect_list("group"))
    for side in "ab":
        side_suffixes = (
            suffix_arrays.where(f"side = '{side}'")
            .drop("side")
            .toDF(f"item_{side}", f"aside_{side}")
        )
        pairs = skew_join(pairs, side_suffixes, f"item_{side}", "left").withColumn(
            f"aside_{side}", expr(f"coalesce(aside_{side}, array())")
        )
    # A group in both suffixes is shared. A group in only one needs a lookup for the other item.
    probes = pairs.where(
        f"shared + size(array_union(aside_a, aside_b)) >= {at_least}"
    ).selectExpr(
        "item_a",
        "item_b",
        "shared + size(array_intersect(aside_a, aside_b)) AS certain",
        """inline_outer(concat(
               transform(array_except(aside_b, aside_a),
                         g -> struct('a' AS side, item_a AS item, g AS group)),
               transform(array_except(aside_a, aside_b),
                         g -> struct('b' AS side, item_b AS item, g AS group))))""",
    )
    return (
        mark_matches(
            probes, hot_memberships.select("side", "item", "group"), "is_member"
        )
        .groupBy("item_a", "item_b")
        .agg(expr("max(certain) + count_if(is_member) AS shared"))
        .where(f"shared >= {at_least}")
    )
