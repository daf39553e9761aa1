"""Set similarity join using Jaccard similarity (intersection size over union size).

Inputs have the columns `item` and `group`; an item's set is the groups it belongs to.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, xxhash64

from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save, materialize_to_parquet
from reelyard.operators.matching import drop_matching, keep_matching
from reelyard.operators.minhash import assign_lsh_buckets
from reelyard.operators.pairs import HOT_GROUP_SIZE, repartition_for_large_join

# SQL aggregate that identifies a set by a 128-bit hash and its size.
SET_FINGERPRINT = (
    "struct(bit_xor(xxhash64(1, group)), bit_xor(xxhash64(2, group)), count(*))"
)

# A group or bucket is split further if an item would be paired with more items than this.
MOST_PARTNERS = 1024

# Each group in a set flips one bit in these 64-bit columns. The Hamming distance of two sketches is
# thus a lower bound on the sets' symmetric difference, which prunes candidates before the shuffle.
_SKETCH_COLUMNS = [f"sketch{word_index}" for word_index in range(4)]


def add_set_sizes(pairs: DataFrame, sizes: Saved) -> DataFrame:
    """Add `size_a` and `size_b` to `pairs` by looking up the `size` of each `item`."""
    for side in "ab":
        side_sizes = sizes.only("item", "size").lookup.toDF(
            f"item_{side}", f"size_{side}"
        )
        pairs = skew_join(pairs, side_sizes, f"item_{side}")
    return pairs


def find_similar_sets(
    memberships: DataFrame,
    min_similarity: float,
    min_size: int,
    hot_group_size: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return similar pairs `item_a` < `item_b` with intersection size `shared` and union size `either`.

    Identical sets are deduplicated by a 128-bit fingerprint before comparison and always match.
    Other pairs are joined on their rarest common group. If even that group is frequent, candidates
    come from MinHash LSH, which can miss pairs near the threshold. All counts are exact.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity))
    memberships = materialize_to_parquet(memberships.distinct())
    items = save(
        memberships.groupBy("item")
        .agg(expr("count(*) AS size"), expr(f"{SET_FINGERPRINT} AS fingerprint"))
        .where(f"size >= {min_size}")
    )
    representatives = save(
        items.rows.groupBy("fingerprint", "size").agg(
            expr("min(item) AS item"), expr("count(*) AS copies")
        ),
        equal_pairs="sum(pow(copies, 2))",
    )
    sets = materialize_to_parquet(
        skew_join(memberships, representatives.only("item", "size").lookup, "item")
    )
    self_pairs = representatives.rows.selectExpr(
        "item AS item_a", "item AS item_b", "size AS shared", "size AS either"
    )
    verified_pairs = _verify_candidates(
        _generate_candidates(sets, threshold, hot_group_size), sets, threshold
    )
    representative_lookup = representatives.lookup.selectExpr(
        "fingerprint", "item AS original"
    )
    item_mapping = skew_join(items.rows, representative_lookup, "fingerprint")
    similar_pairs = union_all([verified_pairs, self_pairs])
    return _expand_duplicate_sets(
        similar_pairs, item_mapping, representatives.metrics["equal_pairs"]
    )


def count_shared_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the common groups of each pair as `shared`, dropping pairs that have none.

    `pairs` must be distinct. The cost is proportional to the set sizes of `item_a`.
    """
    groups_a, groups_b = (
        memberships.selectExpr(f"item AS item_{side}", "group") for side in "ab"
    )
    common_groups = skew_join(
        skew_join(pairs, groups_a, "item_a"), groups_b, groups_b.columns
    )
    return common_groups.groupBy(*pairs.columns).agg(expr("count(*) AS shared"))


def _ratio_at_least_sql(numerator: str, denominator: str, threshold: Fraction) -> str:
    return f"{numerator} * {threshold.denominator} >= {denominator} * {threshold.numerator}"


def _is_similar_sql(overlap: str, total_size: str, threshold: Fraction) -> str:
    """Build the SQL predicate for Jaccard similarity from two sets' overlap and summed sizes."""
    return _ratio_at_least_sql(
        f"({overlap})", f"({total_size} - ({overlap}))", threshold
    )


def _generate_candidates(
    sets: DataFrame, threshold: Fraction, hot_group_size: int
) -> DataFrame:
    """Return candidate pairs, smaller set first, with the sum of their sizes as `total`."""
    prefixes = materialize_to_parquet(_build_prefixes(sets, threshold))
    index_counts = prefixes.where("leads").groupBy("group").count()
    frequent_groups = save(
        index_counts.where(f"count > {MOST_PARTNERS}").select("group")
    )
    if frequent_groups.count:
        rebucketed = _rebucket_by_minhash(
            keep_matching(prefixes, frequent_groups), sets, threshold
        )
        prefixes = union_all([drop_matching(prefixes, frequent_groups), rebucketed])
    return _join_prefixes(prefixes, threshold, hot_group_size)


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: the groups that could be the rarest it shares with a similar set.

    `rest` counts the set's groups from the current one onward, rarest first, and is an upper bound
    on the overlap (Xiao, Wang, Lin and Yu, WWW 2008). `leads` marks the indexing prefix, where
    that bound is enough to match a set of equal or larger size.
    """
    with_frequency = skew_join(sets, sets.groupBy("group").count(), "group")
    rarest_first = Window.partitionBy("item").orderBy("count", "group")
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bit_index = f"int(pmod(xxhash64(group), {64 * len(_SKETCH_COLUMNS)}))"
    sketch_words = (
        expr(
            f"bit_xor(IF({bit_index} DIV 64 = {word_index}, shiftleft(1L, {bit_index} % 64), 0L))"
        ).over(full_window)
        for word_index in range(len(_SKETCH_COLUMNS))
    )
    ranked = with_frequency.select(
        xxhash64("group").alias("group"),
        "item",
        "size",
        (col("size") - row_number().over(rarest_first) + 1).alias("rest"),
        *(
            word.alias(name)
            for name, word in zip(_SKETCH_COLUMNS, sketch_words, strict=True)
        ),
    )
    in_index_prefix = expr(_is_similar_sql("rest", "2 * size", threshold))
    return ranked.where(_ratio_at_least_sql("rest", "size", threshold)).withColumn(
        "leads", in_index_prefix
    )


def _rebucket_by_minhash(
    prefixes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Reassign items from frequent groups to MinHash buckets. Large buckets stay split by group."""
    max_aggs = [F.max(column).alias(column) for column in ("rest", "leads")]
    items = save(prefixes.groupBy("item", "size", *_SKETCH_COLUMNS).agg(*max_aggs))
    buckets = assign_lsh_buckets(
        keep_matching(sets, items.only("item")), float(threshold), meetings=1
    )
    is_large = col("count") > MOST_PARTNERS
    small_buckets = skew_join(buckets.where(~is_large), items.lookup, "item")
    large_buckets = skew_join(
        prefixes, buckets.where(is_large).withColumnRenamed("group", "bucket"), "item"
    )
    split_buckets = large_buckets.withColumn("group", xxhash64("bucket", "group"))
    return materialize_to_parquet(
        union_all(df.select(*prefixes.columns) for df in (small_buckets, split_buckets))
    )


def _join_prefixes(
    prefixes: DataFrame, threshold: Fraction, hot_group_size: int
) -> DataFrame:
    """Join indexing prefixes to full prefixes by group and tile, then prune by overlap bounds."""
    group_sizes = save(
        prefixes.groupBy("group").agg(
            expr("count_if(leads) AS n_a"), expr("count(*) AS n_b")
        ),
        pairs="sum(double(n_a) * n_b)",
    )
    hot_groups = save(group_sizes.rows.where(f"n_b > {hot_group_size}"))
    with_sizes = skew_join(prefixes, hot_groups.lookup, "group", "left").fillna(
        1, ["n_a", "n_b"]
    )
    join_keys = ["group", "tile_a", "tile_b"]

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        tiled = df.selectExpr(
            "group",
            *(
                f"{column} AS {column}_{side}"
                for column in ("item", "size", "rest", *_SKETCH_COLUMNS)
            ),
            f"pmod(xxhash64(item), ceil(n_{side} / {hot_group_size})) AS tile_{side}",
            f"explode(sequence(0L, ceil(n_{other_side} / {hot_group_size}) - 1)) AS tile_{other_side}",
        )
        return repartition_for_large_join(
            tiled, group_sizes.metrics["pairs"], *join_keys
        )

    total_size = "size_a + size_b"
    hamming_distance = " + ".join(
        f"bit_count({column}_a ^ {column}_b)" for column in _SKETCH_COLUMNS
    )
    return (
        build_join_side(with_sizes.where("leads"), "a", "b")
        .join(build_join_side(with_sizes.where("n_a > 0"), "b", "a"), join_keys)
        .where("size_a < size_b OR size_a = size_b AND item_a < item_b")
        .where(_is_similar_sql("least(rest_a, rest_b)", total_size, threshold))
        .where(
            _is_similar_sql(
                f"({total_size} - ({hamming_distance})) DIV 2", total_size, threshold
            )
        )
        .selectExpr("item_a", "item_b", f"{total_size} AS total")
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    candidates = materialize_to_parquet(candidates)
    candidate_items = save(
        candidates.selectExpr("stack(2, item_a, item_b) AS item").distinct()
    )
    overlaps = count_shared_groups(candidates, keep_matching(sets, candidate_items))
    overlaps = overlaps.withColumn("either", expr("total - shared"))
    return overlaps.where(_ratio_at_least_sql("shared", "either", threshold)).drop(
        "total"
    )


def _expand_duplicate_sets(
    pairs: DataFrame, item_mapping: DataFrame, estimated_pairs: float | None
) -> DataFrame:
    """Expand pairs of representatives into pairs of all the items they represent."""
    item_mapping = save(item_mapping.select("original", "item")).lookup
    left_expanded = skew_join(pairs, item_mapping.toDF("item_a", "copy_a"), "item_a")
    left_expanded = repartition_for_large_join(left_expanded, estimated_pairs, "copy_a")
    return (
        skew_join(left_expanded, item_mapping.toDF("item_b", "copy_b"), "item_b")
        .where("item_a <> item_b OR copy_a < copy_b")
        .selectExpr(
            "least(copy_a, copy_b) AS item_a",
            "greatest(copy_a, copy_b) AS item_b",
            "shared",
            "either",
        )
    )
