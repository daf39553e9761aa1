"""Generate nearest-neighbour candidates by Jaccard similarity without self-joining hot groups.

Inputs have the columns `item` and `group`, with distinct rows and no nulls. Items with the same set
size and exactly the same hot groups form an equivalence class. When no other groups are shared, all
items in a class are equally similar to any other item. The nearest classes are therefore computed
once per class, and only their lowest item ids are needed as candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.closest import (
    symmetrize_pairs,
    top_k_similar_items,
    rank_similar_pairs,
)
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.pairs import HOT_GROUP_SIZE, count_cooccurrences
from reelyard.operators.similarity import SET_FINGERPRINT, count_shared_groups
from reelyard.operators.windows import top_per_group


def generate_neighbour_candidates(
    memberships: DataFrame,
    set_sizes: Saved,
    at_least: int,
    keep: int,
    crowd: int = HOT_GROUP_SIZE,
) -> DataFrame:
    """Return pairs of `item_a` and `item_b` with an exact `shared` count of `at_least` or more.

    The candidates for each `item_a` include its `keep` most similar items, with ties broken by the
    lower item id. `set_sizes` holds the `size` of each `item`.
    """
    hot_groups = save(
        memberships.groupBy("group").count().where(f"count > {crowd}").select("group")
    )
    if not hot_groups.count:
        return symmetrize_pairs(count_cooccurrences(memberships, at_least, crowd))
    hot_memberships = skew_join(memberships, hot_groups.lookup, "group", "left_semi")
    classes = _build_equivalence_classes(hot_memberships, set_sizes)
    representatives = classes.rows.where("item = class").select("item")
    class_memberships = checkpoint(
        skew_join(hot_memberships, representatives, "item", "left_semi")
    )
    cooccurrences = count_cooccurrences(
        skew_join(memberships, hot_groups.lookup, "group", "left_anti"), 1, crowd
    )
    eligible_classes = classes.where(f"item = class AND crowds >= {at_least}")
    eligible_memberships = skew_join(
        class_memberships, eligible_classes.only("item").lookup, "item", "left_semi"
    )
    similar_classes = top_k_similar_items(
        eligible_memberships, eligible_classes, at_least, keep, crowd
    )
    candidate_dfs = [
        symmetrize_pairs(
            _add_hot_group_counts(cooccurrences, classes, class_memberships, at_least)
        ),
        _top_candidates_by_class(similar_classes, classes, set_sizes, keep),
    ]
    candidates = union_all(candidate_dfs).where(f"shared >= {at_least}")
    return candidates.groupBy("item_a", "item_b").agg(expr("max(shared) AS shared"))


def _build_equivalence_classes(hot_memberships: DataFrame, set_sizes: Saved) -> Saved:
    """Return each `item` with its `size`, hot group count (`crowds`) and `class`.

    A class is identified by its lowest item id.
    """
    items = checkpoint(
        hot_memberships.groupBy("item")
        .agg(expr(f"{SET_FINGERPRINT} AS fingerprint"), expr("count(*) AS crowds"))
        .join(set_sizes.only("item", "size").lookup, "item")
    )
    representatives = items.groupBy("fingerprint", "size").agg(
        expr("min(item) AS class")
    )
    return save(
        skew_join(items, representatives, ["fingerprint", "size"]).drop("fingerprint")
    )


def _add_hot_group_counts(
    pairs: DataFrame, classes: Saved, class_memberships: DataFrame, at_least: int
) -> DataFrame:
    """Add the hot groups shared by each pair's classes to its small-group co-occurrence count."""
    for side in "ab":
        item_classes = classes.lookup.selectExpr(
            f"item AS item_{side}", f"struct(crowds, class) AS {side}"
        )
        pairs = skew_join(pairs, item_classes, f"item_{side}", "left")
    candidates = checkpoint(
        pairs.withColumn("fewer", expr("IF(a IS NULL OR b IS NULL, NULL, least(a, b))"))
        .where(f"shared + coalesce(fewer.crowds, 0) >= {at_least}")
        .selectExpr(
            "item_a",
            "item_b",
            "shared",
            "fewer.class one",
            "greatest(a, b).class other",
        )
    )
    class_pairs = (
        candidates.selectExpr("one AS item_a", "other AS item_b").dropna().distinct()
    )
    class_overlaps = count_shared_groups(class_pairs, class_memberships).toDF(
        "one", "other", "common"
    )
    return skew_join(candidates, class_overlaps, ["one", "other"], "left").selectExpr(
        "item_a", "item_b", "shared + coalesce(common, 0) AS shared"
    )


def _top_candidates_by_class(
    similar_classes: DataFrame, classes: Saved, set_sizes: Saved, keep: int
) -> DataFrame:
    """Return each item's top candidates from its own and similar classes, using hot groups only."""
    lowest_items = top_per_group(classes.rows, ["class"], ["item"], keep + 1)
    representatives = classes.rows.where("item = class")
    self_pairs = representatives.selectExpr(
        "item AS item_a", "item AS offering", "crowds AS shared"
    )
    class_pairs = union_all(
        [
            similar_classes.selectExpr("item_a", "item_b AS offering", "shared"),
            self_pairs,
        ]
    )
    candidates = skew_join(
        class_pairs,
        lowest_items.selectExpr("class AS offering", "item AS item_b"),
        "offering",
    )
    top_candidates = rank_similar_pairs(candidates, set_sizes, keep + 1).selectExpr(
        "item_a AS class", "item_b", "shared"
    )
    item_pairs = skew_join(
        classes.rows.selectExpr("class", "item AS item_a"), top_candidates, "class"
    )
    return item_pairs.where("item_a <> item_b").select("item_a", "item_b", "shared")
