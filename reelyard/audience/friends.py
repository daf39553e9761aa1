"""Graph queries on accepted friendships. Results are exact, even for high-degree nodes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from reelyard.facts import (
    AVAILABLE,
    IS_LIKED,
    current_scores,
    get_friend_pairs,
    get_unordered_pairs,
)
from reelyard.operators.frames import literal_frame, union_all
from reelyard.operators.graphs import (
    symmetrize_edges,
    connected_components,
    hop_distances,
)
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.numbering import add_group_row_numbers
from reelyard.operators.pairs import count_cooccurrences
from reelyard.operators.shortlists import join_top_entries
from reelyard.operators.windows import top_per_group

# Users with more likes than this have them pruned, to limit fan-out in the join to their friends.
LONG_LIST_THRESHOLD = 256


def suggest_friends(tables: Mapping[str, DataFrame], min_common: int) -> DataFrame:
    """Return user pairs with at least `min_common` mutual friends and no prior friend request."""
    friends = symmetrize_edges(checkpoint(get_friend_pairs(tables))).toDF(
        "item", "group"
    )
    requested_pairs = get_unordered_pairs(tables["friendships"]).toDF(
        "user_a", "user_b"
    )
    candidates = count_cooccurrences(friends, min_common).toDF(
        "user_a", "user_b", "common_friends"
    )
    return candidates.join(requested_pairs, requested_pairs.columns, "left_anti")


def find_connected_components(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user's connected component, identified by its lowest user id, and its size."""
    components = checkpoint(connected_components(checkpoint(get_friend_pairs(tables))))
    component_stats = components.groupBy("component").agg(
        expr("min(node) AS lowest"), expr("count(*) AS n")
    )
    user_components = skew_join(
        components, component_stats, "component"
    ).withColumnRenamed("node", "user_id")
    return join_aggregates(tables["users"], "user_id", user_components).selectExpr(
        "user_id",
        "coalesce(lowest, user_id) AS circle_id",
        "coalesce(n, 1) AS circle_size",
    )


def compute_distances_from_hub(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each user's hop distance from the highest-degree user, or null if unreachable."""
    users = tables["users"].select("user_id")
    edges = symmetrize_edges(checkpoint(get_friend_pairs(tables)))
    degrees = (
        union_all([users, edges.selectExpr("source AS user_id")])
        .groupBy("user_id")
        .count()
    )
    hub_row = degrees.orderBy(desc("count"), "user_id").first()
    hub_id = hub_row["user_id"] if hub_row else None
    distances = hop_distances(
        edges, literal_frame(users.sparkSession, [(hub_id,)], "node bigint")
    )
    return join_aggregates(users, "user_id", distances.toDF("user_id", "hops")).select(
        "user_id",
        lit(hub_id).cast("bigint").alias("centre_id"),
        col("hops").cast("int"),
    )


def recommend_movies(
    tables: Mapping[str, DataFrame], keep: int, long_list: int = LONG_LIST_THRESHOLD
) -> DataFrame:
    """Return each user's top `keep` unwatched, available movies.

    Movies are ranked by the number of friends who like them, then by the sum of their scores.
    """
    friends = symmetrize_edges(get_friend_pairs(tables)).toDF("user_id", "friend_id")
    watched = tables["watch_history"].select("user_id", "movie_id").distinct()
    high_ratings = current_scores(tables["ratings"]).where(IS_LIKED)
    high_ratings = skew_join(
        high_ratings, tables["movies"].where(AVAILABLE), "movie_id", "left_semi"
    )
    likes = checkpoint(
        high_ratings.selectExpr("user_id AS friend_id", "movie_id", "score")
    )
    heavy_raters = save(
        likes.groupBy("friend_id").count().where(f"count > {long_list}")
    )
    if heavy_raters.count:
        votes = _get_candidate_votes(
            checkpoint(friends), likes, watched, heavy_raters, keep
        )
    else:
        votes = skew_join(friends, likes, "friend_id")
    candidates = (
        votes.groupBy("user_id", "movie_id")
        .agg(expr("count(*) AS friend_count"), expr("sum(score) AS score_sum"))
        .join(watched, watched.columns, "left_anti")
    )
    order_by = [desc("friend_count"), desc("score_sum"), "movie_id"]
    return top_per_group(candidates, ["user_id"], order_by, keep).select(
        "user_id", "rank_no", "movie_id", "friend_count", "score_sum"
    )


def _get_candidate_votes(
    friends: DataFrame,
    likes: DataFrame,
    watched: DataFrame,
    heavy_raters: Saved,
    keep: int,
) -> DataFrame:
    """Return the likes of each user's friends, pruning those that cannot reach the top `keep`.

    Without pruning, a high-degree user who likes much of the catalogue would fan out to
    friends * movies rows. For each user's top friend (the heavy rater with the most likes), only
    two sets of likes can affect the result: those shared with another friend, and the top `keep`
    that the user has not watched, which outrank all the rest.
    """
    order_by = [desc("count"), "friend_id"]
    top_friends = top_per_group(
        skew_join(friends, heavy_raters.lookup, "friend_id"), ["user_id"], order_by, 1
    )
    top_friends = checkpoint(top_friends.select("user_id", "friend_id"))
    other_friends = friends.join(top_friends, top_friends.columns, "left_anti")
    other_votes = checkpoint(skew_join(other_friends, likes, "friend_id"))
    heavy_rater_likes = skew_join(likes, heavy_raters.lookup, "friend_id", "left_semi")

    def join_top_friend_likes(user_movies: DataFrame) -> DataFrame:
        return skew_join(
            skew_join(user_movies, top_friends, "user_id"),
            heavy_rater_likes,
            ["friend_id", "movie_id"],
        )

    ranked_likes = add_group_row_numbers(
        heavy_rater_likes, "friend_id", [desc("score"), "movie_id"]
    ).lookup
    watched_counts = join_top_friend_likes(watched).groupBy("user_id").count()
    rank_limits = join_aggregates(
        top_friends, "user_id", watched_counts, zero=["count"]
    ).selectExpr("user_id", "friend_id", f"count + {keep} AS depth")
    shared_votes = join_top_friend_likes(
        other_votes.select("user_id", "movie_id").distinct()
    )
    top_votes = join_top_entries(rank_limits, ranked_likes, "friend_id").select(
        *shared_votes.columns
    )
    return union_all([other_votes, union_all([top_votes, shared_votes]).distinct()])
