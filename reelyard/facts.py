"""Rules shared by all jobs for handling duplicate, superseded and orphaned rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.joins import skew_join
from reelyard.schema import RATINGS

# Matches watchable movies. Case-insensitive; whitespace is not trimmed and nulls do not match.
AVAILABLE = "upper(status) = 'AVAILABLE'"

IS_VALID_SCORE = RATINGS.checks["ck_ratings_score"]
IS_LIKED = "score BETWEEN 8 AND 10"

# Negative and null durations count as zero.
NON_NEGATIVE_SECONDS = "greatest(seconds_watched, 0L)"


def get_reply_links(comments: DataFrame) -> DataFrame:
    """Return the comments as a `node`/`parent` adjacency list of the reply trees."""
    return comments.selectExpr("comment_id AS node", "parent_comment_id AS parent")


def current_scores(ratings: DataFrame) -> DataFrame:
    """Return the latest valid score per user and movie, breaking ties by the higher score."""
    return (
        ratings.where(IS_VALID_SCORE)
        .groupBy("user_id", "movie_id")
        .agg(expr("max(struct(rated_at, score)) AS latest"))
        .selectExpr("user_id", "movie_id", "latest.score", "latest.rated_at")
    )


def deduplicate_viewings(watch_history: DataFrame, *columns: str) -> DataFrame:
    """Return one row per viewing, with `watch_id` and the given SQL expressions.

    Redelivered viewings are exact duplicates. Projecting first reduces the shuffle size.
    """
    return watch_history.selectExpr("watch_id", *columns).distinct()


def get_genre_links(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct links to existing genres, so a movie has at most one row per genre."""
    return (
        tables["movie_genres"]
        .join(tables["genres"], "genre_id", "left_semi")
        .distinct()
    )


def get_unordered_pairs(friendships: DataFrame) -> DataFrame:
    """Return distinct user pairs that have a friend request, with the lower id as `source`."""
    return friendships.selectExpr(
        "least(user_id, friend_id) AS source", "greatest(user_id, friend_id) AS target"
    ).distinct()


def get_friend_pairs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return distinct pairs of existing users with an accepted request in either direction."""
    accepted = tables["friendships"].where(
        "status = 'accepted' AND user_id <> friend_id"
    )
    for join_key in ("user_id", "friend_id"):
        accepted = skew_join(
            accepted, tables["users"].selectExpr(f"user_id AS {join_key}"), join_key
        )
    return get_unordered_pairs(accepted)
