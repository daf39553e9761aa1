"""Audience analytics jobs for the tables at `source`."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.audience import activity, friends, peaks, similarity, threads
from reelyard.layout.grouped import summarise
from reelyard.sources.store import open_tables


def watch_counts(
    spark: SparkSession, source: str, ignore_layouts: bool = False
) -> DataFrame:
    """Count watch history rows per user, including users with no viewings."""
    tables = open_tables(spark, source, ignore_layouts)
    user_counts = summarise(tables, "watch_history", activity.viewings_per_user)
    return activity.watch_counts(tables["users"], user_counts)


def user_activity(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each user's viewings, rated movies, comments and friends."""
    return activity.summarise_user_activity(open_tables(spark, source))


def movie_completion(spark: SparkSession, source: str) -> DataFrame:
    """Compute completion metrics for each movie."""
    tables = open_tables(spark, source)
    return activity.compute_movie_completion(tables["watch_history"], tables["movies"])


def peak_concurrent_viewings(spark: SparkSession, source: str) -> DataFrame:
    """Find each day's peak number of concurrent viewings and when it occurs."""
    tables = open_tables(spark, source)
    return peaks.compute_daily_peaks(tables["watch_history"], tables["movies"])


def signup_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly viewer retention for each sign-up cohort."""
    tables = open_tables(spark, source)
    return activity.compute_cohort_retention(tables["users"], tables["watch_history"])


def approx_genre_viewers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct viewers of each genre per month and overall."""
    return activity.estimate_genre_viewers(open_tables(spark, source))


def approx_watch_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate watch time percentiles for each movie."""
    return activity.estimate_watch_time_quantiles(
        open_tables(spark, source)["watch_history"]
    )


def comment_threads(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each comment's thread root, depth and size, or flag it as orphaned or cyclic."""
    return threads.resolve_comment_threads(open_tables(spark, source)["movie_comments"])


def friend_suggestions(
    spark: SparkSession, source: str, min_common: int = 2
) -> DataFrame:
    """Suggest pairs of users who have mutual friends and no prior friend request."""
    return friends.suggest_friends(open_tables(spark, source), min_common)


def friend_circles(spark: SparkSession, source: str) -> DataFrame:
    """Group users into connected components of the accepted friendship graph."""
    return friends.find_connected_components(open_tables(spark, source))


def friend_distances(spark: SparkSession, source: str) -> DataFrame:
    """Compute each user's hop distance from the user with the most friends."""
    return friends.compute_distances_from_hub(open_tables(spark, source))


def friends_movie_picks(spark: SparkSession, source: str, keep: int = 5) -> DataFrame:
    """Recommend unwatched, available movies that each user's friends rated 8 or higher."""
    return friends.recommend_movies(open_tables(spark, source), keep)


def similar_movies(
    spark: SparkSession, source: str, keep: int = 10, min_fans: int = 3
) -> DataFrame:
    """Find each movie's nearest neighbours by Jaccard similarity of the users who like them."""
    tables = open_tables(spark, source)
    return similarity.find_similar_movies(
        tables["ratings"], tables["movies"], keep, min_fans
    )


def approx_similar_viewers(
    spark: SparkSession, source: str, min_similarity: float = 0.6, min_movies: int = 10
) -> DataFrame:
    """Find pairs of users with similar watch histories."""
    watch_history = open_tables(spark, source)["watch_history"]
    return similarity.find_similar_viewers(watch_history, min_similarity, min_movies)
