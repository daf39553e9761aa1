"""Synthetic data generation jobs.

Each job samples from the users and movies at `source` and writes its table to `target`. `rows`
defaults to the row count of the table with the same name at `source`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelyard.functions.times import DEFAULT_NOW
from reelyard.sources.store import Store, Tables, open_tables
from reelyard.synthetic.generator import DEFAULT_SEED, AudienceGenerator


def _resolve_row_count(tables: Tables, name: str, rows: int | None) -> int:
    return tables[name].count() if rows is None else rows


def generate_movie_attributes(
    spark: SparkSession,
    source: str,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate a random quality, status and date added for every movie."""
    movies = open_tables(spark, source)["movies"].select("movie_id")
    return AudienceGenerator(spark, seed, now).with_movie_attributes(movies)


def generate_users(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate users with unique fake usernames."""
    row_count = _resolve_row_count(open_tables(spark, source), "users", rows)
    return Store(spark, target).put(
        "users", AudienceGenerator(spark, seed, now).users(row_count)
    )


def generate_friendships(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate distinct friend requests between existing users."""
    tables = open_tables(spark, source)
    generator = AudienceGenerator(spark, seed, now)
    users = generator.population(tables["users"].select("user_id"))
    friendships = generator.friendships(
        users, _resolve_row_count(tables, "friendships", rows)
    )
    return Store(spark, target).put("friendships", friendships)


def generate_comments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate comment threads by existing users on existing movies."""
    tables = open_tables(spark, source)
    generator = AudienceGenerator(spark, seed, now)
    users, movies = generator.populations(
        tables["users"][["user_id"]], tables["movies"][["movie_id"]]
    )
    comments = generator.comments(
        users, movies, _resolve_row_count(tables, "movie_comments", rows)
    )
    return Store(spark, target).put("movie_comments", comments)


def generate_ratings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate ratings, at most one per existing user and movie."""
    tables = open_tables(spark, source)
    generator = AudienceGenerator(spark, seed, now)
    users, movies = generator.populations(
        tables["users"][["user_id"]], tables["movies"][["movie_id"]]
    )
    ratings = generator.ratings(
        users, movies, _resolve_row_count(tables, "ratings", rows)
    )
    return Store(spark, target).put("ratings", ratings)


def generate_watch_history(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows: int | None = None,
    seed: int = DEFAULT_SEED,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Generate viewings of movies with a positive runtime, none longer than that runtime."""
    tables = open_tables(spark, source)
    generator = AudienceGenerator(spark, seed, now)
    movies_with_runtime = (
        tables["movies"].where("runtime_min > 0").select("movie_id", "runtime_min")
    )
    users, movies = generator.populations(
        tables["users"].select("user_id"), movies_with_runtime
    )
    viewings = generator.watch_history(
        users, movies, _resolve_row_count(tables, "watch_history", rows)
    )
    return Store(spark, target).put("watch_history", viewings)
