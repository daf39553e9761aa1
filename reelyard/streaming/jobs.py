"""Streaming jobs.

Each job reads its input tables from `source`, `files_per_batch` files per micro-batch, and maintains
its result in the store at `target`. It returns once all available data is processed, and the next
run on the same target resumes from the checkpoint. With `every_seconds` it runs continuously.

A batch reads and rewrites only the time partitions it affects. `period` sets their granularity:
month, week or day. Use a finer one for high volumes and frequent batches. Tables without a time
column have their changes appended and compacted later, in hash partitions of about `section_rows`
rows that a batch prunes by its own keys. None of these settings affects the result.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelyard.sources.store import Store, open_tables
from reelyard.sources.streams import read_stream
from reelyard.streaming import changes, matches, scores, sessions, viewings
from reelyard.streaming.keyed import DEFAULT_PARTITION_ROWS


def stream_load_viewings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    period: str = "month",
) -> DataFrame:
    """Deduplicate and load incoming viewings, quarantining those that fail validation."""
    stream = read_stream(spark, source, "watch_history", files_per_batch)
    consumer = viewings.create_load_consumer(lambda: open_tables(spark, source))
    return viewings.read_load_outcomes(
        consumer.run(stream, Store(spark, target), every_seconds, period)
    )


def stream_daily_viewing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    period: str = "month",
) -> DataFrame:
    """Maintain the daily viewing count and seconds watched for each movie."""
    stream = read_stream(spark, source, "watch_history", files_per_batch)
    tables = viewings.DAILY_CONSUMER.run(
        stream, Store(spark, target), every_seconds, period
    )
    return tables[viewings.DAILY]


def stream_viewing_sessions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    period: str = "month",
) -> DataFrame:
    """Group each user's incoming viewings into sessions."""
    stream = read_stream(spark, source, "watch_history", files_per_batch)
    tables = sessions.CONSUMER.run(stream, Store(spark, target), every_seconds, period)
    return tables[sessions.SESSIONS_TABLE]


def stream_movie_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    section_rows: int = DEFAULT_PARTITION_ROWS,
) -> DataFrame:
    """Maintain each movie's mean score as users submit and update their ratings."""
    stream = read_stream(spark, source, "ratings", files_per_batch)
    tables = scores.create_scores_consumer(section_rows).run(
        stream, Store(spark, target), every_seconds
    )
    return scores.movie_scores(tables)


def stream_ratings_after_viewing(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    period: str = "month",
) -> DataFrame:
    """Join the viewing and rating streams to find ratings given within 24 hours after a viewing."""
    stream = matches.union_streams(
        read_stream(spark, source, "watch_history", files_per_batch),
        read_stream(spark, source, "ratings", files_per_batch),
    )
    tables = matches.CONSUMER.run(stream, Store(spark, target), every_seconds, period)
    return tables[matches.MATCHES_TABLE]


def stream_movie_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
    now: datetime | None = None,
    section_rows: int = DEFAULT_PARTITION_ROWS,
) -> DataFrame:
    """Maintain the movies table from the change log (CDC), applying edits as they commit."""
    store = Store(spark, target)
    if "movies" not in store.latest():
        store.draft(seed=open_tables(spark, source)).commit()
    stream = read_stream(spark, source, "change_log", files_per_batch)
    consumer = changes.create_cdc_consumer(
        lambda: open_tables(spark, source)["change_log"], now, section_rows
    )
    tables = consumer.run(
        changes.filter_relevant_statements(stream), store, every_seconds
    )
    return tables["movies"].select("movie_id", "imdb_id", "title", "status")
