"""Streaming ingestion and daily aggregation of viewings."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.concurrency import run_concurrently
from reelyard.facts import NON_NEGATIVE_SECONDS
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches
from reelyard.operators.lineage import checkpoint
from reelyard.schema import WATCH_HISTORY
from reelyard.sources.store import Draft, Tables
from reelyard.streaming.arrivals import period_partition_column, deduplicate_batch
from reelyard.streaming.runner import Consumer

LOADED = "watch_history"
QUARANTINED = "refused_viewings"
DAILY = "daily_viewing"
_PROCESSED_TABLE = "daily_viewing_counted"
_DAILY_SCHEMA = (
    "watch_day date, movie_id bigint, viewing_count bigint, total_seconds bigint"
)


def create_load_consumer(
    load_dimensions: Callable[[], Mapping[str, DataFrame]],
) -> Consumer:
    """Create a consumer that validates and loads viewings.

    `load_dimensions` is called for each batch to get the current users and movies.
    """
    schema_ddl = WATCH_HISTORY.ddl()
    return Consumer(
        "load_viewings",
        lambda draft, batch: _load_batch(draft, batch, load_dimensions()),
        {LOADED: schema_ddl, QUARANTINED: f"{schema_ddl}, outcome string"},
    )


def _load_batch(
    draft: Draft, batch: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Append new viewings to the loaded table, or to the quarantine table if they are invalid."""
    new_viewings = deduplicate_batch(
        batch, draft, [LOADED, QUARANTINED], ["watch_id"], "watched_at"
    ).rows
    new_viewings = mark_matches(
        new_viewings, dimensions["users"].select("user_id"), "has_user"
    )
    new_viewings = mark_matches(
        new_viewings, dimensions["movies"].select("movie_id"), "has_movie"
    )
    outcome_sql = """CASE WHEN seconds_watched < 0 THEN 'negative_seconds'
                      WHEN NOT has_user THEN 'unknown_user'
                      WHEN NOT has_movie THEN 'unknown_movie' ELSE 'loaded' END"""
    classified = checkpoint(
        new_viewings.selectExpr(*batch.columns, f"{outcome_sql} AS outcome")
    )
    partition_column = period_partition_column(draft, "watched_at")
    run_concurrently(
        draft.spark,
        lambda: draft.append(
            LOADED, classified.where("outcome = 'loaded'"), partition_column
        ),
        lambda: draft.append(
            QUARANTINED, classified.where("outcome <> 'loaded'"), partition_column
        ),
    )


def read_load_outcomes(tables: Tables) -> DataFrame:
    """Return all loaded and quarantined viewings with their load outcome."""
    return union_all(
        [tables[LOADED].withColumn("outcome", lit("loaded")), tables[QUARANTINED]]
    )


def add_to_daily_totals(draft: Draft, batch: DataFrame) -> None:
    """Add new viewings to the totals for their start date, no matter how late they arrive."""
    new_viewings = deduplicate_batch(
        batch, draft, [_PROCESSED_TABLE], ["watch_id"], "watched_at"
    )
    periods = new_viewings.metrics["periods"]
    deltas = new_viewings.rows.selectExpr(
        "CAST(watched_at AS DATE) AS watch_day",
        "movie_id",
        "1L AS viewing_count",
        f"{NON_NEGATIVE_SECONDS} AS total_seconds",
    )
    totals = (
        union_all([draft.sections(DAILY, periods), deltas])
        .groupBy("watch_day", "movie_id")
        .agg(
            *(
                expr(f"sum({column}) AS {column}")
                for column in ("viewing_count", "total_seconds")
            )
        )
    )
    processed_keys = new_viewings.rows.select("watch_id", "watched_at")
    run_concurrently(
        draft.spark,
        lambda: draft.replace_sections(
            DAILY, totals, period_partition_column(draft, "watch_day"), periods
        ),
        lambda: draft.append(
            _PROCESSED_TABLE,
            processed_keys,
            period_partition_column(draft, "watched_at"),
        ),
    )


DAILY_CONSUMER = Consumer(DAILY, add_to_daily_totals, {DAILY: _DAILY_SCHEMA})
