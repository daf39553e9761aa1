"""Sessionization: group a user's viewings while consecutive starts are at most four hours apart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelyard.concurrency import run_concurrently
from reelyard.facts import NON_NEGATIVE_SECONDS
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved, save
from reelyard.sources.store import Draft
from reelyard.streaming.arrivals import (
    period_partition_column,
    deduplicate_batch,
    collect_periods_sql,
)
from reelyard.streaming.runner import Consumer

GAP_HOURS = 4

SESSIONS_TABLE = "viewing_sessions"
_PROCESSED_TABLE = "viewing_sessions_counted"
_SESSION_SCHEMA = (
    "user_id bigint, first_start timestamp_ntz, last_start timestamp_ntz, viewing_count bigint,"
    " total_seconds bigint"
)

_GAP_INTERVAL = f"INTERVAL {GAP_HOURS} HOURS"


def _aggregate_spans(spans: DataFrame, *group_exprs: str) -> DataFrame:
    keys = (expr(f"{sql} AS key_{i}") for i, sql in enumerate(group_exprs))
    return (
        spans.groupBy("user_id", *keys)
        .agg(
            expr("min(first_start) AS first_start"),
            expr("max(last_start) AS last_start"),
            expr("sum(viewing_count) AS viewing_count"),
            expr("sum(total_seconds) AS total_seconds"),
        )
        .select(
            "user_id", "first_start", "last_start", "viewing_count", "total_seconds"
        )
    )


def build_viewing_spans(viewings: DataFrame) -> DataFrame:
    """Pre-aggregate deduplicated viewings into tumbling windows the length of the session gap.

    A user's viewings in one window always share a session. This reduces even the most active user
    to a few rows per day, which a single task can sort.
    """
    spans = viewings.selectExpr(
        "user_id",
        "watched_at AS first_start",
        "watched_at AS last_start",
        "1L AS viewing_count",
        f"{NON_NEGATIVE_SECONDS} AS total_seconds",
    )
    return _aggregate_spans(
        spans, "CAST(first_start AS DATE)", f"hour(first_start) DIV {GAP_HOURS}"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each user's spans, new or stored, that overlap or are within the session gap."""
    user_window = Window.partitionBy("user_id").orderBy("first_start")
    previous_end = F.max("last_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_index = expr(f"count_if(first_start > reach + {_GAP_INTERVAL})").over(
        user_window
    )
    return _aggregate_spans(
        spans.withColumn("reach", previous_end).withColumn("opened", session_index),
        "opened",
    )


def add_to_sessions(draft: Draft, batch: DataFrame) -> None:
    """Merge new viewings into the stored sessions. A late viewing can bridge two sessions."""
    new_viewings = deduplicate_batch(
        batch,
        draft,
        [_PROCESSED_TABLE],
        ["watch_id"],
        "watched_at",
        earliest=f"CAST(min(watched_at) - {_GAP_INTERVAL} AS STRING)",
    )
    if new_viewings.count:
        processed_keys = new_viewings.rows.select("watch_id", "watched_at")
        run_concurrently(
            draft.spark,
            lambda: _update_sessions(draft, new_viewings),
            lambda: draft.append(
                _PROCESSED_TABLE,
                processed_keys,
                period_partition_column(draft, "watched_at"),
            ),
        )


def _update_sessions(draft: Draft, new_viewings: Saved) -> None:
    time_bounds = new_viewings.rows.groupBy("user_id").agg(
        expr(f"min(watched_at) - {_GAP_INTERVAL} AS since"),
        expr(f"max(watched_at) + {_GAP_INTERVAL} AS until"),
    )
    recent = draft[SESSIONS_TABLE].where(
        f"last_start >= TIMESTAMP_NTZ '{new_viewings.metrics['earliest']}'"
    )
    recent = new_viewings.narrow_down(recent, "user_id")
    affected = recent.join(time_bounds, "user_id").where(
        "last_start >= since AND first_start <= until"
    )
    old_sessions = save(
        affected.select(*recent.columns),
        periods=collect_periods_sql(draft, "last_start"),
    )
    merged_sessions = save(
        merge_spans(
            union_all([old_sessions.rows, build_viewing_spans(new_viewings.rows)])
        ),
        periods=collect_periods_sql(draft, "last_start"),
    )
    periods = {*old_sessions.metrics["periods"], *merged_sessions.metrics["periods"]}
    stale_keys = old_sessions.only("user_id", "first_start").lookup
    unchanged = draft.sections(SESSIONS_TABLE, periods).join(
        stale_keys, stale_keys.columns, "left_anti"
    )
    updated = union_all([unchanged, merged_sessions.rows])
    draft.replace_sections(
        SESSIONS_TABLE, updated, period_partition_column(draft, "last_start"), periods
    )


CONSUMER = Consumer(SESSIONS_TABLE, add_to_sessions, {SESSIONS_TABLE: _SESSION_SCHEMA})
