"""Stream-stream join of viewings to ratings given within 24 hours, in either arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelyard.concurrency import run_concurrently
from reelyard.facts import IS_VALID_SCORE
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved
from reelyard.schema import RATINGS, WATCH_HISTORY
from reelyard.sources.store import Draft
from reelyard.streaming.arrivals import (
    period_partition_column,
    deduplicate_batch,
    collect_periods_sql,
)
from reelyard.streaming.runner import Consumer

MATCHES_TABLE = "ratings_after_viewing"
_VIEWINGS = "ratings_after_viewing_viewings"
_RATINGS = "ratings_after_viewing_ratings"

_VIEWING_SCHEMA = WATCH_HISTORY.ddl(without="seconds_watched")
_TABLE_SCHEMAS = {
    MATCHES_TABLE: f"{_VIEWING_SCHEMA}, rated_at timestamp_ntz, score int",
    _VIEWINGS: _VIEWING_SCHEMA,
    _RATINGS: RATINGS.ddl(),
}

_MATCH_WINDOW = "INTERVAL 24 HOURS"


def union_streams(viewings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Union viewings and valid ratings to share one checkpoint. Only viewings have a `watch_id`."""
    return union_all([viewings, ratings.where(IS_VALID_SCORE)])


def join_ratings_within_day(viewings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each viewing to its user's ratings of the movie in the 24 hours after it started.

    The calendar day is part of the join key, so a user and movie with many viewings and ratings
    are compared per day rather than across their whole history.
    """
    candidate_days_sql = (
        "explode(array(CAST(rated_at AS DATE), CAST(rated_at AS DATE) - 1)) AS day"
    )
    return skew_join(
        viewings.selectExpr("*", "CAST(watched_at AS DATE) AS day"),
        ratings.selectExpr("*", candidate_days_sql),
        ["user_id", "movie_id", "day"],
    ).where(f"rated_at BETWEEN watched_at AND watched_at + {_MATCH_WINDOW}")


def _read_stored_candidates(draft: Draft, name: str, new_rows: Saved) -> DataFrame:
    """Read the stored rows of one join side that could match `new_rows` from the other side."""
    candidates = draft.sections(
        name, new_rows.metrics["periods"] + new_rows.metrics["nearby"]
    )
    return new_rows.narrow_down(candidates, "user_id", "movie_id")


def add_matches(draft: Draft, batch: DataFrame) -> None:
    """Append matches with at least one new side, and store both sides for later batches."""
    is_viewing = col("watch_id").isNotNull()
    new_viewings, new_ratings = run_concurrently(
        draft.spark,
        lambda: deduplicate_batch(
            batch.where(is_viewing).select(*draft[_VIEWINGS].columns),
            draft,
            [_VIEWINGS],
            ["watch_id"],
            "watched_at",
            nearby=collect_periods_sql(draft, f"watched_at + {_MATCH_WINDOW}"),
        ),
        lambda: deduplicate_batch(
            batch.where(~is_viewing).select(*RATINGS.columns),
            draft,
            [_RATINGS],
            RATINGS.columns,
            "rated_at",
            nearby=collect_periods_sql(draft, f"rated_at - {_MATCH_WINDOW}"),
        ),
    )
    stored_ratings = _read_stored_candidates(draft, _RATINGS, new_viewings)
    stored_viewings = _read_stored_candidates(draft, _VIEWINGS, new_ratings)
    matches = union_all(
        [
            join_ratings_within_day(
                new_viewings.rows, union_all([stored_ratings, new_ratings.rows])
            ),
            join_ratings_within_day(stored_viewings, new_ratings.rows),
        ]
    )
    run_concurrently(
        draft.spark,
        lambda: draft.append(MATCHES_TABLE, matches),
        lambda: draft.append(
            _VIEWINGS, new_viewings.rows, period_partition_column(draft, "watched_at")
        ),
        lambda: draft.append(
            _RATINGS, new_ratings.rows, period_partition_column(draft, "rated_at")
        ),
    )


CONSUMER = Consumer(MATCHES_TABLE, add_matches, _TABLE_SCHEMAS)
