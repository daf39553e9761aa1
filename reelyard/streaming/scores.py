"""Incrementally maintain each movie's mean score as users submit and update their ratings."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.concurrency import run_concurrently
from reelyard.facts import current_scores
from reelyard.functions.numbers import two_decimal_mean
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import save
from reelyard.schema import RATINGS
from reelyard.sources.store import Draft, Tables
from reelyard.streaming.keyed import KeyedTable, set_partition_rows
from reelyard.streaming.runner import Consumer

TOTALS_TABLE = "movie_scores"

# The latest score for each user and movie.
_ACCEPTED_TABLE = "movie_scores_accepted"

_TABLE_SCHEMAS = {
    TOTALS_TABLE: "movie_id bigint, score_count bigint, score_sum bigint, avg_score double,"
    " last_rated_at timestamp_ntz",
    _ACCEPTED_TABLE: RATINGS.ddl(),
}

_RATING_KEY = ("user_id", "movie_id")
_KEYED_RATINGS = KeyedTable(_ACCEPTED_TABLE, key=_RATING_KEY, filed_by=_RATING_KEY)
_KEYED_TOTALS = KeyedTable(TOTALS_TABLE, key=("movie_id",), filed_by=("movie_id",))


def create_scores_consumer(section_rows: int) -> Consumer:
    """Create a consumer that maintains `TOTALS_TABLE` in partitions of about `section_rows` rows."""
    return Consumer(
        TOTALS_TABLE, partial(update_scores, section_rows=section_rows), _TABLE_SCHEMAS
    )


def update_scores(draft: Draft, batch: DataFrame, section_rows: int) -> None:
    """Apply the delta from each new or updated score to the totals, ignoring stale scores.

    Reads only the partitions of the batch's keys and writes only changed scores and totals.
    """
    set_partition_rows(draft, section_rows)
    incoming = save(current_scores(batch))
    existing = _KEYED_RATINGS.matching(draft, incoming)
    previous = current_scores(existing).selectExpr(
        *_RATING_KEY, "struct(rated_at, score) AS previous"
    )
    joined = incoming.rows.join(previous, list(_RATING_KEY), "left")
    updates = save(
        joined.where("previous IS NULL OR struct(rated_at, score) > previous")
    )
    if not updates.count:
        return
    deltas = updates.rows.selectExpr(
        "movie_id",
        "IF(previous IS NULL, 1L, 0L) AS score_count",
        "score - coalesce(previous.score, 0L) AS score_sum",
        "rated_at AS last_rated_at",
    )
    totals = (
        union_all([_KEYED_TOTALS.matching(draft, updates), deltas])
        .groupBy("movie_id")
        .agg(
            expr("sum(score_count) AS score_count"),
            expr("sum(score_sum) AS score_sum"),
            expr(two_decimal_mean("sum(score_sum)", "sum(score_count)")).alias(
                "avg_score"
            ),
            expr("max(last_rated_at) AS last_rated_at"),
        )
    )
    run_concurrently(
        draft.spark,
        lambda: _KEYED_TOTALS.change(draft, save(totals)),
        lambda: _KEYED_RATINGS.change(draft, updates.only(*RATINGS.columns)),
    )


def movie_scores(tables: Tables) -> DataFrame:
    """Return the stored movie scores without the internal `score_sum` column."""
    return tables[TOTALS_TABLE].drop("score_sum")
