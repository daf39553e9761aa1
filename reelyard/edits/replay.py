"""Compute the movies table after a sequence of statements without running them one by one.

Each statement depends on the earlier ones, but the final state needs only three values per key: the
last purge of an external id, the first insert after that purge, and the last status set for a
title. All three are aggregates, so the length of a key's history does not matter.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from reelyard.edits.defaults import with_defaults
from reelyard.edits.updates import INVALID_STATUS, STATUS_OR_DEFAULT
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.numbering import number_rows
from reelyard.schema import MOVIES

LOG_ORDER = ("change_id",)
COMMIT_ORDER = ("commit_id", "change_id")


def replay_movies(
    movies: DataFrame,
    edits: DataFrame,
    order_by: Sequence[str],
    next_id: int,
    now: datetime,
) -> tuple[DataFrame, int]:
    """Apply inserts, status updates and purges sorted by `order_by`; return movies and the next id.

    Every insert consumes an id, even if it is rejected. Other tables are not checked.
    """
    statements = edits.withColumn("step", struct(*order_by))
    last_purges = (
        statements.where("kind = 'purge_title'")
        .groupBy("imdb_id")
        .agg(expr("max(step) AS purge"))
    )
    retained_movies = skew_join(movies, last_purges, "imdb_id", "left_anti")

    requests = statements.where("kind = 'add_movie'").select(
        "step", "imdb_id", "title", "status"
    )
    inserts = number_rows(
        requests, [f"step.{column}" for column in order_by], "movie_id", next_id
    )
    valid_inserts = inserts.rows.where(
        f"imdb_id IS NOT NULL AND title IS NOT NULL AND NOT {INVALID_STATUS}"
    )
    new_movies = (
        skew_join(valid_inserts, last_purges, "imdb_id", "left")
        .where("purge IS NULL OR step > purge")
        .groupBy("imdb_id")
        .agg(
            expr(
                f"min(struct(step, movie_id, title, {STATUS_OR_DEFAULT} AS status)) AS first"
            )
        )
        .join(retained_movies.select("imdb_id").distinct(), "imdb_id", "left_anti")
        .select("imdb_id", "first.*")
    )
    current_movies = union_all(
        [retained_movies, with_defaults(new_movies, MOVIES, now, keep=["step"])]
    )
    return with_latest_status(current_movies, statements), next_id + inserts.count


def with_latest_status(movies: DataFrame, statements: DataFrame) -> DataFrame:
    """Apply to each movie the latest valid status set for its title after its own `step`, if any."""
    latest_updates = (
        statements.where(f"kind = 'set_status' AND NOT {INVALID_STATUS}")
        .groupBy("title")
        .agg(expr("max(struct(step, status)) AS update"))
    )
    should_update = "update IS NOT NULL AND (step IS NULL OR update.step > step)"
    return (
        skew_join(movies, latest_updates, "title", "left")
        .withColumn("status", expr(f"IF({should_update}, update.status, status)"))
        .select(*MOVIES.columns)
    )
