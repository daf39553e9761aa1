"""Update movie statuses, directly or through the view of available movies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelyard.edits.result import EditResult, format_rejections
from reelyard.facts import AVAILABLE
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import save
from reelyard.schema import MOVIES

# A null status is valid: an update stores the null, while an insert falls back to the default.
INVALID_STATUS = f"({MOVIES.checks['ck_movies_status']}) IS FALSE"
STATUS_OR_DEFAULT = f"coalesce(status, '{MOVIES['status'].default}')"


def set_statuses(movies: DataFrame, edits: DataFrame) -> EditResult:
    """Apply the latest valid status update for each title. The report includes every movie."""
    requests = edits.where("kind = 'set_status'")
    latest_updates = save(
        requests.where(f"NOT {INVALID_STATUS}")
        .groupBy("title")
        .agg(
            expr("max(change_id) AS change_id"),
            expr("max_by(status, change_id) AS wanted"),
        )
    )
    updated = skew_join(movies, latest_updates.lookup, "title", "left").withColumns(
        {
            "old_status": col("status"),
            "status": expr("IF(change_id IS NULL, status, wanted)"),
        }
    )
    return EditResult(
        report=updated.select("movie_id", "title", "old_status", "status", "change_id"),
        refused=format_rejections(requests.where(INVALID_STATUS), "'invalid'"),
        rewritten={"movies": updated.select(*MOVIES.columns)},
    )


def validate_view_writes(movies: DataFrame, statements: DataFrame) -> DataFrame:
    """Validate each insert and status update independently as a write to `v_available_movies`.

    An update affects only the movies in the view. A write is `rejected` if its rows would not be
    in the view afterwards.
    """
    available_counts = movies.where(AVAILABLE).groupBy("title").count()
    inserts = statements.where("kind = 'add_movie'").selectExpr(
        "change_id", "kind", "1L AS rows_touched", f"{STATUS_OR_DEFAULT} AS status"
    )
    updates = skew_join(
        statements.where("kind = 'set_status'"), available_counts, "title", "left"
    )
    updates = updates.selectExpr(
        "change_id", "kind", "nvl(count, 0) AS rows_touched", "status"
    )
    outcome = expr(f"""CASE WHEN rows_touched = 0 THEN 'no_match'
                 WHEN {AVAILABLE} THEN 'accepted' ELSE 'rejected' END""")
    return union_all([inserts, updates]).withColumn("outcome", outcome).drop("status")
