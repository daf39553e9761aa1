"""Apply inserts and updates issued through the view of available movies.

The view exposes only available movies and accepts only writes that leave a movie available. No
write can therefore change which stored movies are visible, and the result of the entire log follows
from two aggregates: the first insert per external id and the latest update per title.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.edits.defaults import with_defaults
from reelyard.edits.inserts import INVALID_ID_OR_TITLE, resolve_unique_conflicts
from reelyard.edits.result import EditResult, format_rejections
from reelyard.edits.updates import INVALID_STATUS, STATUS_OR_DEFAULT
from reelyard.facts import AVAILABLE
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import checkpoint
from reelyard.operators.numbering import number_rows
from reelyard.schema import MOVIES

VIEW_WRITE_KINDS = ("add_movie", "set_status")

_STATUS_ERROR_EXPR = f"""CASE WHEN ({AVAILABLE}) IS NOT TRUE THEN 'outside_view'
                         WHEN {INVALID_STATUS} THEN 'invalid' END"""


def write_through_view(
    movies: DataFrame, edits: DataFrame, next_id: int, now: datetime
) -> EditResult:
    """Apply the writes in log order. The report lists every movie with its last accepted write.

    Every insert consumes an id, even if it is rejected.
    """
    requests = edits.where("kind = 'add_movie'").withColumn(
        "status", expr(STATUS_OR_DEFAULT)
    )
    numbered = number_rows(requests, ["change_id"], "movie_id", next_id)
    insert_error = expr(f"IF({INVALID_ID_OR_TITLE}, 'invalid', {_STATUS_ERROR_EXPR})")
    inserts = resolve_unique_conflicts(
        numbered.rows.withColumn("fault", insert_error), movies.select("imdb_id")
    )
    new_movies = with_defaults(
        inserts.where("outcome = 'inserted'"), MOVIES, now, keep=["change_id"]
    )

    updates = edits.where("kind = 'set_status'").withColumn(
        "fault", expr(_STATUS_ERROR_EXPR)
    )
    latest_updates = (
        updates.where("fault IS NULL")
        .groupBy("title")
        .agg(expr("max(change_id) AS update"))
    )
    update_applies = f"{AVAILABLE} AND update >= coalesce(change_id, update)"
    updated_movies = checkpoint(
        skew_join(
            union_all([movies, new_movies]), latest_updates, "title", "left"
        ).withColumns(
            {
                "status": expr(f"IF({update_applies}, 'available', status)"),
                "change_id": expr(f"IF({update_applies}, update, change_id)"),
            }
        )
    )
    rejections = [
        format_rejections(inserts.where("outcome <> 'inserted'"), "outcome"),
        format_rejections(updates.where("fault IS NOT NULL"), "fault"),
    ]
    return EditResult(
        report=updated_movies.select(
            "movie_id", "imdb_id", "title", "quality", "status", "change_id"
        ),
        refused=union_all(rejections),
        rewritten={"movies": updated_movies.select(*MOVIES.columns)},
        next_ids={"movies": next_id + numbered.count},
    )
