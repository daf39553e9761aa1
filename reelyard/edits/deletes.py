"""Delete movies and comments. Deletes do not cascade: rows that are still referenced are kept."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.edits.result import EditResult, format_rejections
from reelyard.facts import get_reply_links
from reelyard.operators.forests import mark_ancestors
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import drop_matching, prefiltered_join, keep_matching

# Maps each table that a purge deletes from to the report column counting its deleted rows.
PURGE_COUNT_COLUMNS = {
    "movies": "movies_deleted",
    "movie_genres": "genre_links_deleted",
    "movie_cast": "cast_links_deleted",
    "people": "people_deleted",
}


def exclude_titles(
    tables: Mapping[str, DataFrame], imdb_ids: Saved
) -> dict[str, DataFrame]:
    """Return the movie, people, genre link and cast tables without the rows for `imdb_ids`."""
    movie_ids = save(keep_matching(tables["movies"], imdb_ids).select("movie_id"))
    keys_by_table = {
        "movies": imdb_ids,
        "people": imdb_ids,
        "movie_genres": movie_ids,
        "movie_cast": movie_ids,
    }
    return {
        name: drop_matching(tables[name], keys) for name, keys in keys_by_table.items()
    }


def purge_titles(tables: Mapping[str, DataFrame], edits: DataFrame) -> EditResult:
    """Delete the movies and people for each requested external id, along with the movies' links.

    An id is `blocked` if its movies have ratings, comments or watch history, or if its people are
    credited elsewhere. All ids are checked against the input tables, before any deletion. The
    report has one row per id.
    """
    requests = edits.where("kind = 'purge_title'")
    requested_ids = save(requests.select("imdb_id").dropna().distinct())
    count_exprs = {
        f"n_{name}": f"count_if(found_in = '{name}')"
        for name in (*PURGE_COUNT_COLUMNS, "others")
    }
    outcomes = save(
        union_all([requested_ids.rows, _count_affected_rows(tables, requested_ids)])
        .groupBy("imdb_id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
        .selectExpr(
            "imdb_id",
            """CASE WHEN n_movies + n_people = 0 THEN 'not_found'
                    WHEN n_others > 0 THEN 'blocked' ELSE 'purged' END AS outcome""",
            *(
                f"IF(n_others = 0, n_{name}, 0) AS {column}"
                for name, column in PURGE_COUNT_COLUMNS.items()
            ),
        )
    )
    return EditResult(
        report=outcomes.rows,
        refused=_get_rejected_requests(
            requests, outcomes.lookup, "imdb_id", success="purged"
        ),
        rewritten=exclude_titles(
            tables, outcomes.where("outcome = 'purged'").only("imdb_id")
        ),
    )


def _count_affected_rows(
    tables: Mapping[str, DataFrame], requested_ids: Saved
) -> DataFrame:
    """Label the rows each `imdb_id` would delete by table, and those blocking it as `others`."""
    movies = save(
        prefiltered_join(
            tables["movies"][["imdb_id", "movie_id"]], requested_ids, "imdb_id"
        )
    )
    people = prefiltered_join(tables["people"], requested_ids, "imdb_id").select(
        "imdb_id", "person_id"
    )
    activity = union_all(
        tables[name].select("movie_id")
        for name in ("ratings", "movie_comments", "watch_history")
    )
    credits = skew_join(
        skew_join(tables["movie_cast"], people, "person_id"),
        movies.lookup.withColumnRenamed("imdb_id", "credited_on"),
        "movie_id",
        "left",
    )
    affected = [
        ("movies", movies.rows),
        ("people", people),
        ("movie_genres", prefiltered_join(tables["movie_genres"], movies, "movie_id")),
        ("movie_cast", prefiltered_join(tables["movie_cast"], movies, "movie_id")),
        ("others", prefiltered_join(activity, movies, "movie_id")),
        ("others", credits.where("credited_on IS DISTINCT FROM imdb_id")),
    ]
    return union_all(
        df.selectExpr("imdb_id", f"'{name}' AS found_in") for name, df in affected
    )


def delete_comments(comments: DataFrame, edits: DataFrame) -> EditResult:
    """Delete the requested comments as one batch, so a comment can be deleted with its replies.

    A comment is `blocked` if any of its descendants remains. The report has one row per id.
    """
    requests = edits.where("kind = 'delete_comment'")
    requested_ids = save(requests.selectExpr("comment_id AS node").dropna().distinct())
    links = get_reply_links(comments)
    referenced_parents = (
        links.join(requested_ids.lookup, "node", "left_anti")
        .selectExpr("parent AS node")
        .distinct()
    )
    blocked_flags = mark_ancestors(
        mark_matches(
            links.join(requested_ids.lookup, "node"), referenced_parents, "marked"
        )
    )
    outcomes = save(
        requested_ids.rows.join(blocked_flags, "node", "left").selectExpr(
            "node AS comment_id",
            """CASE marked WHEN true THEN 'blocked' WHEN false THEN 'deleted'
                           ELSE 'not_found' END AS outcome""",
        )
    )
    deleted_ids = outcomes.where("outcome = 'deleted'").only("comment_id")
    return EditResult(
        report=outcomes.rows,
        refused=_get_rejected_requests(
            requests, outcomes.lookup, "comment_id", success="deleted"
        ),
        removed={"movie_comments": deleted_ids},
    )


def _get_rejected_requests(
    requests: DataFrame, outcomes: DataFrame, join_key: str, success: str
) -> DataFrame:
    resolved = skew_join(requests, outcomes, join_key, "left").fillna(
        {"outcome": "not_found"}
    )
    return format_rejections(resolved.where(f"outcome <> '{success}'"), "outcome")
