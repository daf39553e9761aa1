"""Insert movies and genres, assigning ids in statement order."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.edits.defaults import with_defaults
from reelyard.edits.result import EditResult, format_rejections
from reelyard.edits.updates import INVALID_STATUS, STATUS_OR_DEFAULT
from reelyard.functions.numbers import parse_int
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches
from reelyard.operators.lineage import Saved, checkpoint
from reelyard.operators.numbering import number_rows, add_conditional_row_numbers
from reelyard.schema import GENRES, MOVIES, PEOPLE, TABLES

INVALID_ID_OR_TITLE = f"""imdb_id IS NULL OR length(imdb_id) > {MOVIES["imdb_id"].max_size}
    OR title IS NULL OR length(title) > {MOVIES["title"].max_size}"""

# Validation error for an add_movie statement, independent of other movies; null if it is valid.
MOVIE_ERROR_EXPR = f"""CASE
    WHEN {INVALID_ID_OR_TITLE}
      OR length(person_name) > {PEOPLE["full_name"].max_size} OR {INVALID_STATUS} THEN 'invalid'
    WHEN genre_id IS NULL THEN 'bad_number'
    WHEN NOT genre_exists THEN 'missing_genre' END"""


def resolve_unique_conflicts(
    requests: DataFrame, existing_keys: DataFrame
) -> DataFrame:
    """Add `outcome`: the request's `fault` if it has one, otherwise `inserted` or `duplicate`.

    Only the first valid request for an unused key is inserted. `existing_keys` holds the keys in
    use, in a single column with the same name as the key column in `requests`.
    """
    (key_column,) = existing_keys.columns
    first_requests = (
        requests.where("fault IS NULL")
        .groupBy(key_column)
        .agg(expr("min(change_id) AS change_id"))
        .join(existing_keys.distinct(), key_column, "left_anti")
    )
    outcome = expr("coalesce(fault, IF(is_first, 'inserted', 'duplicate'))")
    flagged = mark_matches(requests, first_requests.select("change_id"), "is_first")
    return checkpoint(flagged.withColumn("outcome", outcome))


def get_movie_requests(edits: DataFrame) -> DataFrame:
    """Return the add_movie statements, with `genre_id` parsed from `genre_ref`."""
    genre_id = parse_int("genre_ref").cast("bigint")
    return edits.where("kind = 'add_movie'").withColumn("genre_id", genre_id)


def get_existing_external_ids(
    tables: Mapping[str, DataFrame], edits: Saved
) -> DataFrame:
    """Return the external ids in use, prefiltered against `edits` where that needs no shuffle.

    People are included because a new movie's actor shares its external id.
    """
    existing_ids = union_all(
        tables[name].select("imdb_id") for name in ("movies", "people")
    )
    return edits.narrow_down(existing_ids, "imdb_id")


def build_linked_rows(accepted: DataFrame, now: datetime) -> dict[str, DataFrame]:
    """Build the new rows for four tables from requests with `movie_id` and optional `person_id`."""
    with_actor = accepted.where("person_id IS NOT NULL")
    partial_rows = {
        "movies": accepted.withColumn("status", expr(STATUS_OR_DEFAULT)),
        "people": with_actor.withColumnRenamed("person_name", "full_name"),
        "movie_genres": accepted,
        "movie_cast": with_actor.withColumn("cast_role", lit("actor")),
    }
    return {
        name: with_defaults(df, TABLES[name], now) for name, df in partial_rows.items()
    }


def with_new_ids(
    requests: DataFrame, max_rows: int, next_ids: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Assign each `inserted` request a `movie_id`, and a `person_id` if it names an actor.

    Return the requests and the updated next ids. `max_rows` is an upper bound on the request count.
    """
    counters = {
        "movie_id": ("outcome = 'inserted'", next_ids["movies"]),
        "person_id": (
            "outcome = 'inserted' AND person_name IS NOT NULL",
            next_ids["people"],
        ),
    }
    numbered = add_conditional_row_numbers(requests, ["change_id"], counters, max_rows)
    assigned_counts = {
        name: numbered.metrics[TABLES[name].id_column] for name in ("movies", "people")
    }
    return numbered.rows, {
        name: next_ids[name] + count for name, count in assigned_counts.items()
    }


def insert_linked_movies(
    tables: Mapping[str, DataFrame],
    edits: Saved,
    next_ids: Mapping[str, int],
    now: datetime,
) -> EditResult:
    """Insert each requested movie with its genre link and, if one is named, an actor and credit.

    A rejected request adds nothing to any table. The report has one row per request.
    """
    genres = tables["genres"].select("genre_id")
    requests = mark_matches(get_movie_requests(edits.rows), genres, "genre_exists")
    existing_ids = get_existing_external_ids(tables, edits)
    resolved = resolve_unique_conflicts(
        requests.withColumn("fault", expr(MOVIE_ERROR_EXPR)), existing_ids
    )
    numbered, next_ids = with_new_ids(resolved, edits.count, next_ids)
    return EditResult(
        report=numbered.selectExpr(
            "change_id",
            "outcome",
            "movie_id",
            "IF(outcome = 'inserted', genre_id, NULL) AS genre_id",
            "person_id",
            f"IF(outcome = 'inserted', {STATUS_OR_DEFAULT}, NULL) AS status",
        ),
        refused=format_rejections(resolved.where("outcome <> 'inserted'"), "outcome"),
        appended=build_linked_rows(numbered.where("outcome = 'inserted'"), now),
        next_ids=next_ids,
    )


def insert_genres(genres: DataFrame, edits: DataFrame, next_id: int) -> EditResult:
    """Insert the requested genres. The report lists all genres, with a `change_id` for new ones."""
    is_invalid = f"tag IS NULL OR length(tag) > {GENRES['name'].max_size}"
    requests = edits.where("kind = 'add_genre'").selectExpr(
        "change_id",
        "kind",
        "tag AS name",
        f"IF({is_invalid}, 'invalid', NULL) AS fault",
    )
    resolved = resolve_unique_conflicts(requests, genres.select("name"))
    new_genres = number_rows(
        resolved.where("outcome = 'inserted'"), ["change_id"], "genre_id", next_id
    )
    return EditResult(
        report=union_all([genres, new_genres.rows]).select(
            *GENRES.columns, "change_id"
        ),
        refused=format_rejections(resolved.where("outcome <> 'inserted'"), "outcome"),
        appended={"genres": new_genres.rows.select(*GENRES.columns)},
        next_ids={"genres": next_id + new_genres.count},
    )
