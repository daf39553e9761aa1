"""Select movies from the feeds and assign ids. Titles are deduplicated to their last valid line."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    expr,
    lit,
    max_by,
    split,
    struct,
    substring,
)

from reelyard.edits.defaults import with_defaults
from reelyard.functions.evaluation import first_failed_check
from reelyard.functions.numbers import parse_int
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.numbering import number_rows
from reelyard.operators.selection import rank_top_n
from reelyard.schema import MOVIES, YEAR_BEFORE_CINEMA
from reelyard.sources.feeds import TITLES, NULL_MARKER, VOTES, Feeds

MIN_VOTES = 1_000
MAX_MOVIES = 100_000

_IS_WELL_FORMED = "well_formed AND imdb_id IS NOT NULL"
_IS_MOVIE = "title_type = 'movie'"
_HAS_YEAR = f"release_year > {YEAR_BEFORE_CINEMA}"
_HAS_RUNTIME = "runtime_min > 0"

# Movie columns for which the feeds are the source of truth.
_FEED_COLUMNS = ("title", "release_year", "runtime_min")


def get_popular_titles(feeds: Feeds, min_votes: int) -> DataFrame:
    """Return each title's `votes` from its last line with at least `min_votes`."""
    return (
        feeds.rows(VOTES)
        .withColumn("votes", parse_int("num_votes"))
        .where(f"votes >= {min_votes} AND tconst IS NOT NULL")
        .groupBy(expr("tconst AS imdb_id"))
        .agg(expr("max_by(votes, line_id) AS votes"))
    )


def _parse_title_lines(feeds: Feeds) -> DataFrame:
    return feeds.parsed(TITLES).withColumns(
        {
            "imdb_id": col("tconst"),
            "title": substring("primary_title", 1, MOVIES["title"].max_size),
            "release_year": parse_int("start_year"),
            "runtime_min": parse_int("runtime_minutes"),
        }
    )


def get_eligible_titles(feeds: Feeds) -> DataFrame:
    """Return each title's last line that describes a movie with a valid year and runtime."""
    return (
        _parse_title_lines(feeds)
        .where(" AND ".join([_IS_WELL_FORMED, _IS_MOVIE, _HAS_YEAR, _HAS_RUNTIME]))
        .groupBy("imdb_id")
        .agg(
            max_by(struct(*_FEED_COLUMNS, "genres", "line_id"), "line_id").alias("last")
        )
        .select("imdb_id", "last.*")
    )


def _get_qualified_titles(feeds: Feeds, min_votes: int) -> DataFrame:
    return get_eligible_titles(feeds).join(
        get_popular_titles(feeds, min_votes), "imdb_id"
    )


def _rank_by_votes(qualified_df: DataFrame, max_movies: int) -> Saved:
    return rank_top_n(qualified_df, "votes", ["line_id"], max_movies, "movie_id")


def select_top_titles(feeds: Feeds, min_votes: int, max_movies: int) -> Saved:
    """Return the top `max_movies` eligible titles by votes.

    `movie_id` is the rank, with ties broken by feed order.
    """
    return _rank_by_votes(_get_qualified_titles(feeds, min_votes), max_movies)


def build_genre_tables(titles_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the `genres` table, with ids in name order, and the `movie_genres` link table."""
    genre_names = array_distinct(array_remove(split("genres", ","), ""))
    exploded_df = titles_df.where(col("genres") != NULL_MARKER).select(
        "movie_id", explode(genre_names).alias("name")
    )
    genres = number_rows(exploded_df.select("name").distinct(), ["name"], "genre_id")
    links_df = skew_join(exploded_df, genres.lookup, "name")
    return genres.rows.select("genre_id", "name"), links_df.select(
        "movie_id", "genre_id"
    )


def drop_reasons(feeds: Feeds, min_votes: int, max_movies: int) -> DataFrame:
    """Return the `outcome` of each title feed line: `kept`, or the first check it fails."""
    checks = {
        "malformed": _IS_WELL_FORMED,
        "not_movie": _IS_MOVIE,
        "few_votes": "votes IS NOT NULL",
        "bad_year": _HAS_YEAR,
        "bad_runtime": _HAS_RUNTIME,
        "superseded": "is_qualified",
        "over_limit": "movie_id IS NOT NULL",
    }
    qualified = _get_qualified_titles(feeds, min_votes)
    qualified = save(qualified.selectExpr("line_id", "votes", "true AS is_qualified"))
    top_titles = _rank_by_votes(qualified.rows, max_movies)
    return (
        skew_join(
            _parse_title_lines(feeds),
            get_popular_titles(feeds, min_votes),
            "imdb_id",
            "left",
        )
        .join(qualified.only("line_id", "is_qualified").lookup, "line_id", "left")
        .join(top_titles.only("line_id", "movie_id").lookup, "line_id", "left")
        .select(
            "line_id", first_failed_check(checks, otherwise="kept").alias("outcome")
        )
    )


def merge_titles(
    movies_df: DataFrame, titles: Saved, next_id: int, now: datetime
) -> DataFrame:
    """Upsert titles into the movies, marking each row `inserted`, `updated` or `unchanged`.

    Existing movies keep their ids so that references from ratings, comments and viewings stay valid.
    """
    updates_df = titles.lookup.select("imdb_id", struct(*_FEED_COLUMNS).alias("fed"))
    is_changed = f"fed IS NOT NULL AND NOT fed <=> struct({', '.join(_FEED_COLUMNS)})"
    updated_df = (
        skew_join(movies_df, updates_df, "imdb_id", "left")
        .withColumn("outcome", expr(f"IF({is_changed}, 'updated', 'unchanged')"))
        .withColumns({c: expr(f"IF(fed IS NULL, {c}, fed.{c})") for c in _FEED_COLUMNS})
    )
    unmatched_df = titles.rows.join(
        movies_df.select("imdb_id").distinct(), "imdb_id", "left_anti"
    )
    inserted_df = with_defaults(
        number_rows(unmatched_df, ["movie_id"], "movie_id", next_id).rows, MOVIES, now
    )
    merged_df = union_all(
        [updated_df, inserted_df.withColumn("outcome", lit("inserted"))]
    )
    return merged_df.select(*MOVIES.columns, "outcome")
