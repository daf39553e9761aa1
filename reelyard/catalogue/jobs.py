"""Catalogue query jobs over the tables at `source`.

Jobs use a store's optimized layouts when available. With `ignore_layouts`, they return the same
results from the base tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from reelyard.catalogue import lookups, pages, publishing, reports, views
from reelyard.layout import statistics, title_search
from reelyard.layout.external_ids import find_by_external_ids
from reelyard.layout.movies import get_first_page, filter_movies_by_code
from reelyard.operators.frames import literal_frame
from reelyard.sources.store import Store, Tables, open_tables


def movie_overview(
    spark: SparkSession, source: str, ignore_layouts: bool = False
) -> DataFrame:
    """List every movie with its genres, average score and comment count."""
    return views.get_movie_overview(open_tables(spark, source, ignore_layouts))


def public_users(spark: SparkSession, source: str) -> DataFrame:
    """List the active accounts without their private columns."""
    return views.get_public_users(open_tables(spark, source))


def available_movies(spark: SparkSession, source: str) -> DataFrame:
    """List the movies that are currently available to watch."""
    return views.get_available_movies(open_tables(spark, source))


def publish_views(
    spark: SparkSession, source: str, database: str | None = None
) -> DataFrame:
    """Register the three SQL views and list their columns and row counts.

    The views are temporary unless `database` is given, which creates them in the metastore.
    """
    tables = open_tables(spark, source)
    if database is None:
        return publishing.list_views(spark, publishing.register_views(tables))
    return publishing.list_views(
        spark, publishing.publish_to_metastore(tables, database)
    )


def publish_analyzed_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the ten tables with SQL layouts and statistics, and list their percentiles.

    Tables are registered as temporary views, or in the metastore if `database` is given. When the
    source and target are the same store, only changed tables are laid out and analyzed again.
    """
    draft = Store(spark, target).draft()
    draft.take_over(open_tables(spark, source))
    publishing.analyze_tables(draft)
    published = draft.commit()
    if database is None:
        publishing.register_tables_and_views(published)
    else:
        publishing.publish_to_metastore(published, database)
    return statistics.compute_percentiles(published[statistics.STATISTICS_TABLE])


def run_sql(
    spark: SparkSession,
    source: str,
    statement: str = "SHOW VIEWS",
    analyze_again: bool = False,
) -> DataFrame:
    """Run a Spark SQL query over the tables and views. Statements that could write are rejected.

    Queries on tables from `publish_analyzed_tables` use cost-based optimization. Without a
    metastore, statistics are lost when the application exits; `analyze_again` recomputes them.
    """
    session = publishing.get_sql_session(open_tables(spark, source), analyze_again)
    return publishing.run_read_only(session, statement)


def movies_by_status(
    spark: SparkSession,
    source: str,
    status: str = "archived",
    ignore_layouts: bool = False,
) -> DataFrame:
    """List the movies whose status exactly matches `status`."""
    return filter_movies_by_code(
        open_tables(spark, source, ignore_layouts), status=status
    )


def movies_by_quality(
    spark: SparkSession, source: str, quality: str = "4K", ignore_layouts: bool = False
) -> DataFrame:
    """List the movies whose quality exactly matches `quality`."""
    return filter_movies_by_code(
        open_tables(spark, source, ignore_layouts), quality=quality
    )


def status_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count movies per status. Null and each distinct spelling are counted separately."""
    movies = open_tables(spark, source)["movies"]
    return movies.groupBy("status").agg(expr("count(*) AS movie_count"))


def first_by_title(
    spark: SparkSession, source: str, page_size: int = 20, ignore_layouts: bool = False
) -> DataFrame:
    """Return the first page of the catalogue in title order."""
    return get_first_page(open_tables(spark, source, ignore_layouts), page_size)


def search_titles(
    spark: SparkSession,
    source: str,
    patterns: Sequence[str] = ("%Incep%", "The %", "_clo %", "%'s %"),
) -> DataFrame:
    """Find the movies whose title matches each case-sensitive LIKE pattern.

    Uses the search index built by `match_title_fragments` if the store has one.
    """
    tables = open_tables(spark, source)
    if title_search.FRAGMENTS not in tables:
        return lookups.search_titles(tables["movies"], patterns)
    patterns_df = literal_frame(spark, zip(patterns), "title_pattern string")
    return title_search.match_patterns(tables, patterns_df)


def _find_requested_movies(
    tables: Tables, column: str, values: Sequence[str]
) -> DataFrame:
    if values and column == "imdb_id":
        return find_by_external_ids(tables, "movies", values)
    if values:
        return tables["movies"].where(col(column).isin(*values))
    return lookups.find_movies(tables["movies"], tables["change_log"].select(column))


def movie_detail(
    spark: SparkSession, source: str, imdb_ids: Sequence[str] = ()
) -> DataFrame:
    """Return genre links, credits and people for `imdb_ids` (default: those in the change log)."""
    tables = open_tables(spark, source)
    return lookups.get_movie_detail(
        tables, _find_requested_movies(tables, "imdb_id", imdb_ids)
    )


def movie_genre_links(
    spark: SparkSession, source: str, titles: Sequence[str] = ()
) -> DataFrame:
    """Return genre links for the movies matching `titles` (default: those in the change log)."""
    tables = open_tables(spark, source)
    return lookups.with_genre_links(
        _find_requested_movies(tables, "title", titles), tables["movie_genres"]
    )


def publish_movie_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one denormalized record per movie, with its genres and its credits by role."""
    movie_pages = pages.build_pages(open_tables(spark, source))
    return pages.fetch_pages(pages.store_pages(Store(spark, target), movie_pages))


def fetch_movie_pages(
    spark: SparkSession,
    source: str,
    imdb_id: str | None = None,
    title: str | None = None,
    any_case: bool = False,
) -> DataFrame:
    """Fetch pages by external id or title from the store they were published to."""
    return pages.fetch_pages(
        open_tables(spark, source)[pages.PAGES_TABLE], imdb_id, title, any_case
    )


def movie_credits(spark: SparkSession, source: str) -> DataFrame:
    """Flatten the catalogue to one row per movie, genre and credit."""
    return lookups.flatten_movie_credits(open_tables(spark, source))


def movies_with_comments(spark: SparkSession, source: str) -> DataFrame:
    """Left join movies to their comments, keeping movies with no comments."""
    tables = open_tables(spark, source)
    return lookups.join_movies_with_comments(tables["movies"], tables["movie_comments"])


def comments_with_movies(spark: SparkSession, source: str) -> DataFrame:
    """Right join comments to movies, comment columns first, keeping movies with no comments."""
    tables = open_tables(spark, source)
    return lookups.join_movies_with_comments(
        tables["movies"], tables["movie_comments"], comments_first=True
    )


def genre_decade_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarise movies and their current scores by genre and decade, with a total per genre."""
    return reports.summarise_genre_decades(open_tables(spark, source))


def top_movies_per_genre(
    spark: SparkSession, source: str, keep: int = 10, min_scores: int = 5
) -> DataFrame:
    """Rank the highest-scoring available movies in each genre."""
    return reports.rank_top_movies_per_genre(
        open_tables(spark, source), keep, min_scores
    )


def person_filmography(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each person's career as actor, director and writer."""
    return reports.build_filmographies(open_tables(spark, source))


def director_actor_pairs(
    spark: SparkSession, source: str, min_movies: int = 2
) -> DataFrame:
    """Find director-actor pairs with at least `min_movies` movies in common."""
    return reports.find_director_actor_pairs(open_tables(spark, source), min_movies)
