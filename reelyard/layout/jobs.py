"""Layout jobs. Each reads `source`, writes its layout to `target` and queries the result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelyard.edits.script import apply_edit_script
from reelyard.functions.times import resolve_load_time
from reelyard.layout import (
    arrangements,
    comparison,
    external_ids,
    grouped,
    movies,
    profiles,
    title_search,
)
from reelyard.operators.frames import literal_frame
from reelyard.schema import TABLES
from reelyard.sources.store import Store, Tables, open_tables


def _ensure_layouts(source_tables: Tables, target: str | None, *layouts: str) -> Tables:
    """Return tables with the requested layouts, writing them to `target` if needed.

    The source tables are reused if they already have the layouts and no `target` is given.
    """
    if not target and arrangements.get_existing_layouts(source_tables).issuperset(
        layouts
    ):
        return source_tables
    draft = Store(source_tables.spark, target).draft()
    has_own_tables = any(name in draft and draft.holds(name) for name in TABLES)
    if has_own_tables and draft.locations != source_tables.locations:
        raise ValueError(
            f"{target} has tables of its own. To arrange those, make it the source"
        )
    draft.take_over(source_tables)
    arrangements.write_missing_layouts(draft, layouts)
    return draft.commit()


def _get_lookup_values(
    source_tables: Tables, column: str, values: Sequence[str]
) -> DataFrame:
    if values:
        return literal_frame(source_tables.spark, zip(values), f"{column} string")
    return source_tables["change_log"].select(column)


def store_sorted_by_title(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite the movies sorted by title, so that title lookups and pagination read few files."""
    draft = Store(spark, target).draft()
    movies.store_by_title(draft, open_tables(spark, source)["movies"])
    return draft.commit()[movies.BY_TITLE]


def store_partitioned_movies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    status: str = "archived",
) -> DataFrame:
    """Rewrite the movies partitioned by quality and status, and return those with `status`."""
    draft = Store(spark, target).draft()
    movies.store_by_codes(draft, open_tables(spark, source)["movies"])
    return movies.filter_movies_by_code(draft.commit(), status=status)


def find_titles_any_case(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    titles: Sequence[str] = (),
) -> DataFrame:
    """Look up titles case-insensitively, defaulting to the titles in the change log.

    The movies are first written with a search key, unless `source` already has that layout and no
    `target` is given.
    """
    indexed_tables = source_tables = open_tables(spark, source)
    if target or movies.BY_SEARCH_KEY not in source_tables:
        draft = Store(spark, target).draft()
        movies.store_by_search_key(draft, source_tables["movies"])
        indexed_tables = draft.commit()
    if titles:
        return movies.find_movies_by_title_list(indexed_tables, titles)
    return movies.find_movies_by_search_terms(
        indexed_tables, source_tables["change_log"].selectExpr("title AS search_term")
    )


def resolve_external_ids(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    imdb_ids: Sequence[str] = (),
) -> DataFrame:
    """Find movies and people by external id, defaulting to the ids in the change log.

    Lookup copies of both tables are written first, unless `source` already has them.
    """
    source_tables = open_tables(spark, source)
    indexed_tables = _ensure_layouts(
        source_tables, target, *external_ids.EXTERNAL_ID_TABLES.values()
    )
    return external_ids.resolve_ids(
        indexed_tables, _get_lookup_values(source_tables, "imdb_id", imdb_ids)
    )


def match_title_fragments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    terms: Sequence[str] = (),
) -> DataFrame:
    """Find titles that contain the search terms, which default to the titles in the change log.

    Terms support the same wildcards as `search_titles`. A search index over all titles is built
    first, unless `source` already has one.
    """
    source_tables = open_tables(spark, source)
    indexed_tables = _ensure_layouts(source_tables, target, title_search.FRAGMENTS)
    terms_df = _get_lookup_values(source_tables, "title", terms).toDF("search_term")
    return title_search.match_fragments(indexed_tables, terms_df)


def store_grouped_activity(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rows_per_bucket: int = grouped.ROWS_PER_BUCKET,
) -> DataFrame:
    """Bucket the activity tables, then aggregate viewings per user and movie.

    Viewings are bucketed by user; comments and ratings are bucketed by movie.
    """
    draft = Store(spark, target).draft()
    grouped.store_grouped(
        draft, open_tables(spark, source), rows_per_bucket=rows_per_bucket
    )
    return grouped.summarise(
        draft.commit(), "watch_history", grouped.viewings_per_movie
    )


def maintain_layouts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply the change log to a store, refresh its layouts and return the movies read from them.

    A new store is first seeded from `source`. Edits and the rebuilt layouts are committed
    atomically, so readers never see a stale derived table.
    """
    source_tables = open_tables(spark, source)
    store = Store(spark, target)
    draft = store.draft(seed=source_tables)
    arrangements.import_and_write_layouts(draft)
    draft.commit()

    draft = store.draft()
    with arrangements.kept_current(draft):
        apply_edit_script(source_tables["change_log"], draft, resolve_load_time(now))
    return arrangements.get_movies_with_layout_info(draft.commit())


def compare_layouts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Benchmark three standard queries on plain and optimised layouts, and compare the results."""
    benchmark_tables = comparison.write_both_layouts(
        Store(spark, target), open_tables(spark, source)
    )
    return comparison.benchmark_layouts(benchmark_tables)


def profile_value_scatter(
    spark: SparkSession,
    source: str,
    columns: Sequence[str] = ("status", "quality"),
    rows_per_block: int = 50,
) -> DataFrame:
    """Profile the frequency and spread across blocks of each value in the given movie columns."""
    movies_df = open_tables(spark, source)["movies"]
    return profiles.compute_value_scatter(
        movies_df, "movie_id", columns, rows_per_block
    )


def profile_value_files(
    spark: SparkSession,
    source: str,
    table: str = "movies",
    columns: Sequence[str] = ("status", "quality"),
) -> DataFrame:
    """Count the rows and data files per value in the given columns of a base or derived table."""
    tables = open_tables(spark, source)
    df = tables[table]
    location = tables.locations[table]
    if location.revisions:
        df = tables.revised(table, location.all_folders, profiles.with_file)
    return profiles.value_files(df, columns)


def profile_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Profile the data skew of each foreign key."""
    return profiles.hot_keys(open_tables(spark, source))


def column_statistics(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Compute and store statistics for every column of the ten base tables."""
    statistics_df = profiles.column_statistics(open_tables(spark, source))
    return Store(spark, target).put("column_statistics", statistics_df)
