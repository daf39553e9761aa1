"""Create, maintain and query the layouts of a store."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import cache, partial

from pyspark.sql import DataFrame

from reelyard.catalogue.views import get_movie_overview
from reelyard.concurrency import run_concurrently
from reelyard.layout import grouped, movies, title_search
from reelyard.layout.entries import Entry
from reelyard.layout.external_ids import EXTERNAL_ID_TABLES, store_by_external_id
from reelyard.schema import TABLES
from reelyard.sources.store import Draft, Tables
from reelyard.streaming.keyed import compact_revisions

# Maps each derived table to its source table and writer function.
_DERIVED_TABLES = {
    movies.BY_TITLE: ("movies", movies.store_by_title),
    movies.BY_CODES: ("movies", movies.store_by_codes),
    movies.BY_SEARCH_KEY: ("movies", movies.store_by_search_key),
    EXTERNAL_ID_TABLES["movies"]: (
        "movies",
        partial(store_by_external_id, name="movies"),
    ),
    EXTERNAL_ID_TABLES["people"]: (
        "people",
        partial(store_by_external_id, name="people"),
    ),
    title_search.FRAGMENTS: ("movies", title_search.store_search_data),
}

# The search index is many times larger than the titles, so it is built only on request.
ALL_LAYOUTS = (
    *(name for name in _DERIVED_TABLES if name != title_search.FRAGMENTS),
    *grouped.GROUPINGS,
)

# Layouts that speed up plain SQL queries.
FOR_SQL = (movies.BY_CODES, *grouped.GROUPINGS)


def get_existing_layouts(tables: Tables) -> set[str]:
    """Return the names of the existing derived tables and bucketed activity tables."""
    bucketed_tables = {
        name for name in grouped.GROUPINGS if grouped.get_grouping(tables, name)
    }
    return bucketed_tables | {name for name in _DERIVED_TABLES if name in tables}


def write_missing_layouts(draft: Draft, layouts: Collection[str] = ALL_LAYOUTS) -> None:
    """Write the requested layouts that are missing, leaving existing ones unchanged."""
    missing = set(layouts) - get_existing_layouts(draft)
    derived_specs = (_DERIVED_TABLES[name] for name in missing & _DERIVED_TABLES.keys())
    tasks = [partial(write, draft, draft[table]) for table, write in derived_specs]
    if activity_tables := missing & grouped.GROUPINGS.keys():
        tasks.append(partial(grouped.store_grouped, draft, draft, activity_tables))
    run_concurrently(draft.spark, *tasks)


def import_and_write_layouts(
    draft: Draft, layouts: Collection[str] = ALL_LAYOUTS
) -> None:
    """Copy external, unbucketed tables into the store, then call `write_missing_layouts`.

    Revisions are compacted first because a catalog entry references only a table's base folders.
    """
    for name in TABLES.keys() & set(draft):
        compact_revisions(draft, name)
    unbucketed_tables = (
        name for name in TABLES if name in draft and name not in grouped.GROUPINGS
    )
    draft.replace_all(
        {name: draft[name] for name in unbucketed_tables if not draft.holds(name)}
    )
    write_missing_layouts(draft, layouts)


def get_catalog_entry(tables: Tables, name: str) -> Entry:
    """Return the catalog entry that lets SQL best use the layout of one of the ten base tables.

    A table with hot keys is not declared as bucketed, since a single task would read all rows of a
    hot key. Its other keys are still colocated, so an aggregation shuffles only one row per key
    and folder.
    """
    spark, table = tables.spark, TABLES[name]
    if name == "movies" and movies.BY_CODES in tables:
        folders = tables.locations[movies.BY_CODES].folders
        get_partitions = cache(partial(movies.code_partitions, tables))
        return Entry(spark, table, folders, partitions=get_partitions)
    grouping = grouped.get_grouping(tables, name)
    bucket_clause = grouping.clause if grouping and not grouping.hot_keys else ""
    return Entry(spark, table, tables.locations[name].folders, bucket_clause)


@contextmanager
def kept_current(draft: Draft, same_titles: bool = False) -> Iterator[None]:
    """Rebuild layouts invalidated by writes in the `with` block, as part of the same version.

    Set `same_titles` only if no movie is inserted, deleted or renamed. The search index is then
    reused.
    """
    existing_layouts = get_existing_layouts(draft)
    reusable_tables = title_search.SEARCH_DATA if same_titles else ()
    preserved_locations = {
        name: draft.locations[name] for name in reusable_tables if name in draft
    }
    yield
    draft.locations.update(preserved_locations)
    write_missing_layouts(draft, existing_layouts)


def get_movies_with_layout_info(tables: Tables) -> DataFrame:
    """Return every movie joined with its columns from each layout."""
    overview_df = get_movie_overview(tables).select(
        "movie_id", "avg_score", "comment_count"
    )
    return (
        tables[movies.BY_TITLE]
        .select("movie_id", "title", "title_rank")
        .join(tables[movies.BY_SEARCH_KEY].select("movie_id", "search_key"), "movie_id")
        .join(
            tables[movies.BY_CODES].select("movie_id", "quality", "status"), "movie_id"
        )
        .join(overview_df, "movie_id")
    )
