"""Denormalized movie pages: one record per movie with genres and credits, read without joins."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    upper,
    when,
)

from reelyard.facts import get_genre_links
from reelyard.layout.skipping import get_bloom_filter_options
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import checkpoint
from reelyard.sources.store import WriteLayout, Store

PAGES_TABLE = "movie_pages"

_ROLES = ("director", "writer", "actor")


def build_pages(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one page per movie, sorted by `search_key`.

    `genres`, `directors`, `writers` and `actors` hold the sorted names of the distinct linked
    genres or people, or null if there are no names. Orphaned links and credits are ignored.
    """
    genres = skew_join(get_genre_links(tables), tables["genres"], "genre_id")
    credits = tables["movie_cast"].where(col("cast_role").isin(*_ROLES)).distinct()
    credited_people = skew_join(credits, tables["people"], "person_id")
    names_by_role = (
        _concat_sorted_names(when(col("cast_role") == role, col("full_name"))).alias(
            f"{role}s"
        )
        for role in _ROLES
    )
    pages = join_aggregates(
        tables["movies"],
        "movie_id",
        genres.groupBy("movie_id").agg(
            _concat_sorted_names(col("name")).alias("genres")
        ),
        credited_people.groupBy("movie_id").agg(*names_by_role),
    )
    keyed_pages = checkpoint(pages.withColumn("search_key", upper("title")))
    return keyed_pages.orderBy("search_key", "movie_id")


def store_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Write the pages. Sort order speeds up title lookups, and Bloom filters `imdb_id` lookups."""
    return store.put(
        PAGES_TABLE, pages, WriteLayout(options=get_bloom_filter_options("imdb_id"))
    )


def fetch_pages(
    pages: DataFrame,
    imdb_id: str | None = None,
    title: str | None = None,
    any_case: bool = False,
) -> DataFrame:
    """Filter stored pages by external id and title. Return all pages if neither is given."""
    if imdb_id is not None:
        pages = pages.where(col("imdb_id") == imdb_id)
    if title is not None:
        pages = pages.where(col("search_key") == upper(lit(title)))
        pages = pages if any_case else pages.where(col("title") == title)
    return pages.drop("search_key")


def _concat_sorted_names(name: Column) -> Column:
    return when(count(name) > 0, array_join(sort_array(collect_list(name)), ", "))
