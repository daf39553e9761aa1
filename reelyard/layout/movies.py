"""Copies of the movies table, each laid out for a specific access pattern."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring,
    upper,
    xxhash64,
)

from reelyard.catalogue.lookups import first_by_title, title_order
from reelyard.functions.literals import quoted
from reelyard.layout.entries import Partitions
from reelyard.operators.frames import literal_frame
from reelyard.operators.joins import skew_join
from reelyard.operators.numbering import number_rows
from reelyard.schema import MOVIES
from reelyard.sources.store import Draft, Tables

BY_TITLE = "movies_by_title"
BY_CODES = "movies_by_codes"
BY_SEARCH_KEY = "movies_by_search_key"

PARTITION_COLUMNS = ("quality", "status")

# Partition values that are safe to store in any catalog. This excludes the empty string.
_SAFE_PARTITION_VALUE_PATTERN = re.compile("[A-Za-z0-9]{1,16}")


def store_by_title(draft: Draft, movies: DataFrame) -> None:
    """Write the movies sorted by title, with a `title_rank` column.

    Each file covers its own range, so a lookup by title or rank can use Parquet statistics to skip
    the other files.
    """
    draft.replace(
        BY_TITLE,
        number_rows(movies, title_order(), "title_rank").rows,
        copy_of="movies",
    )


def get_title_page(tables: Tables, page_no: int, page_size: int) -> DataFrame:
    """Return a page of the catalogue without sorting. Page numbers start at 1."""
    last_rank = page_no * page_size
    page = tables[BY_TITLE].where(
        F.col("title_rank").between(last_rank - page_size + 1, last_rank)
    )
    return page.select("title_rank", *MOVIES.columns)


def get_first_page(tables: Tables, page_size: int) -> DataFrame:
    """Return the first page of the catalogue, using the sorted copy if it exists."""
    if BY_TITLE in tables:
        return (
            get_title_page(tables, 1, page_size).orderBy("title_rank").limit(page_size)
        )
    return first_by_title(tables["movies"], page_size)


def _partition_dir_name(value: Column) -> Column:
    """Build a readable partition directory name for any value.

    The raw value is unsafe: Spark stores empty strings as null, and some file systems ignore case
    or trailing spaces.
    """
    sanitized = regexp_replace(substring(value, 1, 16), "[^A-Za-z0-9]", "_")
    return coalesce(concat(sanitized, lit("-"), F.hex(xxhash64(value))), lit("none"))


def store_by_codes(draft: Draft, movies: DataFrame) -> None:
    """Write the movies partitioned by quality and status. Large partitions get several writers."""
    dir_columns = {
        f"{col}_folder": _partition_dir_name(F.col(col)) for col in PARTITION_COLUMNS
    }
    rebalanced = movies.withColumns(dir_columns).hint("rebalance", *dir_columns)
    root = draft.store.new_folder(BY_CODES)
    rebalanced.write.partitionBy(*dir_columns).parquet(root)
    draft.attach(BY_CODES, rebalanced.schema, root, copy_of="movies")


def code_partitions(tables: Tables) -> Partitions:
    """Expose the `store_by_codes` directories as catalog partitions to enable partition pruning.

    An unsafe value is registered under its directory name and decoded with a CASE expression.
    """
    (root,) = tables.locations[BY_CODES].folders
    partitions = (
        tables[BY_CODES]
        .select(*PARTITION_COLUMNS, *(f"{col}_folder" for col in PARTITION_COLUMNS))
        .distinct()
    )
    values = defaultdict(list)
    cases = defaultdict(set)
    for row in partitions.collect():
        dir_names = {col: row[f"{col}_folder"] for col in PARTITION_COLUMNS}
        path = "/".join(
            [root, *(f"{col}_folder={name}" for col, name in dir_names.items())]
        )
        for col, name in dir_names.items():
            is_safe = row[col] is None or _SAFE_PARTITION_VALUE_PATTERN.fullmatch(
                row[col]
            )
            values[path].append(row[col] if is_safe else name)
            if not is_safe:
                cases[col].add(f"WHEN {quoted(name)} THEN {quoted(row[col])}")
    decoders = {
        c: f"CASE {c} {' '.join(sorted(whens))} ELSE {c} END"
        for c, whens in cases.items()
    }
    return Partitions(PARTITION_COLUMNS, values, decoders)


def filter_movies_by_code(tables: Tables, **filters: str | None) -> DataFrame:
    """Filter movies by exact `quality` or `status`, using the partitioned copy if it exists."""
    movies = tables[BY_CODES if BY_CODES in tables else "movies"]
    for col, value in filters.items():
        literal = lit(value).cast("string")
        movies = movies.where(
            F.col(col).isNull() if value is None else F.col(col) == literal
        )
        if BY_CODES in tables:
            movies = movies.where(
                F.col(f"{col}_folder") == _partition_dir_name(literal)
            )
    return movies.select(*MOVIES.columns)


def store_by_search_key(draft: Draft, movies: DataFrame) -> None:
    """Write the movies sorted by their upper-cased title.

    A filter on a stored column is pushed down to the Parquet reader; one on `upper(title)` is not.
    """
    keyed = movies.withColumn("search_key", upper("title"))
    draft.replace(
        BY_SEARCH_KEY, keyed.orderBy("search_key", "movie_id"), copy_of="movies"
    )


def find_movies_by_title(tables: Tables, title: str) -> DataFrame:
    """Return the movies with the given title, ignoring case."""
    matches = tables[BY_SEARCH_KEY].where(F.col("search_key") == upper(lit(title)))
    return matches.select(*MOVIES.columns)


def find_movies_by_title_list(tables: Tables, titles: Sequence[str]) -> DataFrame:
    """Run `find_movies_by_search_terms` on a short list of titles, with predicate pushdown."""
    key_filter = F.col("search_key").isin(*(upper(lit(title)) for title in titles))
    terms = literal_frame(tables.spark, zip(titles), "search_term string")
    return find_movies_by_search_terms(
        {BY_SEARCH_KEY: tables[BY_SEARCH_KEY].where(key_filter)}, terms
    )


def find_movies_by_search_terms(
    tables: Mapping[str, DataFrame], terms: DataFrame
) -> DataFrame:
    """Join each distinct `search_term` to the movies with that title, ignoring case."""
    keyed = terms.dropna().distinct().withColumn("search_key", upper("search_term"))
    matches = skew_join(tables[BY_SEARCH_KEY], keyed, "search_key")
    return matches.select("search_term", "movie_id", "title")
