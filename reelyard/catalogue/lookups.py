"""Movie lookups and joins to genre links, credits and comments. Results are not deduplicated."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    explode,
    row_number,
    when,
)

from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join


def title_order() -> list[Column]:
    """Return the catalogue sort order: title by code point with nulls last, then movie id."""
    return [asc_nulls_last("title"), asc("movie_id")]


def find_movies(movies: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Semi join `movies` to `lookup_keys` on all of its columns. Null keys never match."""
    distinct_keys = lookup_keys.dropna().distinct()
    return skew_join(movies, distinct_keys, lookup_keys.columns, "left_semi").select(
        *movies.columns
    )


def with_genre_links(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Return one row per genre link of the given movies."""
    return skew_join(movie_genres, movies, "movie_id").select(
        *movies.columns, "genre_id"
    )


def _join_people(credits: DataFrame, people: DataFrame) -> DataFrame:
    return skew_join(
        credits, people.withColumnRenamed("imdb_id", "person_imdb_id"), "person_id"
    )


def get_movie_detail(tables: Mapping[str, DataFrame], movies: DataFrame) -> DataFrame:
    """Return `movies` with all columns, one row per genre link and credited person.

    People are joined last, so that join only processes the credits of the selected movies.
    """
    credits = movies.join(tables["movie_genres"], "movie_id").join(
        tables["movie_cast"], "movie_id"
    )
    detail = _join_people(credits, tables["people"])
    return detail.select(*dict.fromkeys(credits.columns + detail.columns))


def flatten_movie_credits(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten the catalogue to one row per movie, genre and credit, with ids resolved to names."""
    genre_links = with_genre_links(tables["movies"], tables["movie_genres"])
    movies_with_genres = genre_links.join(tables["genres"], "genre_id")
    credits = _join_people(tables["movie_cast"], tables["people"])
    return skew_join(credits, movies_with_genres, "movie_id").selectExpr(
        "title", "quality", "name AS genre_name", "cast_role", "full_name"
    )


def join_movies_with_comments(
    movies: DataFrame, comments: DataFrame, comments_first: bool = False
) -> DataFrame:
    """Left join movies to comments. A movie with no comments appears once, padded with nulls.

    Spark cannot split a skewed key on the nullable side of an outer join, and one movie can have
    most of the comments. The result is therefore the union of an inner join and an anti join.
    """
    matched = skew_join(comments, movies, "movie_id")
    unmatched = movies.join(
        comments.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    left, right = (comments, movies) if comments_first else (movies, comments)
    return union_all([matched, unmatched]).select(
        *dict.fromkeys(left.columns + right.columns)
    )


def first_by_title(movies: DataFrame, page_size: int) -> DataFrame:
    """Return the first page of the catalogue with a 1-based `title_rank`.

    Each task keeps only its top `page_size` rows, and the window runs over the final page only.
    """
    page = movies.orderBy(*title_order()).limit(page_size)
    rank = row_number().over(Window.orderBy(*title_order()))
    return page.select(rank.alias("title_rank"), *movies.columns)


def search_titles(movies: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per LIKE pattern and movie whose full title matches it, in a single scan.

    `%` matches any text and `_` matches one character. There is no escape character.
    """
    predicates = {
        pattern: col("title").like(pattern.replace("\\", "\\\\"))
        for pattern in patterns
    }
    matched_patterns = array(
        *(when(predicate, pattern) for pattern, predicate in predicates.items())
    )
    return (
        movies.where(reduce(or_, predicates.values()))
        .select(explode(matched_patterns).alias("title_pattern"), "movie_id", "title")
        .where("title_pattern IS NOT NULL")
    )
