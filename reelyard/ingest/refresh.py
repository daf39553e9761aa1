"""Refresh the five stored catalogue tables from newer feeds while preserving their ids."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reelyard.concurrency import run_concurrently
from reelyard.edits.counters import init_counters
from reelyard.ingest import credits, titles
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.numbering import number_rows
from reelyard.schema import GENRES, PEOPLE, Table
from reelyard.sources.feeds import Feeds
from reelyard.sources.store import Draft

# Maps each link table to its parent table and the natural key used to match feed rows to it.
_LINK_TABLE_PARENTS = {
    "movie_genres": (GENRES, "name"),
    "movie_cast": (PEOPLE, "imdb_id"),
}


def refresh_catalogue(
    draft: Draft, feeds: Feeds, top_titles: Saved, now: datetime
) -> DataFrame:
    """Write the merged tables and return each distinct link as `added`, `removed` or `kept`.

    Movies, people and genres are upserted and never deleted. Links of movies in `top_titles` are
    replaced with those from the feeds; links of all other movies are unchanged.
    """
    next_ids = init_counters(draft, ["movies", "people", "genres"])
    old_links = {name: draft[name] for name in _LINK_TABLE_PARENTS}

    def merge_movies() -> Saved:
        draft.replace(
            "movies",
            titles.merge_titles(draft["movies"], top_titles, next_ids["movies"], now),
        )
        feed_ids_df = top_titles.only("imdb_id", "movie_id").lookup.toDF(
            "imdb_id", "fed_movie"
        )
        return save(
            skew_join(draft["movies"], feed_ids_df, "imdb_id").select(
                "fed_movie", "movie_id"
            )
        )

    def merge_parent_table(
        name: str, feed_df: DataFrame, links_df: DataFrame
    ) -> DataFrame:
        table, key = _LINK_TABLE_PARENTS[name]
        merged_df = _upsert_rows(
            table, key, draft[table.name], feed_df, next_ids[table.name]
        )
        draft.replace(table.name, merged_df)
        return _remap_to_stored_ids(
            links_df, table.id_column, key, feed_df, draft[table.name]
        )

    movie_id_map, *feed_links = run_concurrently(
        draft.spark,
        merge_movies,
        lambda: merge_parent_table(
            "movie_genres", *titles.build_genre_tables(top_titles.rows)
        ),
        lambda: merge_parent_table(
            "movie_cast", *credits.build_people_tables(feeds, top_titles)
        ),
    )
    new_links = zip(_LINK_TABLE_PARENTS, feed_links, strict=True)
    draft.replace_all(
        {
            name: _replace_links(old_links[name], df, movie_id_map)
            for name, df in new_links
        }
    )
    return union_all(
        _diff_links(name, old_links[name], draft[name]) for name in _LINK_TABLE_PARENTS
    )


def _upsert_rows(
    table: Table, key: str, stored_df: DataFrame, feed_df: DataFrame, next_id: int
) -> DataFrame:
    """Update stored rows that match a feed row on `key`, and insert the rest of the feed with new ids."""
    value_columns = [
        column for column in table.columns if column not in (key, table.id_column)
    ]
    updates_df = feed_df.select(key, struct(key, *value_columns).alias("fed"))
    updated_df = skew_join(stored_df, updates_df, key, "left").withColumns(
        {
            column: expr(f"IF(fed IS NULL, {column}, fed.{column})")
            for column in value_columns
        }
    )
    unmatched_df = feed_df.join(stored_df.select(key).distinct(), key, "left_anti")
    inserted_df = number_rows(
        unmatched_df, [table.id_column], table.id_column, next_id
    ).rows
    return union_all([updated_df, inserted_df]).select(*table.columns)


def _remap_to_stored_ids(
    links_df: DataFrame,
    id_column: str,
    key: str,
    feed_df: DataFrame,
    stored_df: DataFrame,
) -> DataFrame:
    """Replace the feed id in each link with the lowest stored id that has the same natural key."""
    min_ids_df = stored_df.groupBy(key).agg(F.min(id_column).alias("stored_id"))
    id_map_df = feed_df.join(min_ids_df, key).select(id_column, "stored_id")
    return skew_join(links_df, id_map_df, id_column).withColumn(
        id_column, col("stored_id")
    )


def _replace_links(
    stored_df: DataFrame, feed_df: DataFrame, movie_id_map: Saved
) -> DataFrame:
    unchanged_df = skew_join(
        stored_df, movie_id_map.only("movie_id").lookup, "movie_id", "left_anti"
    )
    new_df = skew_join(
        feed_df.withColumnRenamed("movie_id", "fed_movie"),
        movie_id_map.lookup,
        "fed_movie",
    )
    return union_all([unchanged_df, new_df]).select(*stored_df.columns)


def _diff_links(name: str, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    role_expr = (
        "cast_role" if "cast_role" in old_df.columns else "string(NULL) AS cast_role"
    )
    link_exprs = [
        f"'{name}' AS table_name",
        "movie_id",
        f"{_LINK_TABLE_PARENTS[name][0].id_column} linked_id",
        role_expr,
    ]
    tagged_dfs = [
        old_df.selectExpr(*link_exprs, "false AS is_new"),
        new_df.selectExpr(*link_exprs, "true AS is_new"),
    ]
    outcome_expr = (
        "IF(bool_and(is_new), 'added', IF(bool_or(is_new), 'kept', 'removed'))"
    )
    grouped = union_all(tagged_dfs).groupBy(
        "table_name", "movie_id", "linked_id", "cast_role"
    )
    return grouped.agg(expr(outcome_expr).alias("outcome"))
