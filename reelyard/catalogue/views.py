"""The three views that applications query instead of the base tables.

They are defined in SQL so that a single definition can back a DataFrame, a temporary view and a
permanent metastore view.
"""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import DataFrame

from reelyard.facts import AVAILABLE
from reelyard.functions.numbers import two_decimal_mean
from reelyard.layout.grouped import summarise

# Activity summaries used by the views, as name -> (source table, query template over `rows`).
_SUMMARY_QUERIES = {
    "average_scores": (
        "ratings",
        f"""SELECT movie_id, {two_decimal_mean("sum(score)", "count(score)")} AS avg_score
            FROM {{rows}} GROUP BY movie_id""",
    ),
    "comment_counts": (
        "movie_comments",
        "SELECT movie_id, count(*) AS comments FROM {rows} GROUP BY movie_id",
    ),
}

# Aggregate each summary before joining to avoid fan-out. Genre links are counted first, so
# `collect_list` holds at most one entry per movie and genre even when links are duplicated.
_MOVIE_OVERVIEW_SQL = """
WITH genre_lists AS (
    SELECT movie_id, sort_array(collect_list(struct(name, links))) AS entries
    FROM (SELECT movie_id, genre_id, int(count(*)) AS links FROM {movie_genres} GROUP BY ALL)
    JOIN {genres} USING (genre_id)
    GROUP BY movie_id
)
SELECT movie_id, title, release_year,
       array_join(flatten(transform(entries, e -> array_repeat(e.name, e.links))), ', ') AS genres,
       avg_score, coalesce(comments, 0) AS comment_count
FROM {movies}
LEFT JOIN genre_lists USING (movie_id)
LEFT JOIN {average_scores} USING (movie_id)
LEFT JOIN {comment_counts} USING (movie_id)
"""

# Query template for each view. Placeholders name the tables and summaries it depends on.
VIEWS = {
    "v_movie_overview": _MOVIE_OVERVIEW_SQL,
    "v_public_users": """SELECT user_id, username, display_name, created_at
                         FROM {users} WHERE upper(is_active) = 'Y'""",
    "v_available_movies": f"SELECT * FROM {{movies}} WHERE {AVAILABLE}",
}

# Comments for the computed columns. Other columns inherit theirs from the base tables.
_COMPUTED_COLUMN_COMMENTS = {
    "genres": "Names of the movie's genres in order, null if it has none",
    "avg_score": "Mean of all stored scores to two decimals, null if there is none",
    "comment_count": "Number of comments, replies included",
}


def view(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the named view over `tables` as a DataFrame, with a comment on every column."""
    inputs = {
        dep: get_table_or_summary(dep, tables) for dep in _get_view_dependencies(name)
    }
    df = next(iter(inputs.values())).sparkSession.sql(VIEWS[name], **inputs)
    for column in _COMPUTED_COLUMN_COMMENTS.keys() & set(df.columns):
        df = df.withMetadata(column, {"comment": _COMPUTED_COLUMN_COMMENTS[column]})
    return df


def build_view_query(name: str, database: str) -> str:
    """Build the SQL for the named view over the tables in `database`."""

    def resolve_relation(dep: str) -> str:
        if dep not in _SUMMARY_QUERIES:
            return f"{database}.{dep}"
        table, query = _SUMMARY_QUERIES[dep]
        return f"({query.format(rows=resolve_relation(table))})"

    return VIEWS[name].format(
        **{dep: resolve_relation(dep) for dep in _get_view_dependencies(name)}
    )


def _get_view_dependencies(name: str) -> list[str]:
    return [
        placeholder
        for _, placeholder, _, _ in Formatter().parse(VIEWS[name])
        if placeholder
    ]


def get_table_or_summary(name: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the named table, or the `average_scores` or `comment_counts` summary."""
    if name not in _SUMMARY_QUERIES:
        return tables[name]
    table, query = _SUMMARY_QUERIES[name]
    return summarise(tables, table, lambda df: df.sparkSession.sql(query, rows=df))


def get_movie_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every movie, regardless of status, with its genres, mean score and comment count."""
    return view("v_movie_overview", tables)


def get_public_users(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the active accounts without their email and password hash."""
    return view("v_public_users", tables)


def get_available_movies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the movies that are currently available to watch."""
    return view("v_available_movies", tables)
