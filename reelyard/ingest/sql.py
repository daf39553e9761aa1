"""DuckDB reference queries for the ingest jobs. Tests compare job output against them."""


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a 32-bit integer, or null if it is invalid."""
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), TRY_CAST(trim({expr}) AS INT), NULL)"


FEED_ROWS_CTE = """split_lines AS (
    SELECT line_id, feed, [nullif(x, '') FOR x IN string_split(raw_line, chr(9))] AS f
    FROM feed_lines WHERE NOT contains(raw_line, chr(10)) AND NOT contains(raw_line, chr(13))
), vote_rows AS (
    SELECT line_id, feed, f[1] AS tconst, f[3] AS num_votes
    FROM split_lines WHERE feed = 'title.ratings' AND len(f) = 3
), title_rows AS (
    SELECT line_id, feed, f[1] AS tconst, f[2] AS title_type, f[3] AS primary_title,
           f[4] AS start_year, f[6] AS runtime_minutes, f[7] AS genres
    FROM split_lines WHERE feed = 'title.basics' AND len(f) = 7
), credit_rows AS (
    SELECT line_id, feed, f[1] AS tconst, f[3] AS nconst, f[4] AS category
    FROM split_lines WHERE feed = 'title.principals' AND len(f) = 5
), name_rows AS (
    SELECT line_id, feed, f[1] AS nconst, f[2] AS primary_name, f[3] AS birth_year
    FROM split_lines WHERE feed = 'name.basics' AND len(f) = 4
)"""

_SELECTED_TITLES_CTE = f"""{FEED_ROWS_CTE}, popular AS (
    SELECT tconst, {number("num_votes")} AS votes FROM vote_rows WHERE votes >= 1000
    QUALIFY line_id = max(line_id) OVER (PARTITION BY tconst)
), typed_titles AS (
    SELECT *, {number("start_year")} AS release_year, {number("runtime_minutes")} AS runtime_min
    FROM title_rows
), eligible AS (
    FROM typed_titles WHERE title_type = 'movie' AND release_year > 1888 AND runtime_min > 0
    QUALIFY line_id = max(line_id) OVER (PARTITION BY tconst)
), kept AS (
    SELECT row_number() OVER (ORDER BY votes DESC, line_id) AS movie_id, *,
           left(primary_title, 300) AS title
    FROM eligible JOIN popular USING (tconst) QUALIFY movie_id <= 100000
)"""

_PEOPLE_CTE = f"""{_SELECTED_TITLES_CTE}, credits AS (
    SELECT credit_rows.line_id, movie_id, nconst,
           if(category IN ('actress', 'self'), 'actor', category) AS cast_role
    FROM credit_rows JOIN kept USING (tconst)
    WHERE category IN ('actor', 'actress', 'self', 'director', 'writer')
), credited AS (
    SELECT row_number() OVER (ORDER BY line_id) AS person_id, *, {number("birth_year")} AS born
    FROM (FROM name_rows SEMI JOIN credits USING (nconst)
          QUALIFY line_id = max(line_id) OVER (PARTITION BY nconst))
)"""

INGEST_MOVIES_SQL = f"""
WITH {_SELECTED_TITLES_CTE} SELECT movie_id, tconst AS imdb_id, title, release_year, runtime_min, votes FROM kept
"""

INGEST_MOVIE_GENRES_SQL = rf"""
WITH {_SELECTED_TITLES_CTE}, listed AS (
    SELECT DISTINCT movie_id, unnest(string_split(genres, ',')) AS genre_name
    FROM kept WHERE genres <> '\N')
SELECT movie_id, dense_rank() OVER (ORDER BY genre_name) AS genre_id, genre_name
FROM listed WHERE genre_name <> ''
"""

INGEST_PEOPLE_SQL = f"""
WITH {_PEOPLE_CTE}
SELECT person_id, nconst AS imdb_id, left(primary_name, 120) AS full_name,
       if(born BETWEEN 1850 AND 2027, born, NULL) AS birth_year
FROM credited
"""

INGEST_MOVIE_CAST_SQL = f"""
WITH {_PEOPLE_CTE}
SELECT DISTINCT movie_id, person_id, cast_role FROM credits JOIN credited USING (nconst)
"""

INGEST_DROP_REASONS_SQL = f"""
WITH {_SELECTED_TITLES_CTE}
SELECT line_id,
       CASE WHEN tconst IS NULL THEN 'malformed'
            WHEN title_type IS DISTINCT FROM 'movie' THEN 'not_movie'
            WHEN NOT EXISTS (FROM popular p WHERE p.tconst = t.tconst) THEN 'few_votes'
            WHEN coalesce(release_year, 0) <= 1888 THEN 'bad_year'
            WHEN coalesce(runtime_min, 0) <= 0 THEN 'bad_runtime'
            WHEN line_id NOT IN (SELECT line_id FROM eligible) THEN 'superseded'
            WHEN line_id NOT IN (SELECT line_id FROM kept) THEN 'over_limit'
            ELSE 'kept' END AS outcome
FROM feed_lines l LEFT JOIN typed_titles t USING (line_id) WHERE l.feed = 'title.basics'
"""

INGEST_CREDIT_DROP_REASONS_SQL = f"""
WITH {_PEOPLE_CTE}
SELECT line_id,
       CASE WHEN line_id NOT IN (SELECT line_id FROM credit_rows) THEN 'malformed'
            WHEN NOT EXISTS (FROM kept WHERE tconst = c.tconst) THEN 'title_not_kept'
            WHEN line_id NOT IN (SELECT line_id FROM credits) THEN 'other_category'
            WHEN NOT EXISTS (FROM credited WHERE nconst = c.nconst) THEN 'unknown_person'
            WHEN line_id IN (SELECT min(line_id) FROM credits GROUP BY movie_id, nconst, cast_role)
            THEN 'kept' ELSE 'repeated' END AS outcome
FROM feed_lines l LEFT JOIN credit_rows c USING (line_id) WHERE l.feed = 'title.principals'
"""

REFRESH_MOVIES_FROM_FEEDS_SQL = f"""
WITH {_SELECTED_TITLES_CTE}
SELECT m.movie_id, imdb_id, k.title, k.release_year, k.runtime_min, quality, status, added_at,
       if(m.title IS DISTINCT FROM k.title OR m.release_year IS DISTINCT FROM k.release_year
          OR m.runtime_min IS DISTINCT FROM k.runtime_min, 'updated', 'unchanged') AS outcome
FROM movies m JOIN kept k ON imdb_id = tconst
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN kept ON imdb_id = tconst
UNION ALL
SELECT (SELECT coalesce(max(movie_id), 0) FROM movies) + row_number() OVER (ORDER BY movie_id),
       tconst, title, release_year, runtime_min, 'HD', 'available', TIMESTAMP '2026-01-01',
       'inserted'
FROM kept ANTI JOIN movies ON imdb_id = tconst
"""


def _id_mapping_sql(table: str, id_column: str, key: str, feed_sql: str) -> str:
    """Return SQL that maps each `fed_id` to its existing or newly assigned `linked_id`."""
    return f"""
    SELECT fed_id, coalesce(known, (SELECT coalesce(max({id_column}), 0) FROM {table})
                   + row_number() OVER (PARTITION BY known IS NULL ORDER BY fed_id)) AS linked_id
    FROM (SELECT fed_id, (SELECT min({id_column}) FROM {table} WHERE {key} = fed_key) AS known
          FROM ({feed_sql}) fed(fed_id, fed_key))"""


_FEED_GENRES_SQL = (
    f"SELECT DISTINCT genre_id, genre_name FROM ({INGEST_MOVIE_GENRES_SQL})"
)
_FEED_PEOPLE_SQL = f"SELECT person_id, imdb_id FROM ({INGEST_PEOPLE_SQL})"

REFRESH_CATALOGUE_SQL = f"""
WITH genre_ids AS ({_id_mapping_sql("genres", "genre_id", "name", _FEED_GENRES_SQL)}),
person_ids AS ({_id_mapping_sql("people", "person_id", "imdb_id", _FEED_PEOPLE_SQL)}),
merged AS ({REFRESH_MOVIES_FROM_FEEDS_SQL}), refreshed AS (
    SELECT f.movie_id AS fed_movie, m.movie_id
    FROM ({INGEST_MOVIES_SQL}) f JOIN merged m USING (imdb_id)
), earlier(table_name, movie_id, linked_id, cast_role) AS (
    SELECT 'movie_genres', *, NULL FROM movie_genres UNION SELECT 'movie_cast', * FROM movie_cast
), later AS (
    FROM earlier ANTI JOIN refreshed USING (movie_id)
    UNION
    SELECT 'movie_genres', r.movie_id, linked_id, NULL
    FROM ({INGEST_MOVIE_GENRES_SQL}) l JOIN refreshed r ON l.movie_id = fed_movie
    JOIN genre_ids ON genre_id = fed_id
    UNION
    SELECT 'movie_cast', r.movie_id, linked_id, cast_role
    FROM ({INGEST_MOVIE_CAST_SQL}) l JOIN refreshed r ON l.movie_id = fed_movie
    JOIN person_ids ON person_id = fed_id)
SELECT *, 'kept' AS outcome FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT *, 'added' FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""
