"""DuckDB reference queries for the layout jobs. Tests compare job output against their results."""

from reelyard.quality.sql import FOREIGN_KEYS

STORE_SORTED_BY_TITLE_SQL = """
SELECT *, row_number() OVER (ORDER BY title NULLS LAST, movie_id) AS title_rank FROM movies
"""

STORE_PARTITIONED_MOVIES_SQL = "SELECT * FROM movies WHERE status = 'archived'"

# DuckDB's case mapping is one-to-one per character, so expand the sharp s to "ss" explicitly.
FIND_TITLES_ANY_CASE_SQL = """
SELECT DISTINCT c.title AS search_term, movie_id, m.title
FROM change_log c JOIN movies m
  ON upper(replace(c.title, 'ß', 'ss')) = upper(replace(m.title, 'ß', 'ss'))
"""

RESOLVE_EXTERNAL_IDS_SQL = """
FROM (SELECT DISTINCT imdb_id FROM change_log WHERE imdb_id IS NOT NULL)
LEFT JOIN (SELECT imdb_id, 'movies' AS table_name, movie_id AS row_id, title AS row_name FROM movies
           UNION ALL SELECT imdb_id, 'people', person_id, full_name FROM people) USING (imdb_id)
"""

MATCH_TITLE_FRAGMENTS_SQL = """
SELECT search_term, movie_id, title
FROM (SELECT DISTINCT title AS search_term FROM change_log)
JOIN movies ON title LIKE '%' || search_term || '%'
"""

STORE_GROUPED_ACTIVITY_SQL = """
SELECT user_id, movie_id, count(*) AS watch_count, sum(seconds_watched)::BIGINT AS total_seconds,
       max(watched_at) AS last_watched_at
FROM watch_history GROUP BY 1, 2
"""

PROFILE_VALUE_SCATTER_SQL = """
WITH blocks AS (SELECT *, (row_number() OVER (ORDER BY movie_id) - 1) // 50 AS block FROM movies)
SELECT column_name, column_value, count(*) AS row_count,
       row_count / (SELECT count(*) FROM movies) AS row_share,
       count(DISTINCT block) AS blocks_touched,
       blocks_touched / (SELECT count(DISTINCT block) FROM blocks) AS block_share
FROM (SELECT 'status' AS column_name, status AS column_value, block FROM blocks
      UNION ALL SELECT 'quality', quality, block FROM blocks)
GROUP BY 1, 2
"""

PROFILE_HOT_KEYS_SQL = "UNION ALL".join(f"""
SELECT '{rule}' AS rule_name, sum(n)::BIGINT AS row_count, count(*) AS distinct_ids,
       first(id ORDER BY n DESC, id) AS hottest_id, max(n) AS hottest_rows,
       max(n) / sum(n) AS hottest_share
FROM (SELECT {column} AS id, count(*) AS n FROM {table} WHERE id IS NOT NULL GROUP BY id)
HAVING count(*) > 0
""" for table, rule, column, _ in FOREIGN_KEYS)
