"""DuckDB reference queries that tests use to verify the output of the catalogue jobs."""

from reelyard.audience.sql import CURRENT_SCORES_CTE

MOVIE_OVERVIEW_SQL = """
SELECT movie_id, title, release_year,
       (SELECT string_agg(name, ', ' ORDER BY name) FROM movie_genres JOIN genres USING (genre_id)
        WHERE movie_id = movies.movie_id) AS genres,
       (SELECT sign(sum(score)) * ((200 * abs(sum(score)) + count(*)) // (2 * count(*))) / 100
        FROM ratings WHERE movie_id = movies.movie_id AND score IS NOT NULL) AS avg_score,
       (SELECT count(*) FROM movie_comments WHERE movie_id = movies.movie_id) AS comment_count
FROM movies
"""

PUBLIC_USERS_SQL = """
SELECT user_id, username, display_name, created_at FROM users WHERE is_active IN ('Y', 'y')
"""

AVAILABLE_MOVIES_SQL = "SELECT * FROM movies WHERE upper(status) = 'AVAILABLE'"

PUBLISH_VIEWS_SQL = f"""
SELECT 'v_movie_overview' AS view_name,
       'movie_id,title,release_year,genres,avg_score,comment_count' AS column_names,
       count(*) AS row_count
FROM movies
UNION ALL
SELECT 'v_public_users', 'user_id,username,display_name,created_at', count(*)
FROM ({PUBLIC_USERS_SQL})
UNION ALL
SELECT 'v_available_movies',
       'movie_id,imdb_id,title,release_year,runtime_min,quality,status,added_at', count(*)
FROM ({AVAILABLE_MOVIES_SQL})
"""

MOVIES_BY_STATUS_SQL = "SELECT * FROM movies WHERE status = 'archived'"

MOVIES_BY_QUALITY_SQL = "SELECT * FROM movies WHERE quality = '4K'"

STATUS_COUNTS_SQL = "SELECT status, count(*) AS movie_count FROM movies GROUP BY status"

FIRST_BY_TITLE_SQL = """
SELECT row_number() OVER (ORDER BY title NULLS LAST, movie_id)::INT AS title_rank, *
FROM movies QUALIFY title_rank <= 20
"""

SEARCH_TITLES_SQL = """
SELECT title_pattern, movie_id, title
FROM unnest(['%Incep%', 'The %', '_clo %', '%''s %']) patterns(title_pattern)
JOIN movies ON title LIKE title_pattern
"""

MOVIE_DETAIL_SQL = """
SELECT m.*, genre_id, person_id, cast_role, p.imdb_id AS person_imdb_id, full_name, birth_year
FROM movies m JOIN movie_genres USING (movie_id) JOIN movie_cast USING (movie_id)
JOIN people p USING (person_id)
WHERE m.imdb_id IN (SELECT imdb_id FROM change_log)
"""

MOVIE_GENRE_LINKS_SQL = """
SELECT * FROM movies JOIN movie_genres USING (movie_id)
WHERE title IN (SELECT title FROM change_log)
"""

MOVIE_CREDITS_SQL = """
SELECT title, quality, name AS genre_name, cast_role, full_name
FROM movies JOIN movie_genres USING (movie_id) JOIN genres USING (genre_id)
JOIN movie_cast USING (movie_id) JOIN people USING (person_id)
"""

MOVIES_WITH_COMMENTS_SQL = (
    "SELECT * FROM movies LEFT JOIN movie_comments USING (movie_id)"
)

COMMENTS_WITH_MOVIES_SQL = (
    "SELECT * FROM movie_comments RIGHT JOIN movies USING (movie_id)"
)

GENRE_DECADE_REPORT_SQL = f"""
WITH {CURRENT_SCORES_CTE}, linked AS (
    SELECT DISTINCT genre_id, name, movie_id,
           coalesce((floor(release_year / 10) * 10)::BIGINT::TEXT, 'unknown') AS decade
    FROM movie_genres JOIN genres USING (genre_id) JOIN movies USING (movie_id))
SELECT genre_id, name AS genre_name, coalesce(decade, 'all') AS decade_label,
       count(DISTINCT movie_id) AS movie_count, count(score) AS score_count, avg(score) AS avg_score
FROM linked LEFT JOIN current_scores USING (movie_id) GROUP BY genre_id, name, ROLLUP (decade)
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {CURRENT_SCORES_CTE}, competing AS (
    SELECT movie_id, title, count(*) AS score_count, sum(score) / count(*) AS avg_score
    FROM movies JOIN current_scores USING (movie_id) WHERE upper(status) = 'AVAILABLE'
    GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT genre_id,
       row_number() OVER (PARTITION BY genre_id
                          ORDER BY avg_score DESC, score_count DESC, movie_id)::INT AS rank_no,
       competing.*
FROM competing JOIN (SELECT DISTINCT * FROM movie_genres) USING (movie_id)
JOIN genres USING (genre_id) QUALIFY rank_no <= 10
"""

PERSON_FILMOGRAPHY_SQL = """
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY person_id, movie_id) AS roles
    FROM (SELECT DISTINCT * FROM movie_cast) JOIN movies USING (movie_id)
    WHERE cast_role IN ('actor', 'director', 'writer'))
SELECT person_id, full_name, count(DISTINCT movie_id) AS movie_count,
       count(*) FILTER (cast_role = 'actor') AS acted,
       count(*) FILTER (cast_role = 'director') AS directed,
       count(*) FILTER (cast_role = 'writer') AS written,
       count(DISTINCT movie_id) FILTER (roles > 1) AS multi_role_movies,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM people LEFT JOIN credits USING (person_id) GROUP BY 1, 2
"""

DIRECTOR_ACTOR_PAIRS_SQL = """
WITH credits AS (FROM movie_cast JOIN people USING (person_id) SEMI JOIN movies USING (movie_id))
SELECT d.person_id AS director_id, a.person_id AS actor_id, d.full_name AS director_name,
       a.full_name AS actor_name, count(DISTINCT movie_id) AS movie_count
FROM credits d JOIN credits a USING (movie_id)
WHERE d.cast_role = 'director' AND a.cast_role = 'actor' AND d.person_id <> a.person_id
GROUP BY ALL HAVING movie_count >= 2
"""

_CREDIT_COLUMNS_SQL = ", ".join(
    f"""(SELECT string_agg(full_name, ', ' ORDER BY full_name)
         FROM (SELECT DISTINCT * FROM movie_cast) c JOIN people USING (person_id)
         WHERE c.movie_id = m.movie_id AND cast_role = '{role}') AS {role}s"""
    for role in ("director", "writer", "actor")
)

PUBLISH_MOVIE_PAGES_SQL = f"""
SELECT *, (SELECT string_agg(name, ', ' ORDER BY name)
           FROM (SELECT DISTINCT * FROM movie_genres) l JOIN genres USING (genre_id)
           WHERE l.movie_id = m.movie_id) AS genres, {_CREDIT_COLUMNS_SQL}
FROM movies m
"""
