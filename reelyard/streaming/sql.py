"""DuckDB reference queries over the full input. Tests compare the streaming results against them."""

from reelyard.audience.sql import CURRENT_SCORES_CTE, VIEWINGS_CTE
from reelyard.edits.sql import build_replay_movies_sql

_TOTALS = """count(*) AS viewing_count,
    coalesce(sum(seconds_watched) FILTER (seconds_watched > 0), 0)::BIGINT AS total_seconds"""

STREAM_LOAD_VIEWINGS_SQL = f"""
WITH {VIEWINGS_CTE}
SELECT *, CASE WHEN seconds_watched < 0 THEN 'negative_seconds'
               WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
               WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
               ELSE 'loaded' END AS outcome
FROM viewings
"""

STREAM_DAILY_VIEWING_SQL = f"""
WITH {VIEWINGS_CTE}
SELECT watched_at::DATE AS watch_day, movie_id, {_TOTALS} FROM viewings GROUP BY 1, 2
"""

STREAM_VIEWING_SESSIONS_SQL = f"""
WITH {VIEWINGS_CTE}, marked AS (
    SELECT *, watched_at - INTERVAL 4 HOUR
              > lag(watched_at) OVER (PARTITION BY user_id ORDER BY watched_at) AS opens
    FROM viewings
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY watched_at) AS sitting
    FROM marked)
SELECT user_id, min(watched_at) AS first_start, max(watched_at) AS last_start, {_TOTALS}
FROM numbered GROUP BY user_id, sitting
"""

STREAM_MOVIE_SCORES_SQL = f"""
WITH {CURRENT_SCORES_CTE}
SELECT movie_id, count(*) AS score_count,
       ((200 * sum(score) + count(*)) // (2 * count(*))) / 100 AS avg_score,
       max(rated_at) AS last_rated_at
FROM current_scores GROUP BY movie_id
"""

STREAM_RATINGS_AFTER_VIEWING_SQL = """
SELECT DISTINCT watch_id, user_id, movie_id, watched_at, rated_at, score
FROM watch_history JOIN ratings USING (user_id, movie_id)
WHERE score BETWEEN 1 AND 10 AND rated_at BETWEEN watched_at AND watched_at + INTERVAL 24 HOUR
"""

STREAM_MOVIE_CHANGES_SQL = build_replay_movies_sql("commit_id, change_id")
