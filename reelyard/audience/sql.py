"""DuckDB reference queries for the audience jobs. Tests compare job output against them."""

CURRENT_SCORES_CTE = """current_scores AS (
    SELECT * FROM ratings WHERE score BETWEEN 1 AND 10
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, score DESC) = 1
)"""

VIEWINGS_CTE = "viewings AS (SELECT DISTINCT * FROM watch_history)"

FRIENDS_CTE = """accepted AS (
    SELECT user_id, friend_id FROM friendships
    WHERE status = 'accepted' AND user_id <> friend_id
      AND user_id IN (SELECT user_id FROM users) AND friend_id IN (SELECT user_id FROM users)
), friends AS (
    SELECT user_id, friend_id FROM accepted UNION SELECT friend_id, user_id FROM accepted
)"""

WATCH_COUNTS_SQL = """
SELECT user_id, (SELECT count(*) FROM watch_history w WHERE w.user_id = u.user_id) AS watch_count
FROM users u
"""

USER_ACTIVITY_SQL = f"""
WITH {VIEWINGS_CTE}, {FRIENDS_CTE}
SELECT user_id,
       (SELECT count(*) FROM viewings WHERE user_id = u.user_id) AS viewing_count,
       (SELECT coalesce(sum(seconds_watched), 0)::BIGINT FROM viewings
        WHERE user_id = u.user_id AND seconds_watched > 0) AS total_seconds,
       (SELECT max(watched_at) FROM viewings WHERE user_id = u.user_id) AS last_watched_at,
       (SELECT count(DISTINCT movie_id) FROM ratings
        WHERE user_id = u.user_id AND score BETWEEN 1 AND 10) AS movies_rated,
       (SELECT count(*) FROM movie_comments WHERE user_id = u.user_id) AS comment_count,
       (SELECT count(*) FROM friends WHERE user_id = u.user_id) AS friend_count
FROM users u
"""

MOVIE_COMPLETION_SQL = f"""
WITH {VIEWINGS_CTE}, usable AS (
    SELECT movie_id, seconds_watched, runtime_min::BIGINT AS minutes,
           least(seconds_watched / (minutes * 60), 1) AS share
    FROM viewings JOIN movies USING (movie_id) WHERE seconds_watched >= 0 AND runtime_min > 0)
SELECT movie_id, count(*) AS viewing_count,
       count(*) FILTER (seconds_watched >= 54 * minutes) AS finished_count,
       count(*) FILTER (seconds_watched > 60 * minutes) AS overrun_count,
       avg(share) AS mean_share, median(share) AS median_share
FROM usable GROUP BY movie_id
"""

SIGNUP_COHORTS_SQL = """
WITH cohorts AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM users)
SELECT cohort_month, date_diff('month', cohort_month, watched_at::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS active_share
FROM cohorts JOIN watch_history USING (user_id) WHERE watched_at >= cohort_month GROUP BY 1, 2, 3
"""

COMMENT_THREADS_SQL = """
WITH RECURSIVE below AS (
    SELECT comment_id, if(parent_comment_id IS NULL, comment_id, NULL) AS root_id, 0 AS depth
    FROM movie_comments
    WHERE parent_comment_id IS NULL
       OR parent_comment_id NOT IN (SELECT comment_id FROM movie_comments)
    UNION ALL
    SELECT c.comment_id, root_id, depth + 1
    FROM below b JOIN movie_comments c ON c.parent_comment_id = b.comment_id)
SELECT comment_id,
       CASE WHEN root_id IS NOT NULL THEN 'rooted' WHEN depth IS NOT NULL THEN 'orphaned'
            ELSE 'cyclic' END AS thread_state,
       root_id, if(root_id IS NULL, NULL, depth) AS reply_depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size
FROM movie_comments LEFT JOIN below USING (comment_id)
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {FRIENDS_CTE}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_friends
FROM friends a JOIN friends b ON a.friend_id = b.friend_id AND a.user_id < b.user_id
WHERE NOT EXISTS (FROM friendships f WHERE least(f.user_id, f.friend_id) = a.user_id
                                       AND greatest(f.user_id, f.friend_id) = b.user_id)
GROUP BY 1, 2 HAVING count(*) >= 2
"""

FRIEND_CIRCLES_SQL = f"""
WITH RECURSIVE {FRIENDS_CTE}, reach AS (
    SELECT user_id AS start, user_id FROM users u
    WHERE NOT EXISTS (FROM friends f WHERE f.user_id = u.user_id AND f.friend_id < u.user_id)
    UNION
    SELECT start, friend_id FROM reach JOIN friends USING (user_id) WHERE friend_id > start)
SELECT user_id, min(start) AS circle_id, count(*) OVER (PARTITION BY min(start)) AS circle_size
FROM reach GROUP BY user_id
"""

FRIEND_DISTANCES_SQL = f"""
WITH RECURSIVE {FRIENDS_CTE}, centre AS (
    SELECT user_id FROM users LEFT JOIN friends USING (user_id)
    GROUP BY user_id ORDER BY count(friend_id) DESC, user_id LIMIT 1
), reached(user_id, hops) USING KEY (user_id) AS (
    SELECT user_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT friend_id, hops + 1 FROM reached JOIN friends USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached))
SELECT user_id, (FROM centre) AS centre_id, hops FROM users LEFT JOIN reached USING (user_id)
"""

FRIENDS_MOVIE_PICKS_SQL = f"""
WITH {FRIENDS_CTE}, {CURRENT_SCORES_CTE}
SELECT f.user_id,
       row_number() OVER (PARTITION BY f.user_id
                          ORDER BY count(*) DESC, sum(score) DESC, s.movie_id)::INT AS rank_no,
       s.movie_id, count(*) AS friend_count, sum(score)::BIGINT AS score_sum
FROM friends f JOIN current_scores s ON s.user_id = f.friend_id JOIN movies m USING (movie_id)
WHERE score >= 8 AND upper(status) = 'AVAILABLE'
  AND NOT EXISTS (FROM watch_history w WHERE w.user_id = f.user_id AND w.movie_id = s.movie_id)
GROUP BY f.user_id, s.movie_id QUALIFY rank_no <= 5
"""

SIMILAR_MOVIES_SQL = """
WITH fans AS (
    SELECT movie_id, user_id, count(*) OVER (PARTITION BY movie_id) AS fans
    FROM ratings SEMI JOIN movies USING (movie_id) WHERE score IN (8, 9, 10) GROUP BY 1, 2
), neighbours AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS shared_fans,
           count(*) / (a.fans + b.fans - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, a.fans, b.fans HAVING count(*) >= 3)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id
                          ORDER BY similarity DESC, similar_movie_id)::INT AS rank_no,
       similar_movie_id, shared_fans, similarity
FROM neighbours QUALIFY rank_no <= 10
"""

# Exact baselines used to check the accuracy of the three approximate jobs.
EXACT_SIMILAR_VIEWERS_SQL = """
WITH histories AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM watch_history GROUP BY 1, 2 QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_movies,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM histories a JOIN histories b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
"""

EXACT_GENRE_VIEWERS_SQL = """
SELECT genre_id, coalesce(month, 'all') AS month_label, count(DISTINCT watch_id) AS viewing_count,
       count(DISTINCT user_id) AS viewers
FROM (SELECT *, strftime(watched_at, '%Y-%m') AS month FROM watch_history)
JOIN movie_genres USING (movie_id) JOIN genres USING (genre_id)
GROUP BY genre_id, ROLLUP (month)
"""

EXACT_WATCH_TIMES_SQL = f"""
WITH {VIEWINGS_CTE}
SELECT movie_id, list(seconds_watched ORDER BY seconds_watched) AS seconds
FROM viewings WHERE seconds_watched >= 0 GROUP BY movie_id
"""

PEAK_CONCURRENT_VIEWINGS_SQL = """
WITH spans AS (
    SELECT DISTINCT watch_id, watched_at,
           watched_at + to_seconds(least(seconds_watched, 60 * runtime_min::BIGINT)) AS ended_at
    FROM watch_history JOIN movies USING (movie_id) WHERE seconds_watched > 0 AND runtime_min > 0
), loads AS (
    SELECT instant, count(watch_id) AS running
    FROM (SELECT watched_at AS instant FROM spans UNION SELECT watched_at::DATE FROM spans)
    LEFT JOIN spans ON watched_at <= instant AND instant < ended_at GROUP BY instant)
SELECT watch_day, viewings_started, max(running) AS peak_viewings,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM (SELECT watched_at::DATE AS watch_day, count(*) AS viewings_started FROM spans GROUP BY 1)
JOIN loads ON instant::DATE = watch_day GROUP BY ALL
"""
