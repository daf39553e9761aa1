"""DuckDB reference queries for the edit jobs. Tests compare job output against them."""

from reelyard.ingest.sql import number

_IS_EDIT = (
    "kind IN ('add_movie', 'add_genre', 'set_status', 'delete_comment', 'purge_title')"
)

COMMITTED_EDITS_CTE = f"""counting AS (
    SELECT *, min(change_id) FILTER (kind = 'commit') OVER (PARTITION BY txn_id) AS commit_id
    FROM change_log WHERE txn_id IS NOT NULL QUALIFY change_id < commit_id
), undone AS (
    SELECT txn_id, max(s.change_id) AS since, r.change_id AS until
    FROM counting r JOIN counting s USING (txn_id, tag)
    WHERE r.kind = 'rollback_to' AND s.kind = 'savepoint' AND s.change_id < r.change_id
    GROUP BY txn_id, r.change_id
), edits AS (
    FROM counting c
    WHERE {_IS_EDIT}
      AND NOT EXISTS (FROM undone u WHERE u.txn_id = c.txn_id AND change_id BETWEEN since AND until)
)"""

_IS_VALID_STATUS = "coalesce(status, 'available') IN ('available', 'archived')"

NEXT_IDS_SQL = " UNION ALL ".join(
    f"""SELECT 'seq_{column}' AS sequence_name, '{table}' AS table_name,
               coalesce(max({column}), 0) + 1 AS next_id FROM {table}"""
    for table, column in {
        "genres": "genre_id",
        "people": "person_id",
        "movies": "movie_id",
        "users": "user_id",
        "movie_comments": "comment_id",
        "watch_history": "watch_id",
    }.items()
)

COMMITTED_CHANGES_SQL = (
    f"WITH {COMMITTED_EDITS_CTE} SELECT change_id, txn_id, kind, commit_id FROM edits"
)

TRANSACTION_REPORT_SQL = f"""
WITH {COMMITTED_EDITS_CTE}
SELECT txn_id, min(change_id) AS first_change_id,
       min(change_id) FILTER (kind = 'commit') AS commit_id,
       count(*) FILTER (kind = 'rollback_to') AS rollbacks,
       count(*) FILTER ({_IS_EDIT}) AS edits_sent,
       count(*) FILTER (change_id IN (SELECT change_id FROM edits)) AS edits_lasting
FROM change_log WHERE txn_id IS NOT NULL GROUP BY txn_id
"""

CHECK_VIEW_WRITES_SQL = """
SELECT change_id, kind, rows_touched,
       CASE WHEN rows_touched = 0 THEN 'no_match'
            WHEN upper(status) = 'AVAILABLE' OR (kind = 'add_movie' AND status IS NULL)
            THEN 'accepted' ELSE 'rejected' END AS outcome
FROM (SELECT *, if(kind = 'add_movie', 1, (
          SELECT count(*) FROM movies m WHERE m.title = c.title AND upper(m.status) = 'AVAILABLE'
      )) AS rows_touched FROM change_log c WHERE kind IN ('add_movie', 'set_status'))
"""

INSERT_LINKED_MOVIES_SQL = f"""
WITH {COMMITTED_EDITS_CTE}, requests AS (
    SELECT *, {number("genre_ref")}::BIGINT AS genre,
           CASE WHEN imdb_id IS NULL OR title IS NULL OR length(imdb_id) > 12 OR length(title) > 300
                  OR length(person_name) > 120 OR NOT {_IS_VALID_STATUS} THEN 'invalid'
                WHEN genre IS NULL THEN 'bad_number'
                WHEN genre NOT IN (SELECT genre_id FROM genres) THEN 'missing_genre' END AS fault
    FROM edits WHERE kind = 'add_movie'
), decided AS (
    SELECT *, fault IS NULL AND change_id = min(change_id) OVER (PARTITION BY fault, imdb_id)
              AND NOT EXISTS (FROM movies WHERE imdb_id = r.imdb_id)
              AND NOT EXISTS (FROM people WHERE imdb_id = r.imdb_id) AS ok
    FROM requests r)
SELECT change_id, coalesce(fault, if(ok, 'inserted', 'duplicate')) AS outcome,
       if(ok, (SELECT coalesce(max(movie_id), 0) FROM movies)
              + count(*) FILTER (ok) OVER so_far, NULL) AS movie_id,
       if(ok, genre, NULL) AS genre_id,
       if(ok AND person_name IS NOT NULL, (SELECT coalesce(max(person_id), 0) FROM people)
              + count(person_name) FILTER (ok) OVER so_far, NULL) AS person_id,
       if(ok, coalesce(status, 'available'), NULL) AS status
FROM decided WINDOW so_far AS (ORDER BY change_id)
"""

INSERT_GENRES_SQL = f"""
WITH {COMMITTED_EDITS_CTE}
SELECT genre_id, name, NULL::BIGINT AS change_id FROM genres
UNION ALL
SELECT (SELECT coalesce(max(genre_id), 0) FROM genres)
       + row_number() OVER (ORDER BY min(change_id)), tag, min(change_id)
FROM edits WHERE kind = 'add_genre' AND length(tag) <= 40 AND tag NOT IN (SELECT name FROM genres)
GROUP BY tag
"""

UPDATE_STATUS_BY_TITLE_SQL = f"""
WITH {COMMITTED_EDITS_CTE}, winners AS (
    FROM edits WHERE kind = 'set_status' AND {_IS_VALID_STATUS}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY title))
SELECT movie_id, title, m.status AS old_status,
       if(change_id IS NULL, m.status, w.status) AS status, change_id
FROM movies m LEFT JOIN winners w USING (title)
"""

DELETE_COMMENTS_SQL = f"""
WITH RECURSIVE {COMMITTED_EDITS_CTE}, batch AS (
    SELECT DISTINCT comment_id FROM edits WHERE kind = 'delete_comment' AND comment_id IS NOT NULL
), needed AS (
    SELECT comment_id FROM movie_comments ANTI JOIN batch USING (comment_id)
    UNION
    SELECT parent_comment_id FROM needed JOIN movie_comments USING (comment_id))
SELECT comment_id,
       CASE WHEN comment_id NOT IN (SELECT comment_id FROM movie_comments) THEN 'not_found'
            WHEN comment_id IN (FROM needed) THEN 'blocked' ELSE 'deleted' END AS outcome
FROM batch
"""

PURGE_TITLES_SQL = f"""
WITH {COMMITTED_EDITS_CTE}, decided AS (
    SELECT imdb_id,
           (SELECT count(*) FROM movies WHERE imdb_id = e.imdb_id) AS n_movies,
           (SELECT count(*) FROM people WHERE imdb_id = e.imdb_id) AS n_people,
           (SELECT count(*) FROM movies JOIN movie_genres USING (movie_id)
            WHERE imdb_id = e.imdb_id) AS n_links,
           (SELECT count(*) FROM movies JOIN movie_cast USING (movie_id)
            WHERE imdb_id = e.imdb_id) AS n_credits,
           EXISTS (FROM movies WHERE imdb_id = e.imdb_id AND movie_id IN (
                   SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_comments
                   UNION SELECT movie_id FROM watch_history))
           OR EXISTS (FROM people p JOIN movie_cast USING (person_id)
                      LEFT JOIN movies m USING (movie_id)
                      WHERE p.imdb_id = e.imdb_id AND m.imdb_id IS DISTINCT FROM p.imdb_id) AS used
    FROM (SELECT DISTINCT imdb_id FROM edits WHERE kind = 'purge_title' AND imdb_id IS NOT NULL) e)
SELECT imdb_id,
       CASE WHEN n_movies + n_people = 0 THEN 'not_found' WHEN used THEN 'blocked'
            ELSE 'purged' END AS outcome,
       if(used, 0, n_movies) AS movies_deleted, if(used, 0, n_links) AS genre_links_deleted,
       if(used, 0, n_credits) AS cast_links_deleted, if(used, 0, n_people) AS people_deleted
FROM decided
"""


def build_replay_movies_sql(order_by: str) -> str:
    """Build a query that replays committed movie inserts, updates and purges in the given order."""
    return f"""
WITH {COMMITTED_EDITS_CTE}, steps AS (
    SELECT *, row_number() OVER so_far AS step,
           (SELECT coalesce(max(movie_id), 0) FROM movies)
           + count(*) FILTER (kind = 'add_movie') OVER so_far AS movie_id
    FROM edits WINDOW so_far AS (ORDER BY {order_by})
), arrivals AS (
    SELECT movie_id, imdb_id, title, status, 0 AS step FROM movies
    UNION ALL
    SELECT movie_id, imdb_id, title, coalesce(status, 'available'), step FROM steps
    WHERE kind = 'add_movie' AND imdb_id IS NOT NULL AND title IS NOT NULL AND {_IS_VALID_STATUS}
), survivors AS (
    FROM arrivals a
    WHERE NOT EXISTS (FROM steps p
                      WHERE kind = 'purge_title' AND p.imdb_id = a.imdb_id AND p.step > a.step)
    QUALIFY step = min(step) OVER (PARTITION BY imdb_id))
SELECT s.movie_id, s.imdb_id, s.title, if(u.step IS NULL, s.status, u.status) AS status
FROM survivors s LEFT JOIN (FROM steps WHERE kind = 'set_status' AND {_IS_VALID_STATUS}) u
  ON u.title = s.title AND u.step > s.step
QUALIFY row_number() OVER (PARTITION BY s.movie_id ORDER BY u.step DESC) = 1
"""


REPLAY_MOVIE_CHANGES_SQL = build_replay_movies_sql("change_id")

APPLY_VIEW_WRITES_SQL = f"""
WITH {COMMITTED_EDITS_CTE}, requests AS (
    SELECT *, (SELECT coalesce(max(movie_id), 0) FROM movies)
              + row_number() OVER (ORDER BY change_id) AS movie_id
    FROM edits WHERE kind = 'add_movie'
), inserted AS (
    SELECT movie_id, imdb_id, title, quality, status, NULL AS change_id FROM movies
    UNION ALL
    SELECT movie_id, imdb_id, title, 'HD', 'available', change_id
    FROM requests ANTI JOIN movies USING (imdb_id)
    WHERE coalesce(status, 'available') = 'available' AND len(imdb_id) <= 12 AND len(title) <= 300
    QUALIFY change_id = min(change_id) OVER (PARTITION BY imdb_id)
), updated AS (
    SELECT *, (SELECT max(change_id) FROM edits e
               WHERE kind = 'set_status' AND e.status = 'available' AND e.title = m.title
                 AND upper(m.status) = 'AVAILABLE'
                 AND (e.change_id < m.change_id) IS NOT TRUE) AS last
    FROM inserted m)
SELECT movie_id, imdb_id, title, quality, if(last IS NULL, status, 'available') AS status,
       coalesce(last, change_id) AS change_id
FROM updated
"""

_IS_ERASED_USER = "user_id IN (FROM erased)"
_IS_ORPHANED_REPLY = f"""({_IS_ERASED_USER}) IS NOT TRUE
    AND parent_comment_id IN (SELECT comment_id FROM movie_comments WHERE {_IS_ERASED_USER})"""

ERASE_INACTIVE_USERS_SQL = (
    "WITH erased AS (SELECT user_id FROM users WHERE is_active IN ('N', 'n')) "
) + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_before,
               count(*) FILTER ({is_deleted}) AS rows_deleted,
               count(*) FILTER ({is_updated}) AS rows_updated,
               count(*) FILTER (({is_deleted}) IS NOT TRUE) AS rows_after FROM {table}"""
    for table, is_deleted, is_updated in (
        ("users", _IS_ERASED_USER, "false"),
        ("friendships", f"{_IS_ERASED_USER} OR friend_id IN (FROM erased)", "false"),
        ("movie_comments", _IS_ERASED_USER, _IS_ORPHANED_REPLY),
        ("ratings", _IS_ERASED_USER, "false"),
        ("watch_history", _IS_ERASED_USER, "false"),
    )
)

MERGE_DUPLICATE_ENTRIES_SQL = """
WITH members AS (
    SELECT *, min(id) OVER shared AS kept_id
    FROM (SELECT 'movies' AS table_name, movie_id AS id, imdb_id FROM movies
          UNION ALL SELECT 'people', person_id, imdb_id FROM people)
    WHERE imdb_id IS NOT NULL WINDOW shared AS (PARTITION BY table_name, imdb_id)
    QUALIFY count(*) OVER shared > 1
), films AS (
    SELECT id AS movie_id, kept_id AS film FROM members WHERE table_name = 'movies'
), persons AS (
    SELECT id AS person_id, kept_id AS person FROM members WHERE table_name = 'people'
), credits AS (
    SELECT DISTINCT coalesce(film, movie_id) AS m, coalesce(person, person_id) AS p, cast_role
    FROM movie_cast LEFT JOIN films USING (movie_id) LEFT JOIN persons USING (person_id)
), scores AS (
    FROM ratings JOIN films USING (movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, film ORDER BY rated_at DESC, score DESC NULLS LAST) = 1
), given(table_name, id) AS (
    SELECT 'people', person_id FROM movie_cast
    UNION ALL SELECT 'movies', movie_id FROM movie_cast
    UNION ALL SELECT 'movies', movie_id FROM movie_genres
    UNION ALL SELECT 'movies', movie_id FROM movie_comments
    UNION ALL SELECT 'movies', movie_id FROM ratings
    UNION ALL SELECT 'movies', movie_id FROM watch_history
), merged(table_name, id) AS (
    SELECT 'people', p FROM credits
    UNION ALL SELECT 'movies', m FROM credits
    UNION ALL SELECT 'movies', film FROM (
        SELECT DISTINCT film, genre_id FROM movie_genres JOIN films USING (movie_id))
    UNION ALL SELECT 'movies', film FROM movie_comments JOIN films USING (movie_id)
    UNION ALL SELECT 'movies', film FROM scores
    UNION ALL SELECT 'movies', film FROM watch_history JOIN films USING (movie_id))
SELECT g.*,
       (SELECT count(*) FROM given JOIN members USING (table_name, id)
        WHERE table_name = g.table_name AND kept_id = g.kept_id AND id <> kept_id)
           AS references_moved,
       (SELECT count(*) FROM merged WHERE table_name = g.table_name AND id = g.kept_id)
           AS references_after,
       (SELECT sign(sum(score)) * ((200 * abs(sum(score)) + count(*)) // (2 * count(*))) / 100
        FROM scores WHERE g.table_name = 'movies' AND film = g.kept_id AND score IS NOT NULL)
           AS avg_score
FROM (SELECT table_name, kept_id, imdb_id, count(*) - 1 AS entries_removed
      FROM members GROUP BY ALL) g
"""
