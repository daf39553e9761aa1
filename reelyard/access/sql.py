"""DuckDB reference queries for the privilege audits. Tests compare job output against them."""

EXPAND_GRANTS_SQL = """
SELECT DISTINCT change_id, object_name, kind, grantor, grantee, privilege,
       kind = 'grant' AND coalesce(grantable, false) AND grantee[:5] <> 'ROLE_' AS grantable
FROM (SELECT *, unnest(object_names) AS object_name FROM change_log)
WHERE kind IN ('grant', 'revoke') AND grantor || grantee || privilege IS NOT NULL
  AND object_name IN (
      'GENRES', 'PEOPLE', 'USERS', 'MOVIES', 'MOVIE_GENRES', 'MOVIE_CAST', 'FRIENDSHIPS',
      'MOVIE_COMMENTS', 'RATINGS', 'WATCH_HISTORY', 'V_MOVIE_OVERVIEW', 'V_PUBLIC_USERS',
      'V_AVAILABLE_MOVIES', 'SEQ_GENRE_ID', 'SEQ_PERSON_ID', 'SEQ_MOVIE_ID', 'SEQ_USER_ID',
      'SEQ_COMMENT_ID', 'SEQ_WATCH_ID')
"""

_ACTIVE_GRANTS_CTE = f"""standing AS (
    FROM ({EXPAND_GRANTS_SQL})
    QUALIFY kind = 'grant'
        AND change_id = max(change_id) OVER (PARTITION BY grantor, grantee, object_name, privilege)
)"""


def _direct_privileges_sql(grants_sql: str) -> str:
    return f"""
SELECT grantee, object_name, privilege, count(*) AS grantor_count, bool_or(grantable) AS grantable
FROM ({grants_sql}) GROUP BY 1, 2, 3
"""


def _effective_privileges_sql(direct_sql: str) -> str:
    return f"""
WITH direct AS ({direct_sql}), acts_as AS (
    SELECT grantee AS account_name, grantee FROM direct
    UNION
    SELECT * FROM (SELECT grantee, unnest(object_names) AS role FROM change_log
                   WHERE kind = 'grant_role') WHERE role[:5] = 'ROLE_')
SELECT account_name, object_name, privilege, bool_or(grantee = account_name) AS is_direct,
       count(*) FILTER (grantee <> account_name) AS role_count,
       bool_or(grantee = account_name AND grantable) AS grantable
FROM acts_as JOIN direct USING (grantee) WHERE account_name[:5] <> 'ROLE_' GROUP BY 1, 2, 3
"""


DIRECT_PRIVILEGES_SQL = _direct_privileges_sql(
    f"WITH {_ACTIVE_GRANTS_CTE} FROM standing"
)

EFFECTIVE_PRIVILEGES_SQL = _effective_privileges_sql(DIRECT_PRIVILEGES_SQL)

CASCADING_REVOKE_SQL = f"""
WITH RECURSIVE {_ACTIVE_GRANTS_CTE}, grants AS (
    SELECT row_number() OVER (ORDER BY change_id, object_name) AS id, * FROM standing
), supported(id, chain_length) USING KEY (id) AS (
    SELECT id, 1 FROM grants WHERE grantor = 'OWNER'
    UNION ALL
    SELECT DISTINCT next.id, chain_length + 1
    FROM supported JOIN grants held USING (id)
    JOIN grants next ON next.grantor = held.grantee AND next.object_name = held.object_name
                    AND next.privilege = held.privilege
    WHERE held.grantable AND next.id NOT IN (SELECT id FROM recurring.supported))
SELECT grantor, grantee, object_name, privilege, chain_length IS NOT NULL AS is_supported,
       chain_length
FROM grants LEFT JOIN supported USING (id)
"""

_SUPPORTED_GRANTS_SQL = f"""
WITH {_ACTIVE_GRANTS_CTE} FROM standing NATURAL JOIN ({CASCADING_REVOKE_SQL}) WHERE is_supported
"""

SUPPORTED_PRIVILEGES_SQL = _effective_privileges_sql(
    _direct_privileges_sql(_SUPPORTED_GRANTS_SQL)
)

AUDIT_CONTRIBUTIONS_SQL = f"""
WITH held AS (
    SELECT account_name, list(privilege || ' ON ' || object_name) AS rights
    FROM ({SUPPORTED_PRIVILEGES_SQL}) GROUP BY account_name
), accounts AS (
    SELECT user_id, upper(replace(username, 'ß', 'ss')) AS account_name,
           (SELECT count(*) FROM ratings WHERE user_id = u.user_id) AS rating_rows,
           (SELECT count(*) FROM movie_comments WHERE user_id = u.user_id) AS comment_rows
    FROM users u)
SELECT user_id, account_name,
       (account_name = 'OWNER' OR list_contains(rights, 'INSERT ON RATINGS')) IS TRUE AS may_rate,
       (account_name = 'OWNER'
        OR list_has_all(rights, ['INSERT ON MOVIE_COMMENTS', 'SELECT ON SEQ_COMMENT_ID'])
       ) IS TRUE AS may_comment,
       rating_rows, comment_rows,
       if(may_rate, 0, rating_rows) + if(may_comment, 0, comment_rows) AS unentitled_rows
FROM accounts LEFT JOIN held USING (account_name) WHERE rating_rows + comment_rows > 0
"""
