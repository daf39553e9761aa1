"""Reference implementation of the validated load in DuckDB SQL, used by tests to verify the job."""

from reelyard.quality.sql import (
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    ROW_RULES,
    UNIQUE_CONSTRAINTS,
    primary_key_sql,
    null_key_sql,
)

_DEDUP_ORDER = {
    "ratings": "rated_at DESC, score DESC NULLS LAST",
    "friendships": "requested_at DESC, status DESC NULLS LAST",
}


def _validation_ctes(table: str) -> str:
    """Build the CTEs that validate (`valid_`), deduplicate (`first_`) and drop orphans (`loaded_`)."""
    violation_predicates = [
        predicate for rule_table, _, predicate in ROW_RULES if rule_table == table
    ] + [null_key_sql(table)]
    order_by = _DEDUP_ORDER.get(table, primary_key_sql(table))
    dedup_predicates = [
        f"row_number() OVER (PARTITION BY {primary_key_sql(table)} ORDER BY {order_by}) = 1"
    ] + [
        f"({column} IS NULL OR row_number() OVER (PARTITION BY {column} ORDER BY {order_by}) = 1)"
        for rule_table, _, column in UNIQUE_CONSTRAINTS
        if rule_table == table
    ]
    has_parents = " AND ".join(
        f"r.{column} IN (SELECT {primary_key_sql(parent)} FROM loaded_{parent})"
        for rule_table, _, column, parent in FOREIGN_KEYS
        if rule_table == table != parent
    )
    loaded_query = f"SELECT r.* FROM first_{table} r WHERE {has_parents or 'true'}"
    if table == "movie_comments":
        loaded_query += f""" AND parent_comment_id IS NULL
            UNION ALL
            SELECT r.* FROM first_{table} r
            JOIN loaded_{table} p ON r.parent_comment_id = p.comment_id WHERE {has_parents}"""
    return f"""
        valid_{table} AS (FROM {table} WHERE ({" OR ".join(violation_predicates)}) IS NOT TRUE),
        first_{table} AS (FROM valid_{table} QUALIFY {" AND ".join(dedup_predicates)}),
        loaded_{table} AS ({loaded_query})"""


VALIDATION_CTES = ",".join(map(_validation_ctes, PRIMARY_KEYS))

RELOAD_TABLES_SQL = f"WITH RECURSIVE {VALIDATION_CTES}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, n AS input_rows, n - n_valid AS invalid_rows,
               n_valid - n_first AS duplicate_rows, n_first - n_loaded AS orphan_rows,
               n_loaded AS loaded_rows
        FROM (SELECT count(*) AS n, (SELECT count(*) FROM valid_{table}) AS n_valid,
                     (SELECT count(*) FROM first_{table}) AS n_first,
                     (SELECT count(*) FROM loaded_{table}) AS n_loaded FROM {table})"""
    for table in PRIMARY_KEYS
)
