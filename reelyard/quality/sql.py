"""DuckDB SQL reference queries for the rule checks. Tests compare job output against them.

The rules are deliberately redeclared here, so that tests also catch mistakes in `reelyard.schema`.
"""

# Table name -> (primary key rule name, key columns).
PRIMARY_KEYS = {
    "genres": ("pk_genres", "genre_id"),
    "people": ("pk_people", "person_id"),
    "users": ("pk_users", "user_id"),
    "movies": ("pk_movies", "movie_id"),
    "movie_genres": ("pk_moviegenres", "movie_id, genre_id"),
    "movie_cast": ("pk_moviecast", "movie_id, person_id, cast_role"),
    "friendships": ("pk_friendships", "user_id, friend_id"),
    "movie_comments": ("pk_comments", "comment_id"),
    "ratings": ("pk_ratings", "user_id, movie_id"),
    "watch_history": ("pk_watch_history", "watch_id"),
}

UNIQUE_CONSTRAINTS = [
    ("genres", "uq_genres_name", "name"),
    ("people", "uq_people_imdb", "imdb_id"),
    ("users", "uq_users_username", "username"),
    ("users", "uq_users_email", "email"),
    ("movies", "uq_movies_imdb", "imdb_id"),
]

FOREIGN_KEYS = [
    ("movie_genres", "fk_moviegenres_movie", "movie_id", "movies"),
    ("movie_genres", "fk_moviegenres_genre", "genre_id", "genres"),
    ("movie_cast", "fk_moviecast_movie", "movie_id", "movies"),
    ("movie_cast", "fk_moviecast_person", "person_id", "people"),
    ("friendships", "fk_friendships_user", "user_id", "users"),
    ("friendships", "fk_friendships_friend", "friend_id", "users"),
    ("movie_comments", "fk_comments_movie", "movie_id", "movies"),
    ("movie_comments", "fk_comments_user", "user_id", "users"),
    ("movie_comments", "fk_comments_parent", "parent_comment_id", "movie_comments"),
    ("ratings", "fk_ratings_user", "user_id", "users"),
    ("ratings", "fk_ratings_movie", "movie_id", "movies"),
    ("watch_history", "fk_watch_user", "user_id", "users"),
    ("watch_history", "fk_watch_movie", "movie_id", "movies"),
]

_REQUIRED_COLUMNS = {
    "genres": "name",
    "people": "full_name",
    "users": "username email password_hash created_at",
    "movies": "imdb_id title added_at",
    "friendships": "requested_at",
    "movie_comments": "movie_id user_id body created_at",
    "ratings": "score rated_at",
    "watch_history": "user_id movie_id watched_at",
}

_MAX_LENGTHS = {
    "genres": {"name": 40},
    "people": {"imdb_id": 12, "full_name": 120},
    "users": {
        "username": 30,
        "email": 120,
        "password_hash": 120,
        "display_name": 60,
        "is_active": 1,
    },
    "movies": {"imdb_id": 12, "title": 300, "quality": 4, "status": 10},
    "movie_cast": {"cast_role": 20},
    "friendships": {"status": 10},
    "movie_comments": {"body": 2000},
}

_MAX_DIGITS = {
    "people": {"birth_year": 4},
    "movies": {"release_year": 4, "runtime_min": 4},
    "ratings": {"score": 2},
}

# Row-level rules as (table, rule name, violation condition).
_VALUE_RULES = [
    ("people", "ck_people_birthyear", "birth_year < 1850 OR birth_year > 2027"),
    ("users", "ck_users_active", "is_active NOT IN ('Y', 'N')"),
    ("movies", "ck_movies_year", "release_year <= 1888"),
    ("movies", "ck_movies_runtime", "runtime_min <= 0"),
    ("movies", "ck_movies_quality", "quality NOT IN ('SD', 'HD', '4K')"),
    ("movies", "ck_movies_status", "status NOT IN ('available', 'archived')"),
    (
        "movie_cast",
        "ck_moviecast_role",
        "cast_role NOT IN ('actor', 'director', 'writer')",
    ),
    (
        "friendships",
        "ck_friendships_status",
        "status NOT IN ('pending', 'accepted', 'blocked')",
    ),
    ("friendships", "ck_friendships_diff", "user_id = friend_id"),
    ("ratings", "ck_ratings_score", "score < 1 OR score > 10"),
    ("watch_history", "ck_watch_seconds", "seconds_watched < 0"),
]
_NULL_RULES = [
    (table, f"nn_{table}_{column}", f"{column} IS NULL")
    for table, columns in _REQUIRED_COLUMNS.items()
    for column in columns.split()
]
_SIZE_LIMITS = [
    (table, f"sz_{table}_{column}", size_template.format(column), limit)
    for limits, size_template in (
        (_MAX_LENGTHS, "length({})"),
        (_MAX_DIGITS, "length(ltrim({}::TEXT, '-'))"),
    )
    for table, columns in limits.items()
    for column, limit in columns.items()
]
ROW_RULES = (
    _VALUE_RULES
    + _NULL_RULES
    + [(t, rule, f"{size} > {limit}") for t, rule, size, limit in _SIZE_LIMITS]
)


def primary_key_sql(table: str) -> str:
    """Return a table's primary key columns as a comma-separated list."""
    return PRIMARY_KEYS[table][1]


def null_key_sql(table: str) -> str:
    """Return a condition that matches rows with a null in any primary key column."""
    return " OR ".join(
        f"{column} IS NULL" for column in primary_key_sql(table).split(", ")
    )


def _violation_columns_sql(table: str, rule: str) -> str:
    key_parts = (
        f"coalesce({column}::TEXT, 'NULL')"
        for column in primary_key_sql(table).split(", ")
    )
    row_key = " || '|' || ".join(key_parts)
    return f"'{table}' AS table_name, '{rule}' AS rule_name, {row_key} AS row_key"


def _orphan_condition(column: str, parent: str) -> str:
    return f"{column} IS NOT NULL AND {column} NOT IN (SELECT {primary_key_sql(parent)} FROM {parent})"


def _violations_sql(rules: list[tuple[str, str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {_violation_columns_sql(table, rule)}, count(*) AS row_count"
        f" FROM {table} WHERE {condition} GROUP BY row_key"
        for table, rule, condition in rules
    )


CHECK_NOT_NULL_SQL = _violations_sql(_NULL_RULES)

CHECK_VALUES_SQL = _violations_sql(_VALUE_RULES)

CHECK_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT {_violation_columns_sql(table, rule)}, count(*) AS row_count, max({size})::INT AS largest_size"
    f" FROM {table} WHERE {size} > {limit} GROUP BY row_key"
    for table, rule, size, limit in _SIZE_LIMITS
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_violation_columns_sql(table, rule)}, if({null_key_sql(table)}, 'null_part', 'repeated') AS problem,"
    f" count(*) AS row_count FROM {table} GROUP BY {key}"
    f" HAVING count(*) > 1 OR {null_key_sql(table)}"
    for table, (rule, key) in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, {primary_key_sql(table)} AS row_id,"
    f" min(row_id) OVER same AS first_id, count({column}) OVER same AS row_count"
    f" FROM {table} WINDOW same AS (PARTITION BY {column}) QUALIFY row_count > 1"
    for table, rule, column in UNIQUE_CONSTRAINTS
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT {_violation_columns_sql(table, rule)}, {column} AS missing_id, count(*) AS row_count"
    f" FROM {table} WHERE {_orphan_condition(column, parent)} GROUP BY row_key, missing_id"
    for table, rule, column, parent in FOREIGN_KEYS
)

_ALL_RULES = [
    *ROW_RULES,
    *(
        (table, rule, _orphan_condition(column, parent))
        for table, rule, column, parent in FOREIGN_KEYS
    ),
    *(
        (table, rule, f"count({c}) OVER (PARTITION BY {c}) > 1")
        for table, rule, c in UNIQUE_CONSTRAINTS
    ),
    *(
        (
            table,
            rule,
            f"{null_key_sql(table)} OR count(*) OVER (PARTITION BY {key}) > 1",
        )
        for table, (rule, key) in PRIMARY_KEYS.items()
    ),
]

INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule_name, '{table}' AS table_name, '{rule[:2]}' AS rule_kind,"
    " count(*) AS rows_checked, count(*) FILTER (broken) AS violations, violations = 0 AS passed"
    f" FROM (SELECT {condition} AS broken FROM {table})"
    for table, rule, condition in _ALL_RULES
)

CHECK_REPLY_ORDER_SQL = """
SELECT comment_id, parent_comment_id, 'parent_missing' AS problem FROM movie_comments
WHERE parent_comment_id NOT IN (SELECT comment_id FROM movie_comments)
UNION ALL
SELECT comment_id, parent_comment_id, 'parent_not_earlier' FROM movie_comments
WHERE parent_comment_id IN (SELECT comment_id FROM movie_comments)
  AND parent_comment_id >= comment_id
UNION ALL
SELECT c.comment_id, c.parent_comment_id, 'other_movie'
FROM movie_comments c JOIN movie_comments p ON c.parent_comment_id = p.comment_id
WHERE c.movie_id <> p.movie_id
"""
