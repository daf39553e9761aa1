"""Schemas, defaults and named constraints of the ten tables, and schemas of the two raw inputs.

Parquet does not enforce constraints, so the quality, load and edit jobs check these declarations.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
MOMENT = TimestampNTZType()

# Sentinel default that resolves to the load timestamp.
NOW = "now"

# Allowed values and ranges for the check constraints.
QUALITIES = ("SD", "HD", "4K")
MOVIE_STATUSES = ("available", "archived")
FRIENDSHIP_STATUSES = ("pending", "accepted", "blocked")
CAST_ROLES = ("actor", "director", "writer")
FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR = 1850, 2027
YEAR_BEFORE_CINEMA = 1888


@dataclass(frozen=True)
class Field:
    """A column definition. `max_size` limits a string's length or a number's digit count."""

    name: str
    type: DataType
    description: str
    max_size: int | None = None
    required: bool = False
    default: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key constraint: non-null values of `column` must be ids of the `parent` table."""

    rule: str
    column: str
    parent: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. `unique` maps rule names to columns, and `checks` to SQL conditions."""

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    key_rule: str
    sequence: str | None = None
    unique: Mapping[str, str] = field(default_factory=dict)
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    def __getitem__(self, column: str) -> Field:
        return {col.name: col for col in self.fields}[column]

    @property
    def columns(self) -> list[str]:
        return [col.name for col in self.fields]

    @property
    def id_column(self) -> str:
        """The primary key column. Only valid for tables with a single-column key."""
        (column,) = self.key
        return column

    @property
    def next_id(self) -> str:
        """The SQL aggregate for the next id: the maximum plus one, or 1 for an empty table."""
        return f"coalesce(max({self.id_column}), 0) + 1"

    @property
    def struct(self) -> StructType:
        """The Spark schema, with each column's declaration in its metadata."""
        return StructType(
            [
                StructField(col.name, col.type, True, self._metadata(col))
                for col in self.fields
            ]
        )

    def ddl(self, without: str | None = None) -> str:
        """Return the schema as a DDL string, optionally excluding the column `without`."""
        included_fields = (col for col in self.fields if col.name != without)
        return ", ".join(
            f"{col.name} {col.type.simpleString()}" for col in included_fields
        )

    def _metadata(self, column: Field) -> dict:
        metadata = {
            "comment": column.description,
            "is_required": column.required or column.name in self.key,
            "max_size": column.max_size,
            "default_value": column.default,
        }
        return {name: value for name, value in metadata.items() if value is not None}


def _timestamp_field(name: str, description: str) -> Field:
    return Field(name, MOMENT, description, required=True, default=NOW)


GENRES = Table(
    name="genres",
    description="The genre vocabulary",
    fields=(
        Field("genre_id", BIGINT, "Id of the genre"),
        Field("name", TEXT, "Name of the genre, unique", 40, required=True),
    ),
    key=("genre_id",),
    key_rule="pk_genres",
    sequence="seq_genre_id",
    unique={"uq_genres_name": "name"},
)

PEOPLE = Table(
    name="people",
    description="Everyone who can be credited on a movie",
    fields=(
        Field("person_id", BIGINT, "Id of the person"),
        Field("imdb_id", TEXT, "The person's id in the feeds, unique", 12),
        Field("full_name", TEXT, "Name shown in credits", 120, required=True),
        Field("birth_year", INT, "Year of birth, null if unknown", 4),
    ),
    key=("person_id",),
    key_rule="pk_people",
    sequence="seq_person_id",
    unique={"uq_people_imdb": "imdb_id"},
    checks={
        "ck_people_birthyear": f"birth_year BETWEEN {FIRST_BIRTH_YEAR} AND {LAST_BIRTH_YEAR}"
    },
)

USERS = Table(
    name="users",
    description="The accounts of the audience",
    fields=(
        Field("user_id", BIGINT, "Id of the account"),
        Field("username", TEXT, "Name to log in with, unique", 30, required=True),
        Field("email", TEXT, "Contact address, unique and private", 120, required=True),
        Field(
            "password_hash", TEXT, "Hash of the password, private", 120, required=True
        ),
        Field("display_name", TEXT, "Name shown to other users", 60),
        Field(
            "is_active", TEXT, "Y while the account may be used, else N", 1, default="Y"
        ),
        _timestamp_field("created_at", "Time of sign-up"),
    ),
    key=("user_id",),
    key_rule="pk_users",
    sequence="seq_user_id",
    unique={"uq_users_username": "username", "uq_users_email": "email"},
    checks={"ck_users_active": "is_active IN ('Y', 'N')"},
)

MOVIES = Table(
    name="movies",
    description="The catalogue",
    fields=(
        Field("movie_id", BIGINT, "Id of the movie"),
        Field(
            "imdb_id", TEXT, "The title's id in the feeds, unique", 12, required=True
        ),
        Field("title", TEXT, "Title shown to users", 300, required=True),
        Field("release_year", INT, "Year of first release", 4),
        Field("runtime_min", INT, "Length in minutes", 4),
        Field("quality", TEXT, "Picture quality on offer", 4, default="HD"),
        Field(
            "status",
            TEXT,
            "Whether the movie can be watched now",
            10,
            default="available",
        ),
        _timestamp_field("added_at", "Time the movie entered the catalogue"),
    ),
    key=("movie_id",),
    key_rule="pk_movies",
    sequence="seq_movie_id",
    unique={"uq_movies_imdb": "imdb_id"},
    checks={
        "ck_movies_year": f"release_year > {YEAR_BEFORE_CINEMA}",
        "ck_movies_runtime": "runtime_min > 0",
        "ck_movies_quality": f"quality IN {QUALITIES}",
        "ck_movies_status": f"status IN {MOVIE_STATUSES}",
    },
)

MOVIE_GENRES = Table(
    name="movie_genres",
    description="The genres of each movie",
    fields=(
        Field("movie_id", BIGINT, "The movie"),
        Field("genre_id", BIGINT, "One of its genres"),
    ),
    key=("movie_id", "genre_id"),
    key_rule="pk_moviegenres",
    foreign_keys=(
        ForeignKey("fk_moviegenres_movie", "movie_id", "movies"),
        ForeignKey("fk_moviegenres_genre", "genre_id", "genres"),
    ),
)

MOVIE_CAST = Table(
    name="movie_cast",
    description="The credits of each movie",
    fields=(
        Field("movie_id", BIGINT, "The movie"),
        Field("person_id", BIGINT, "The person credited"),
        Field("cast_role", TEXT, "What the person is credited as", 20),
    ),
    key=("movie_id", "person_id", "cast_role"),
    key_rule="pk_moviecast",
    checks={"ck_moviecast_role": f"cast_role IN {CAST_ROLES}"},
    foreign_keys=(
        ForeignKey("fk_moviecast_movie", "movie_id", "movies"),
        ForeignKey("fk_moviecast_person", "person_id", "people"),
    ),
)

FRIENDSHIPS = Table(
    name="friendships",
    description="Friend requests, each from one user to another",
    fields=(
        Field("user_id", BIGINT, "The sender"),
        Field("friend_id", BIGINT, "The receiver"),
        Field("status", TEXT, "The receiver's answer so far", 10, default="pending"),
        _timestamp_field("requested_at", "Time the request was sent"),
    ),
    key=("user_id", "friend_id"),
    key_rule="pk_friendships",
    checks={
        "ck_friendships_status": f"status IN {FRIENDSHIP_STATUSES}",
        "ck_friendships_diff": "user_id <> friend_id",
    },
    foreign_keys=(
        ForeignKey("fk_friendships_user", "user_id", "users"),
        ForeignKey("fk_friendships_friend", "friend_id", "users"),
    ),
)

MOVIE_COMMENTS = Table(
    name="movie_comments",
    description="Comments on movies and the replies to them",
    fields=(
        Field("comment_id", BIGINT, "Id of the comment"),
        Field("movie_id", BIGINT, "The movie discussed", required=True),
        Field("user_id", BIGINT, "The author", required=True),
        Field("parent_comment_id", BIGINT, "The comment answered, null at top level"),
        Field("body", TEXT, "What the author wrote", 2000, required=True),
        _timestamp_field("created_at", "Time of posting"),
    ),
    key=("comment_id",),
    key_rule="pk_comments",
    sequence="seq_comment_id",
    foreign_keys=(
        ForeignKey("fk_comments_movie", "movie_id", "movies"),
        ForeignKey("fk_comments_user", "user_id", "users"),
        ForeignKey("fk_comments_parent", "parent_comment_id", "movie_comments"),
    ),
)

RATINGS = Table(
    name="ratings",
    description="Scores, one per user and movie",
    fields=(
        Field("user_id", BIGINT, "The user who scored"),
        Field("movie_id", BIGINT, "The movie scored"),
        Field("score", INT, "From 1, worst, to 10, best", 2, required=True),
        _timestamp_field("rated_at", "Time the score was given"),
    ),
    key=("user_id", "movie_id"),
    key_rule="pk_ratings",
    checks={"ck_ratings_score": "score BETWEEN 1 AND 10"},
    foreign_keys=(
        ForeignKey("fk_ratings_user", "user_id", "users"),
        ForeignKey("fk_ratings_movie", "movie_id", "movies"),
    ),
)

WATCH_HISTORY = Table(
    name="watch_history",
    description="Viewings; a user can watch a movie many times",
    fields=(
        Field("watch_id", BIGINT, "Id of the viewing"),
        Field("user_id", BIGINT, "The viewer", required=True),
        Field("movie_id", BIGINT, "The movie watched", required=True),
        _timestamp_field("watched_at", "Time the viewing started"),
        Field("seconds_watched", BIGINT, "How long the viewing lasted"),
    ),
    key=("watch_id",),
    key_rule="pk_watch_history",
    sequence="seq_watch_id",
    checks={"ck_watch_seconds": "seconds_watched >= 0"},
    foreign_keys=(
        ForeignKey("fk_watch_user", "user_id", "users"),
        ForeignKey("fk_watch_movie", "movie_id", "movies"),
    ),
)

# In load order: each table comes after the tables it references.
TABLES = {
    table.name: table
    for table in (
        GENRES,
        PEOPLE,
        USERS,
        MOVIES,
        MOVIE_GENRES,
        MOVIE_CAST,
        FRIENDSHIPS,
        MOVIE_COMMENTS,
        RATINGS,
        WATCH_HISTORY,
    )
}

# Tables whose ids are generated from a sequence.
AUTO_INCREMENT_TABLES = (GENRES, PEOPLE, MOVIES, USERS, MOVIE_COMMENTS, WATCH_HISTORY)

FEED_LINES = StructType().add("line_id", BIGINT).add("feed", TEXT).add("raw_line", TEXT)

CHANGE_LOG = (
    StructType()
    .add("change_id", BIGINT)
    .add("txn_id", BIGINT)
    .add("logged_at", MOMENT)
    .add("kind", TEXT)
    .add("imdb_id", TEXT)
    .add("title", TEXT)
    .add("status", TEXT)
    .add("genre_ref", TEXT)
    .add("person_name", TEXT)
    .add("comment_id", BIGINT)
    .add("tag", TEXT)
    .add("grantor", TEXT)
    .add("grantee", TEXT)
    .add("privilege", TEXT)
    .add("object_names", ArrayType(TEXT))
    .add("grantable", BooleanType())
)

RAW_INPUTS = {"feed_lines": FEED_LINES, "change_log": CHANGE_LOG}
