"""Synthetic data generators. Values derive from the seed and row number, so tasks share no state."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    lit,
    make_dt_interval,
    sequence,
    transform,
    when,
)

from reelyard.concurrency import run_concurrently
from reelyard.functions.draws import Draws
from reelyard.functions.times import DEFAULT_NOW, timestamp_ntz_literal
from reelyard.operators.frames import empty_frame
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved
from reelyard.operators.numbering import number_rows
from reelyard.operators.windows import STRETCH_ROWS, add_running_aggregate
from reelyard.schema import FRIENDSHIPS, MOVIE_COMMENTS, RATINGS, WATCH_HISTORY

DEFAULT_SEED = 42

# Value distributions (in percent) and other parameters of the generated data.
QUALITY_SHARES = {"SD": 20, "HD": 65, "4K": 15}
MOVIE_STATUS_SHARES = {"available": 90, "archived": 10}
ACTIVE_SHARES = {"Y": 95, "N": 5}
FRIENDSHIP_STATUS_SHARES = {"pending": 20, "accepted": 70, "blocked": 10}
REPLY_PERCENT = 30
FEWEST_WORDS, MOST_WORDS = 6, 20
CATALOGUE_DAYS = 730
SIGNUP_YEARS = 3
ACTIVITY_YEARS = 2
PLACEHOLDER_HASH = "not-a-real-hash"

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_ROWS_PER_TASK = (25_000, 5_000_000)
_MIXING_STEPS = 4


def _random_word(rng: Draws, label: str, num_syllables: int) -> Column:
    return concat(
        *(rng.one_of(f"{label} {i}", _SYLLABLES) for i in range(num_syllables))
    )


@dataclass(frozen=True)
class AudienceGenerator:
    """Generates the audience tables. Users and movies to sample from are passed as a `population`."""

    spark: SparkSession
    seed: int = DEFAULT_SEED
    now: datetime = DEFAULT_NOW

    def population(self, rows: DataFrame) -> Saved:
        """Assign each row a zero-based `slot` index in random order. The first column is the key."""
        key = rows.columns[0]
        return number_rows(
            rows, [Draws(self.seed, "slots", key).bits(key), key], "slot", start=0
        )

    def populations(self, *dfs: DataFrame) -> list[Saved]:
        """Build several populations concurrently."""
        return run_concurrently(
            self.spark, *(lambda rows=df: self.population(rows) for df in dfs)
        )

    def with_movie_attributes(self, movies: DataFrame) -> DataFrame:
        """Add random `quality`, `status` and `added_at` columns to the movies."""
        rng = Draws(self.seed, "movies", "movie_id")
        age = make_dt_interval(rng.below("age", CATALOGUE_DAYS + 1))
        return movies.withColumns(
            {
                "quality": rng.weighted("quality", QUALITY_SHARES),
                "status": rng.weighted("status", MOVIE_STATUS_SHARES),
                "added_at": timestamp_ntz_literal(self.now) - age,
            }
        )

    def users(self, count: int) -> DataFrame:
        """Generate users with fake names. Usernames and emails include the id to be unique."""
        rng = Draws(self.seed, "users", "id")
        attributes = self._numbers(1, count).withColumns(
            {
                "given": _random_word(rng, "given name", 2),
                "family": _random_word(rng, "family name", 3),
                "host": _random_word(rng, "host", 3),
                "is_active": rng.weighted("active", ACTIVE_SHARES),
                "created_at": self._recently(rng, SIGNUP_YEARS),
            }
        )
        return attributes.selectExpr(
            "id AS user_id",
            "concat(given, '_', family, id) AS username",
            "concat(given, '.', family, id, '@', host, '.example') AS email",
            f"'{PLACEHOLDER_HASH}' AS password_hash",
            "initcap(concat(given, ' ', family)) AS display_name",
            "is_active",
            "created_at",
        )

    def friendships(self, users: Saved, count: int) -> DataFrame:
        """Generate `count` distinct requests between different users, capped at all possible pairs."""
        if users.count < 2:
            return empty_frame(self.spark, FRIENDSHIPS.struct)
        rng = Draws(self.seed, "friendships", "id")
        pairs = self._distinct_cells("friendships", users.count, users.count - 1, count)
        with_friend = _join_population(
            pairs, users, expr(f"(x + 1 + y) % {users.count}")
        )
        return _join_population(
            with_friend.withColumnRenamed("user_id", "friend_id"), users, col("x")
        ).select(
            "user_id",
            "friend_id",
            rng.weighted("status", FRIENDSHIP_STATUS_SHARES).alias("status"),
            self._recently(rng, ACTIVITY_YEARS).alias("requested_at"),
        )

    def ratings(self, users: Saved, movies: Saved, count: int) -> DataFrame:
        """Generate ratings for `count` distinct user-movie pairs, capped at all possible pairs."""
        if not (users.count and movies.count):
            return empty_frame(self.spark, RATINGS.struct)
        rng = Draws(self.seed, "ratings", "id")
        pairs = self._distinct_cells("ratings", users.count, movies.count, count)
        return _join_population(
            _join_population(pairs, users, col("x")), movies, col("y")
        ).select(
            "user_id",
            "movie_id",
            (rng.below("score", 10) + 1).cast("int").alias("score"),
            self._recently(rng, ACTIVITY_YEARS).alias("rated_at"),
        )

    def comments(self, users: Saved, movies: Saved, count: int) -> DataFrame:
        """Generate comments, some of which reply to a random earlier comment on the same movie."""
        if not (users.count and movies.count):
            return empty_frame(self.spark, MOVIE_COMMENTS.struct)
        rng = Draws(self.seed, "movie_comments", "id")
        ids_per_chunk = movies.count * STRETCH_ROWS
        ranked = add_running_aggregate(
            self._numbers(1, count).withColumn(
                "movie", rng.below("movie", movies.count)
            ),
            "place",
            "sum",
            "1",
            by=["movie"],
            order_by=["id"],
            stretch=f"id DIV {ids_per_chunk}" if count > ids_per_chunk else None,
        )
        is_reply = (col("place") > 1) & (rng.below("reply", 100) < REPLY_PERCENT)
        parent_rank = when(is_reply, rng.below("parent", col("place") - 1) + 1)
        parents = ranked.selectExpr(
            "movie", "place AS answers", "id AS parent_comment_id"
        )
        with_parent = skew_join(
            ranked.withColumn("answers", parent_rank),
            parents,
            ["movie", "answers"],
            "left",
        )
        word_count = rng.below("length", MOST_WORDS - FEWEST_WORDS + 1) + FEWEST_WORDS
        words = transform(
            sequence(lit(1), word_count),
            lambda i: _random_word(rng.item("body", i), "word", 2),
        )
        with_movie = _join_population(with_parent, movies, col("movie"))
        return _join_population(
            with_movie, users, rng.below("user", users.count)
        ).select(
            col("id").alias("comment_id"),
            "movie_id",
            "user_id",
            "parent_comment_id",
            array_join(words, " ").alias("body"),
            self._recently(rng, ACTIVITY_YEARS).alias("created_at"),
        )

    def watch_history(self, users: Saved, movies: Saved, count: int) -> DataFrame:
        """Generate viewings no longer than the movie's `runtime_min`, which must be positive."""
        if not (users.count and movies.count):
            return empty_frame(self.spark, WATCH_HISTORY.struct)
        rng = Draws(self.seed, "watch_history", "id")
        viewings = _join_population(
            self._numbers(1, count), users, rng.below("user", users.count)
        )
        return _join_population(
            viewings, movies, rng.below("movie", movies.count)
        ).select(
            col("id").alias("watch_id"),
            "user_id",
            "movie_id",
            self._recently(rng, ACTIVITY_YEARS).alias("watched_at"),
            rng.below("seconds", expr("runtime_min * 60L + 1")).alias(
                "seconds_watched"
            ),
        )

    def _numbers(self, first: int, count: int) -> DataFrame:
        min_rows, max_rows = _ROWS_PER_TASK
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = max(1, min(parallelism, count // min_rows), count // max_rows)
        return self.spark.range(first, first + count, numPartitions=num_partitions)

    def _recently(self, rng: Draws, years: int) -> Column:
        day = 28 if (self.now.month, self.now.day) == (2, 29) else self.now.day
        return rng.between(
            "time", self.now.replace(self.now.year - years, day=day), self.now
        )

    def _distinct_cells(
        self, table_name: str, width: int, height: int, count: int
    ) -> DataFrame:
        """Sample `x`, `y` cells from a grid without replacement.

        The first `count` cells are permuted by a Feistel network: each step shifts one coordinate
        by a hash of the other, which is invertible and so cannot cause collisions. No rejection
        sampling or shuffle is needed, even when the whole grid is requested.
        """
        cells = self._numbers(0, min(count, width * height)).selectExpr(
            "id", f"id % {width} AS x", f"id DIV {width} AS y"
        )
        for step in range(_MIXING_STEPS):
            for shifted_column, hash_column, size in (
                ("y", "x", height),
                ("x", "y", width),
            ):
                shift = Draws(self.seed, table_name, hash_column).below(
                    f"{shifted_column} {step}", size
                )
                cells = cells.withColumn(
                    shifted_column, (col(shifted_column) + shift) % size
                )
        return cells


def _join_population(rows: DataFrame, population: Saved, slot: Column) -> DataFrame:
    """Add the columns of the population row at index `slot`.

    Every slot has a match, but a left join is used because for an inner join Spark infers a
    not-null filter on the join key and inlines all the expressions that compute `slot` into it.
    """
    return skew_join(
        rows.withColumn("slot", slot), population.lookup, "slot", "left"
    ).drop("slot")
