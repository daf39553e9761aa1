"""User activity, movie completion and cohort retention metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, least, lit, percentile_approx

from reelyard.facts import (
    NON_NEGATIVE_SECONDS,
    IS_VALID_SCORE,
    deduplicate_viewings,
    get_friend_pairs,
    get_genre_links,
)
from reelyard.functions.numbers import SKETCH_BITS
from reelyard.functions.times import month_start
from reelyard.operators.graphs import symmetrize_edges
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import checkpoint
from reelyard.operators.windows import add_running_aggregate

# The relative rank error of a quantile estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_PERCENTILES = (10, 50, 90)
_DOUBLE_PRECISION_LIMIT = 2**53


def viewings_per_user(watch_history: DataFrame) -> DataFrame:
    """Return `watch_count` for each user id in `watch_history`, including duplicate rows."""
    return watch_history.groupBy("user_id").agg(expr("count(*) AS watch_count"))


def watch_counts(users: DataFrame, user_counts: DataFrame) -> DataFrame:
    """Join the counts from `viewings_per_user` to all users, defaulting to 0."""
    return join_aggregates(
        users.select("user_id"), "user_id", user_counts, zero=["watch_count"]
    )


def summarise_user_activity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each user's viewings, rated movies, comments and friends, ignoring duplicates."""

    def count_by_user(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("user_id").agg(expr(f"count(*) AS {alias}"))

    viewing_stats = (
        deduplicate_viewings(
            tables["watch_history"], "user_id", "watched_at", "seconds_watched"
        )
        .groupBy("user_id")
        .agg(
            expr("count(*) AS viewing_count"),
            expr(f"sum({NON_NEGATIVE_SECONDS}) AS total_seconds"),
            expr("max(watched_at) AS last_watched_at"),
        )
    )
    rated_movies = (
        tables["ratings"].where(IS_VALID_SCORE).select("user_id", "movie_id").distinct()
    )
    return join_aggregates(
        tables["users"].select("user_id"),
        "user_id",
        viewing_stats,
        count_by_user(rated_movies, "movies_rated"),
        count_by_user(tables["movie_comments"], "comment_count"),
        count_by_user(
            symmetrize_edges(get_friend_pairs(tables)).toDF("user_id", "friend_id"),
            "friend_count",
        ),
        zero=[
            "viewing_count",
            "total_seconds",
            "movies_rated",
            "comment_count",
            "friend_count",
        ],
    )


def compute_movie_completion(watch_history: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute finished and overrun counts, and the mean and median completion rate, per movie.

    A viewing is finished if it reaches 90% of the runtime, and an overrun if it exceeds the
    runtime. The median is exact. It is computed from a histogram with at most one row per second
    of runtime, so popular movies do not cause task skew.
    """
    valid_viewings = watch_history.where("seconds_watched >= 0")
    runtimes = movies.where("runtime_min > 0").selectExpr(
        "movie_id", "runtime_min * 60L AS length"
    )
    histogram = (
        skew_join(
            deduplicate_viewings(valid_viewings, "movie_id", "seconds_watched"),
            runtimes,
            "movie_id",
        )
        .groupBy("movie_id", "length", expr("least(seconds_watched, length) AS seen"))
        .agg(
            expr("count(*) AS n"),
            expr("count_if(seconds_watched > length) AS overruns"),
        )
    )
    movie_window = Window.partitionBy("movie_id")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("n").over(movie_window.orderBy("seen")),
            "total": F.sum("n").over(movie_window),
        }
    )
    middle_sum_expr = "min(IF(2 * up_to >= total, seen, NULL)) + min(IF(2 * up_to > total, seen, NULL))"
    return (
        cumulative_counts.groupBy("movie_id", "length")
        .agg(
            expr("sum(n) AS viewing_count"),
            expr("sum(IF(10 * seen >= 9 * length, n, 0)) AS finished_count"),
            expr("sum(overruns) AS overrun_count"),
            expr("sum(CAST(seen AS DOUBLE) * n) / sum(n) / length AS mean_share"),
            expr(f"({middle_sum_expr}) / (2 * length) AS median_share"),
        )
        .drop("length")
    )


def compute_cohort_retention(users: DataFrame, watch_history: DataFrame) -> DataFrame:
    """Compute monthly active users and retention per sign-up cohort, from the sign-up month on."""
    cohorts = users.selectExpr(
        "user_id", f"{month_start('created_at')} AS cohort_month"
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(expr("count(*) AS cohort_size"))
    active_months = watch_history.selectExpr(
        "user_id", f"{month_start('watched_at')} AS month"
    ).distinct()
    return (
        active_months.join(cohorts, "user_id")
        .where("month >= cohort_month")
        .groupBy("cohort_month", "month")
        .agg(expr("count(*) AS active_users"))
        .join(cohort_sizes, "cohort_month")
        .selectExpr(
            "cohort_month",
            "CAST(months_between(month, cohort_month) AS INT) AS months_since",
            "cohort_size",
            "active_users",
            "active_users / cohort_size AS active_share",
        )
    )


def estimate_genre_viewers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact viewing counts and approximate distinct viewers per genre and month.

    Each genre also gets a total, labelled `all`. It is built by merging the monthly HyperLogLog
    sketches, so the viewings are aggregated only once.
    """
    month_expr = f"{month_start('watched_at')} AS month"
    viewings = deduplicate_viewings(
        tables["watch_history"], "user_id", "movie_id", month_expr
    )
    return (
        skew_join(viewings, get_genre_links(tables), "movie_id")
        .groupBy("genre_id", "month")
        .agg(
            expr("count(*) AS n"),
            expr(f"hll_sketch_agg(user_id, {SKETCH_BITS}) AS viewers"),
        )
        .withColumn(
            "month_label", expr("explode(array(date_format(month, 'yyyy-MM'), 'all'))")
        )
        .groupBy("genre_id", "month_label")
        .agg(
            expr("sum(n) AS viewing_count"),
            expr("hll_sketch_estimate(hll_union_agg(viewers)) AS viewers_estimate"),
        )
    )


def estimate_watch_time_quantiles(watch_history: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of seconds watched for each movie.

    Spark's quantile sketch stores doubles, so the few durations large enough to lose precision
    are ranked exactly instead.
    """

    def get_viewings(min_seconds: int) -> DataFrame:
        filtered = watch_history.where(f"seconds_watched >= {min_seconds}")
        return deduplicate_viewings(filtered, "movie_id", "seconds_watched")

    capped_seconds = least("seconds_watched", lit(_DOUBLE_PRECISION_LIMIT))
    sketch = percentile_approx(
        capped_seconds, [p / 100 for p in _PERCENTILES], QUANTILE_ACCURACY
    )
    approx_quantiles = checkpoint(
        get_viewings(0)
        .groupBy("movie_id")
        .agg(expr("count(*) AS viewing_count"), sketch.alias("q"))
    )
    large_durations = add_running_aggregate(
        get_viewings(_DOUBLE_PRECISION_LIMIT)
        .groupBy("movie_id", "seconds_watched")
        .count(),
        "from_top",
        "sum",
        "count",
        by=["movie_id"],
        order_by=["seconds_watched"],
        stretch="shiftright(seconds_watched, 48)",
        backwards=True,
    )
    exact_exprs = (
        f"min(IF(100 * (from_top - count) <= {100 - p} * viewing_count, seconds_watched, NULL))"
        for p in _PERCENTILES
    )
    exact_quantiles = skew_join(large_durations, approx_quantiles, "movie_id").groupBy(
        "movie_id"
    )
    exact_quantiles = exact_quantiles.agg(array(*map(expr, exact_exprs)).alias("exact"))
    quantile_exprs = (
        f"IF(q[{i}] < {_DOUBLE_PRECISION_LIMIT}, q[{i}], exact[{i}]) AS p{p}_seconds"
        for i, p in enumerate(_PERCENTILES)
    )
    joined = join_aggregates(approx_quantiles, "movie_id", exact_quantiles)
    return joined.selectExpr("movie_id", "viewing_count", *quantile_exprs)
