"""Peak concurrent viewings, computed with a hierarchical sweep line.

Each start is a +1 event and each end a -1 event, so their running sum is the concurrency. A global
window over all events would run in a single task. Instead, each period is summarised by its net
change and its peak relative to its starting level. Timestamps are rolled up into seconds and
seconds into days, so regardless of skew, a window partition holds at most one row per microsecond
of a second, one row per second of a day, or one row per day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelyard.facts import deduplicate_viewings
from reelyard.functions.times import truncate_to_second
from reelyard.operators.joins import skew_join


def compute_daily_peaks(watch_history: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the number of viewings started, the peak concurrency and its start time per day.

    Days on which no viewing starts are omitted. A viewing is the half-open interval [start, end),
    lasting its seconds watched capped at the movie's runtime, and is excluded unless both values
    are positive. Viewings carried over from an earlier day also count, so a peak can occur at
    midnight.
    """
    runtimes = movies.where("runtime_min > 0").select("movie_id", "runtime_min")
    valid_viewings = skew_join(
        watch_history.where("seconds_watched > 0"), runtimes, "movie_id"
    )
    duration_expr = "INTERVAL '1' SECOND * least(seconds_watched, 60L * runtime_min)"
    intervals = deduplicate_viewings(
        valid_viewings, "watched_at", f"watched_at + {duration_expr} AS ended_at"
    )
    midnight_expr = "CAST(CAST(watched_at AS DATE) AS TIMESTAMP_NTZ)"
    events_expr = (
        f"stack(3, watched_at, 1, ended_at, -1, {midnight_expr}, 0) AS (period, step)"
    )
    deltas = (
        intervals.selectExpr(events_expr)
        .groupBy("period")
        .agg(expr("sum(step) AS change"), expr("count_if(step = 1) AS started"))
        .withColumns({"peak": col("change"), "peak_at": col("period")})
    )
    daily_stats = _roll_up_periods(
        _roll_up_periods(deltas, truncate_to_second("period")), "CAST(period AS DATE)"
    )
    return (
        daily_stats.withColumn("peak", _cumulative_peak())
        .where("started > 0")
        .selectExpr(
            "period AS watch_day",
            "started AS viewings_started",
            "peak AS peak_viewings",
            "peak_at",
        )
    )


def _roll_up_periods(periods: DataFrame, bucket_expr: str) -> DataFrame:
    """Aggregate periods into the coarser buckets of `bucket_expr`. Ties use the earliest peak."""
    return (
        periods.withColumn("longer", expr(bucket_expr))
        .withColumn("level", _cumulative_peak("longer"))
        .groupBy("longer")
        .agg(
            expr("sum(change) AS change"),
            expr("sum(started) AS started"),
            expr("max(level) AS peak"),
            expr("min(struct(-level, peak_at)).peak_at AS peak_at"),
        )
        .withColumnRenamed("longer", "period")
    )


def _cumulative_peak(*partition_cols: str) -> Column:
    """Return a period's peak plus the net change of all earlier periods in its partition."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("change").over(running_window) - col("change") + col("peak")
