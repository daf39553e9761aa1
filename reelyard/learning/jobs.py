"""Machine learning jobs. Each returns its predictions and writes a model summary to `target`."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.concurrency import run_concurrently
from reelyard.facts import current_scores
from reelyard.functions.times import timestamp_ntz_literal
from reelyard.learning import recommendations, scores, segments
from reelyard.operators.lineage import checkpoint
from reelyard.sources.store import Store, open_tables

log = logging.getLogger(__name__)

# Activity at or after this time is held out as the test set.
DEFAULT_CUTOFF = datetime(2025, 10, 1)


def _write_metrics(store: Store, name: str, metrics: dict) -> None:
    log.info("%s: %s", name, metrics)
    draft = store.draft()
    draft.state[name] = metrics
    draft.commit()


def predict_scores(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train on the current scores rated before `cutoff` and predict those rated at or after it.

    The RMSE of the model and of the training-mean baseline are logged and stored as `score_errors`.
    """
    ratings = checkpoint(current_scores(open_tables(spark, source)["ratings"]))
    is_train = col("rated_at") < timestamp_ntz_literal(cutoff)
    model = scores.ScoreModel.fit(ratings.where(is_train))
    predictions = scores.evaluate_model(
        model, ratings.where(~is_train).drop("rated_at")
    )
    _write_metrics(Store(spark, target), "score_errors", predictions.metrics)
    return predictions.rows


def recommend_movies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    keep: int = 10,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Recommend unseen, available movies to every user with a view before `cutoff`.

    The number of recommendations watched later is logged and stored as `recommendation_hits`, for
    both the model and a popularity baseline.
    """
    tables = open_tables(spark, source)
    train_df, test_df = recommendations.split_views_by_cutoff(tables, cutoff)
    model = recommendations.Recommender.fit(train_df, tables["movies"])
    recommended, baseline_hits = run_concurrently(
        spark,
        lambda: checkpoint(model.recommend(keep)),
        lambda: recommendations.count_hits(model.most_watched(keep), test_df),
    )
    hits = {
        "model": recommendations.count_hits(recommended, test_df),
        "baseline": baseline_hits,
    }
    _write_metrics(Store(spark, target), "recommendation_hits", hits)
    return recommended


def taste_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    count: int = 8,
    seed: int = 42,
) -> DataFrame:
    """Cluster viewers by the genres they watch, and store each segment's size and mean profile."""
    tables = open_tables(spark, source)
    profiles = checkpoint(segments.build_genre_profiles(tables))
    assignments = segments.assign_segments(profiles, count, seed)
    Store(spark, target).put("taste_segments", segments.describe_segments(assignments))
    return assignments.select("user_id", "top_genre_id", "segment_no")
