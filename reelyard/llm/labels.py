"""Split labels into training and held-out folds, and draw bounded training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from reelyard.llm.tasks import select_texts
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import save

NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether `doc_id` is in the fold excluded from training, or null for a null id."""
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_training_data(
    docs: DataFrame, labels: DataFrame, label_col: str, max_texts: int
) -> DataFrame:
    """Sample up to `max_texts` distinct `text` values with a boolean `label`, none held out.

    The texts with the lowest hashes are selected, so the sample is independent of partitioning
    and duplicate texts count once. Null labels are ignored. Conflicting labels for a text are
    resolved by majority vote, with ties resolving to true.
    """
    texts = select_texts(docs).withColumn("digest", xxhash64("text"))
    train_labels = (
        labels.where(~is_held_out() & col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("int")).alias("share"))
    )
    labelled = save(
        skew_join(texts.drop("text"), train_labels, "doc_id")
        .groupBy("digest")
        .agg((avg("share") >= 0.5).alias("label"))
    )
    # Prefilter to twice the required fraction, so the task picking the lowest hashes has bounded input.
    fraction = (2 * max_texts + 100) / max(labelled.count, 1)
    candidates = labelled.rows.where(col("digest") / 2.0**64 + 0.5 <= fraction)
    sampled = broadcast(candidates.orderBy("digest").limit(max_texts))
    return texts.join(sampled, "digest").select("text", "label").distinct()


def with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    """Return `doc_id`, `held_out`, `score` and `predicted`, followed by the remaining columns.

    `predicted` is 1 where the score is at or above `threshold`.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    other_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *other_cols
    )
