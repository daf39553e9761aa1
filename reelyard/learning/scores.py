"""Predict a score as the global mean plus a movie bias and a user bias.

These are the baseline estimates of Koren, "Factor in the Neighbors" (TKDD 2010), fitted by
alternating between the movie and user biases.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr, lit

from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save

# Regularization: each bias is shrunk as if there were this many extra scores with zero residual.
DAMPING = 1.5
NUM_ITERATIONS = 2

_MIDPOINT_SCORE = 5.5


@dataclass(frozen=True)
class ScoreModel:
    """The training `mean` and the movie and user biases (`offsets`). Unseen ids have zero bias."""

    mean: float
    offsets: dict[str, Saved]

    @classmethod
    def fit(cls, scores: DataFrame) -> "ScoreModel":
        """Fit the model on materialized rows with `user_id`, `movie_id` and `score` columns."""
        mean = scores.agg(avg("score")).first()[0] or _MIDPOINT_SCORE
        offsets: dict[str, Saved] = {}
        for key in ("movie_id", "user_id") * NUM_ITERATIONS:
            partial_model = cls(
                mean, {name: bias for name, bias in offsets.items() if name != key}
            )
            bias_expr = expr(
                f"sum(score - expected) / (count(*) + {DAMPING}) AS offset"
            )
            offsets[key] = save(
                partial_model._with_expected(scores).groupBy(key).agg(bias_expr)
            )
        return cls(mean, offsets)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted_score`, clipped to [1, 10], to rows with a `user_id` and `movie_id`."""
        return self._with_expected(pairs).selectExpr(
            *pairs.columns, "least(greatest(expected, 1D), 10D) AS predicted_score"
        )

    def _with_expected(self, df: DataFrame) -> DataFrame:
        df = df.withColumn("expected", lit(self.mean))
        for key, offsets in self.offsets.items():
            df = skew_join(df, offsets.lookup, key, "left")
            df = df.withColumn("expected", expr("expected + nvl(offset, 0)")).drop(
                "offset"
            )
        return df


def evaluate_model(model: ScoreModel, test_df: DataFrame) -> Saved:
    """Predict held-out scores, recording the RMSE of the model and the mean baseline as metrics."""
    return save(
        model.predict(test_df),
        model_rmse="sqrt(avg(pow(score - predicted_score, 2)))",
        baseline_rmse=f"sqrt(avg(pow(score - {model.mean}D, 2)))",
    )
