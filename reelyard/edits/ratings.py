"""Upsert submitted scores into the ratings table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.concurrency import run_concurrently
from reelyard.facts import IS_VALID_SCORE
from reelyard.layout.arrangements import kept_current
from reelyard.layout.grouped import get_grouping, get_matching_folders, summarise
from reelyard.layout.pieces import change_rows
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.matching import drop_matching, keep_matching
from reelyard.quality.rules import null_key_condition
from reelyard.schema import RATINGS
from reelyard.sources.store import Draft, Store

REJECTED_RATINGS_TABLE = "refused_ratings"


def merge_latest_ratings(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie with its `outcome`; the higher score wins ties."""
    candidates = union_all(
        [
            existing.withColumn("is_new", lit(False)),
            batch.withColumn("is_new", lit(True)),
        ]
    )
    outcome_expr = """CASE WHEN bool_and(is_new) THEN 'inserted'
                      WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END"""
    return (
        candidates.groupBy("user_id", "movie_id")
        .agg(
            expr("max(struct(rated_at, score)) AS latest"),
            expr(f"{outcome_expr} AS outcome"),
        )
        .select("user_id", "movie_id", "latest.score", "latest.rated_at", "outcome")
    )


def upsert_ratings(store: Store, batch: DataFrame) -> DataFrame:
    """Upsert a batch into the store's `ratings` table, created if missing, and return the outcomes.

    Rows without a score from 1 to 10 go to `refused_ratings`. The upsert is idempotent. A bucketed
    table stays bucketed, and only the pieces containing an affected key are rewritten.
    """
    draft = store.draft()
    draft.create_if_missing("ratings", RATINGS.struct)
    draft.create_if_missing(REJECTED_RATINGS_TABLE, RATINGS.struct)
    rejected = batch.where(f"({IS_VALID_SCORE}) IS NOT TRUE").select(*RATINGS.columns)
    newly_rejected = rejected.exceptAll(draft[REJECTED_RATINGS_TABLE])
    with kept_current(draft):
        merged, _ = run_concurrently(
            store.spark,
            lambda: _merge_batch(draft, batch.where(IS_VALID_SCORE)),
            lambda: draft.append(REJECTED_RATINGS_TABLE, newly_rejected),
        )
    draft.commit()
    return merged


def _merge_batch(draft: Draft, batch: DataFrame) -> DataFrame:
    existing = draft["ratings"]
    affected_keys = (
        _find_affected_pairs(draft, batch) if get_grouping(draft, "ratings") else None
    )
    # Keys containing a null cannot be looked up but must still be merged, so use a full rewrite.
    if affected_keys is None or affected_keys.metrics["incomplete"]:
        merged = checkpoint(merge_latest_ratings(existing, batch))
        draft.replace("ratings", merged)
        return merged
    pruned_ratings = draft.read(
        "ratings", get_matching_folders(draft, "ratings", affected_keys.rows)
    )
    merged = checkpoint(
        merge_latest_ratings(keep_matching(pruned_ratings, affected_keys), batch)
    )
    change_rows(draft, "ratings", merged, affected_keys)
    unchanged = drop_matching(existing, affected_keys)
    return merged.unionByName(unchanged.withColumn("outcome", lit("unchanged")))


def _find_affected_pairs(draft: Draft, batch: DataFrame) -> Saved:
    """Return the batch's (user, movie) keys plus any stored duplicate keys, found per bucket."""
    key_counts = summarise(
        draft, "ratings", lambda df: df.groupBy(*RATINGS.key).count()
    )
    affected_keys = batch.select(*RATINGS.key).union(
        key_counts.where("count > 1").drop("count")
    )
    return save(
        affected_keys.distinct(), incomplete=f"count_if({null_key_condition(RATINGS)})"
    )
