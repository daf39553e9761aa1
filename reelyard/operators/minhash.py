"""MinHash locality-sensitive hashing (LSH) for sets (Broder 1997; Indyk and Motwani 1998)."""

from itertools import count
from math import ceil, comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import materialize_to_parquet

HASHES_PER_BAND = 5

# Maximum probability that two sets exactly at the similarity threshold share too few buckets.
# This false negative rate drops quickly above the threshold.
MAX_MISS_RATE = 0.02

# Bands per aggregated row. Many more would exceed the limits of whole-stage code generation.
_BANDS_PER_ROW = 8


def _required_bands(threshold: float, meetings: int) -> int:
    collision_prob = threshold**HASHES_PER_BAND

    def miss_rate(num_bands: int) -> float:
        return sum(
            comb(num_bands, k)
            * collision_prob**k
            * (1 - collision_prob) ** (num_bands - k)
            for k in range(meetings)
        )

    return next(
        num_bands
        for num_bands in count(meetings)
        if miss_rate(num_bands) <= MAX_MISS_RATE
    )


def assign_lsh_buckets(
    memberships: DataFrame, threshold: float, meetings: int
) -> DataFrame:
    """Bucket items so that those with similar `group` sets likely collide `meetings` times or more.

    Returns each `item` with its bucket as `group` and the bucket size as `count`. Singleton buckets
    are dropped. Signatures use plain `min` aggregates, so no set is ever collected in one place.
    """
    num_bands = _required_bands(threshold, meetings)
    band_signatures = [
        ", ".join(f"min(xxhash64(code, {band}, {i}))" for i in range(HASHES_PER_BAND))
        for band in range(_BANDS_PER_ROW)
    ]
    item_buckets = materialize_to_parquet(
        memberships.selectExpr(
            "item",
            "group",
            f"explode(sequence(1, {ceil(num_bands / _BANDS_PER_ROW)})) AS family",
        )
        .selectExpr("item", "family", "xxhash64(family, group) AS code")
        .groupBy("item", "family")
        .agg(
            array(
                *(expr(f"xxhash64({signature})") for signature in band_signatures)
            ).alias("buckets")
        )
        .selectExpr("item", "explode(buckets) AS group")
    )
    shared_buckets = item_buckets.groupBy("group").count().where("count > 1")
    return materialize_to_parquet(skew_join(item_buckets, shared_buckets, "group"))
