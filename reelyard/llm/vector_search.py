"""Exact top-k vector search, with one KD-tree per shard.

Vectors are hash-partitioned into shards of bounded size, and queries into blocks. Each query first
searches a single shard. Its kth hit there becomes the threshold for all other shards, which prune
the bounding boxes and discard the points that cannot beat it. Nothing is broadcast.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from reelyard.llm.integer_vectors import (
    distance_bound,
    cast_to_fit,
    is_finite,
    to_padded_matrix,
)
from reelyard.llm.kd_tree import METRICS, NO_THRESHOLD, KDTree
from reelyard.operators.lineage import checkpoint

SHARD_ROWS = 16_384
BLOCK_ROWS = 8_192

# Scores that overflow int64 are clamped to its range and flagged with an `excess` of -1 or 1.
_HIT_SCHEMA = "query_id long, vec_id long, score long, excess long"
_INT64_INFO = np.iinfo(np.int64)

# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to a `vector` of floor(scale * x).

    Components are stored as doubles, which represent these integers exactly at any magnitude. Rows
    with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    vector = transform(
        scaled,
        lambda x: when(F.abs(x) < _INTEGRAL_DOUBLE_THRESHOLD, floor(x)).otherwise(x),
    )
    is_valid = col("vec_id").isNotNull() & is_finite("embedding")
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    skip_own: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` best matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`, and are deduplicated. Distinct queries
    must have distinct ids. `metric` is `inner_product`, or `euclidean` for the negated squared
    distance. Ties resolve to the lower id, and shorter vectors are zero-padded. `skip_own` excludes
    the vector with the same id as the query. The result is empty if either input is empty. Scores
    are exact for vectors of any length; the job fails if a returned score overflows 64 bits.
    """
    vectors, queries = (df.select("vec_id", "vector") for df in (vectors, queries))
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    queries = checkpoint(queries.distinct())
    num_queries = queries.count()
    vectors = vectors.distinct().withColumn(
        "shard", _hash_partition_id("shard", num_shards)
    )
    search = partial(_search_shard, k, METRICS[metric], skip_own)

    def find_hits(shard_queries: DataFrame, queries_per_shard: float) -> DataFrame:
        num_blocks = max(1, math.ceil(queries_per_shard / block_rows))
        replicated = vectors.withColumn("block", explode(_numbers(num_blocks)))
        shard_queries = shard_queries.withColumn(
            "block", _hash_partition_id("block", num_blocks)
        )
        cogrouped = replicated.groupBy("shard", "block").cogroup(
            shard_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: search(shard, block), _HIT_SCHEMA
        )

    null_thresholds = dict.fromkeys(("bar_score", "bar_id"), lit(None).cast("long"))
    first_pass_queries = queries.withColumns(
        {"shard": _hash_partition_id("shard", num_shards), **null_thresholds}
    )
    first_pass_hits = checkpoint(
        _keep_top_k(find_hits(first_pass_queries, num_queries / num_shards), k)
    )
    thresholds = first_pass_hits.where(f"rank = {k} AND excess = 0").selectExpr(
        "query_id AS vec_id", "score AS bar_score", "vec_id AS bar_id"
    )
    second_pass_queries = queries.join(thresholds, "vec_id", "left").withColumn(
        "shard",
        explode(
            array_remove(_numbers(num_shards), _hash_partition_id("shard", num_shards))
        ),
    )
    overflow_error = (
        "raise_error('A score of query ' || query_id || ' does not fit 64 bits')"
    )
    return _keep_top_k(
        first_pass_hits.drop("rank").unionByName(
            find_hits(second_pass_queries, num_queries)
        ),
        k,
    ).selectExpr(
        "query_id",
        "rank",
        "vec_id",
        f"IF(excess = 0, score, {overflow_error}) AS score",
    )


def _hash_partition_id(salt: str, num_partitions: int) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id", "vector"), lit(num_partitions)).cast(
        "int"
    )


def _numbers(num_partitions: int) -> Column:
    return sequence(lit(0), lit(num_partitions - 1))


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("excess"), desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= k)


def _search_shard(
    k: int, metric, skip_own: bool, shard: pa.Table, block: pa.Table
) -> pa.Table:
    hits = [np.empty((4, 0), np.int64)]
    if len(shard) and len(block):
        points, queries = _to_matrices(shard["vector"], block["vector"])
        tree = KDTree(shard["vec_id"].to_numpy(), points)
        query_columns = (
            block[name].to_pylist() for name in ("vec_id", "bar_score", "bar_id")
        )
        for query, query_id, *threshold in zip(queries, *query_columns, strict=True):
            excluded_id = query_id if skip_own else None
            ids, scores = tree.search(
                query,
                k,
                metric,
                excluded_id,
                NO_THRESHOLD if None in threshold else threshold,
            )
            clamped = np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
            columns = [
                np.full(len(ids), query_id),
                ids,
                clamped,
                np.sign(scores - clamped),
            ]
            hits.append(np.stack(columns).astype(np.int64))
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score", "excess"])


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to equal-width matrices whose integer type fits any pairwise score."""
    width = max(
        1, *(pc.max(pc.list_value_length(column)).as_py() for column in columns)
    )
    matrices = [to_padded_matrix(column, width) for column in columns]
    bound = distance_bound(*matrices)
    return [cast_to_fit(matrix, bound) for matrix in matrices]
