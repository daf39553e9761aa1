"""Edges materialised once and bucketed by `source`, for repeated graph traversals."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, save, materialize_to_parquet
from reelyard.operators.matching import (
    SMALL_KEY_SET_SIZE,
    drop_matching,
    keep_matching,
    with_values,
)
from reelyard.sources import files
from reelyard.sources.scratch import new_scratch_path

EDGES_PER_BUCKET = 1_000_000

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 100_000


@dataclass(frozen=True)
class Adjacency:
    """Edges in sorted hash buckets, so joins do not shuffle them and small lookups read few pages.

    Each bucket is read by a single task. To avoid skew, the edges of `hubs` (nodes whose out-degree
    exceeds the target bucket size) are stored separately, in files that can be read in parallel.
    """

    grouped: DataFrame
    hubs: Saved | None = None
    of_hubs: DataFrame | None = None

    @classmethod
    def of(cls, edges: DataFrame, per_bucket: int = EDGES_PER_BUCKET) -> "Adjacency":
        """Write edges, with all their columns, to the shared scratch space."""
        degrees = edges.groupBy("source").count()
        num_edges, max_degree = degrees.selectExpr(
            "nvl(sum(count), 0)", "nvl(max(count), 0)"
        ).first()
        num_buckets = min(max(num_edges // per_bucket, _FEWEST_BUCKETS), _MOST_BUCKETS)
        hub_threshold = max(per_bucket, num_edges // num_buckets)
        if max_degree <= hub_threshold:
            return cls(_bucket_edges(edges, num_buckets))
        hubs = save(degrees.where(f"count > {hub_threshold}").select("source"))
        hub_edges = materialize_to_parquet(
            keep_matching(edges, hubs).sortWithinPartitions("source")
        )
        return cls(
            _bucket_edges(drop_matching(edges, hubs), num_buckets), hubs, hub_edges
        )

    def near(self, nodes: Saved) -> "Adjacency":
        """Return a superset of the outgoing edges of `nodes`, using filter pushdown for small sets."""
        if nodes.count > SMALL_KEY_SET_SIZE or not isinstance(
            nodes.rows.schema["node"].dataType, AtomicType
        ):
            return self
        node_ids = [node for (node,) in nodes.rows.select("node").collect()]
        hub_edges = with_values(self.of_hubs, "source", node_ids) if self.hubs else None
        return Adjacency(
            with_values(self.grouped, "source", node_ids), self.hubs, hub_edges
        )

    def leaving(self, nodes: Saved) -> DataFrame:
        """Return the outgoing edges of each `node`, joined with the other columns of `nodes`."""
        sources = nodes.lookup.withColumnRenamed("node", "source")
        out_edges = self.grouped.join(sources, "source")
        if not self.hubs:
            return out_edges
        matched_hubs = save(
            keep_matching(nodes.rows.withColumnRenamed("node", "source"), self.hubs)
        )
        if not matched_hubs.count:
            return out_edges
        return out_edges.unionByName(
            skew_join(self.of_hubs, matched_hubs.lookup, "source")
        )


def _bucket_edges(edges: DataFrame, num_buckets: int) -> DataFrame:
    """Write edges bucketed and sorted by `source`, and read them back.

    Spark only supports bucketing for catalog tables, so one is created temporarily. The returned
    DataFrame remains valid after the table is dropped.
    """
    spark = edges.sparkSession
    table_name = f"edges_{uuid.uuid4().hex}"
    folder = new_scratch_path(spark, "edges")
    writer = (
        edges.repartition(num_buckets, "source")
        .write.bucketBy(num_buckets, "source")
        .sortBy("source")
    )
    try:
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, folder)
        )
        files.remove_at_exit(spark, folder)
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
