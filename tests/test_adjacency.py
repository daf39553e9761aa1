"""Tests that bucketed edges are joined without being shuffled and small lookups skip most rows."""

from itertools import pairwise

from reelyard.operators import graphs
from reelyard.operators.adjacency import Adjacency
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import save
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    final_plan,
    plan_metrics,
    rows_read,
    settings,
)


def _create_nodes_df(spark, *bounds):
    return save(spark.range(*bounds).toDF("node"))


def test_large_lookup_shuffles_only_nodes_and_small_lookup_prunes_edges(spark):
    adjacency = Adjacency.of(
        spark.range(400_000).selectExpr("id DIV 4 AS source", "id AS target")
    )
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("edges_")
    ]
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        many_nodes_df = _create_nodes_df(spark, 5_000)
        assert "Bucketed: true" in final_plan(
            adjacency.near(many_nodes_df).leaving(many_nodes_df)
        )
        shuffled_row_counts = plan_metrics(
            adjacency.leaving(many_nodes_df), "Exchange", "shuffleRecordsWritten"
        )
        assert shuffled_row_counts == [5_000]
    single_node_df = _create_nodes_df(spark, 7, 8)
    assert bag(adjacency.near(single_node_df).leaving(single_node_df)) == bag(
        (7, n) for n in range(28, 32)
    )
    assert (
        rows_read(adjacency.near(single_node_df).leaving(single_node_df)) < 400_000 / 10
    )


def test_edges_of_high_degree_node_are_not_bucketed(spark):
    edges_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 0, id) AS source", "id AS target"
    )
    adjacency = Adjacency.of(edges_df, per_bucket=100)
    assert adjacency.grouped.count() == 600
    for min_id, max_id in ((0, 4), (1, 4), (0, 499)):
        nodes_df = _create_nodes_df(spark, min_id, max_id + 1)
        expected_df = edges_df.where(f"source BETWEEN {min_id} AND {max_id}")
        assert bag(adjacency.near(nodes_df).leaving(nodes_df)) == bag(expected_df)


def test_bfs_checkpoints_once_per_level(spark, monkeypatch):
    save_calls = []
    monkeypatch.setattr(graphs, "save", lambda df: save_calls.append(df) or save(df))
    edges_df = literal_frame(spark, pairwise(range(6)), "source bigint, target bigint")
    distances_df = graphs.hop_distances(
        edges_df, literal_frame(spark, [(0,)], "node bigint")
    )
    assert bag(distances_df) == bag((n, n) for n in range(6))
    assert len(save_calls) == 6 + 1
