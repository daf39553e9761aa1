"""Connected components and shortest distances on edge lists with columns `source` and `target`."""

from dataclasses import replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reelyard.operators.adjacency import Adjacency
from reelyard.operators.forests import resolve_roots
from reelyard.operators.frames import union_all
from reelyard.operators.joins import mark_matches, skew_join
from reelyard.operators.lineage import Saved, save, materialize_to_parquet

# A search that has not converged after this many iterations is probably traversing long chains.
_PASSES_BETWEEN_SHORTCUTS = 16


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, using a single scan."""
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, identified by a representative node.

    Each iteration contracts nodes into a nearby leader and keeps only the edges between leaders.
    Leaders are chosen by hash, so even a chain of increasing ids shrinks by a constant factor per
    iteration and the total work stays linear in the number of edges.
    """
    label_stack = []
    for iteration in count():
        label_stack.append(
            materialize_to_parquet(_assign_local_leaders(edges, iteration))
        )
        remaining_edges = save(_contract_edges(edges, label_stack[-1]))
        if not remaining_edges.count:
            break
        edges = remaining_edges.rows
    components = label_stack.pop()
    while label_stack:
        components = _compose_labels(label_stack.pop(), components)
    return components


def _assign_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign leaders by taking three steps, each to the min-hash of a node and its neighbours."""
    min_hash_node = (
        f"IF(xxhash64({seed}, target) < xxhash64({seed}, source), target, source)"
    )
    labels = save(
        symmetrize_edges(edges)
        .selectExpr("source AS node", f"{min_hash_node} AS component")
        .groupBy("node")
        .agg(expr(f"min_by(component, xxhash64({seed}, component)) AS component"))
    )
    return _compose_labels(_compose_labels(labels.rows, labels.lookup), labels.lookup)


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    label_mapping = next_labels.selectExpr("node AS component", "component AS further")
    return skew_join(labels, label_mapping, "component", "left").selectExpr(
        "node", "coalesce(further, component) AS component"
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = skew_join(edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.where("new_source <> new_target")
        .selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )


def hop_distances(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum directed `hops` to each reachable `node` from any of `start_nodes`.

    `start_nodes` has a `node` column. `edges` must be distinct and should be materialized. The
    edges are stored once by source, and a breadth-first search saves only each level's candidate
    nodes. A long-running search periodically prunes settled edges and compresses unbranched chains,
    so the number of iterations is logarithmic in the length of a chain.
    """
    edges = edges.selectExpr("source", "target", "1L AS length")
    adjacency = Adjacency.of(edges)
    candidates = frontier = save(start_nodes.selectExpr("node", "0L AS hops"))
    distances = candidates.rows
    for iteration in count(1):
        out_edges = adjacency.near(candidates).leaving(frontier)
        candidates = save(
            _min_hops_per_node(
                out_edges.selectExpr("target AS node", "hops + length AS hops")
            )
        )
        if not candidates.count:
            break
        frontier = _filter_improved_distances(candidates, distances)
        distances = distances.unionByName(candidates.rows)
        if iteration % _PASSES_BETWEEN_SHORTCUTS == 0:
            candidates = frontier = save(frontier.rows)
            if not frontier.count:
                break
            distances = materialize_to_parquet(_min_hops_per_node(distances))
            remaining_edges = materialize_to_parquet(
                _prune_settled_edges(edges, frontier, distances)
            )
            edges = materialize_to_parquet(
                _compress_chains(remaining_edges, distances.select("node"))
            )
            adjacency = Adjacency.of(edges)
    return _min_hops_per_node(distances)


def _min_hops_per_node(found: DataFrame) -> DataFrame:
    return found.groupBy("node").agg(expr("min(hops) AS hops"))


def _filter_improved_distances(candidates: Saved, found: DataFrame) -> Saved:
    """Return the candidates that reach a new node or improve on its distance in `found`.

    The result reuses the statistics of `candidates` as upper bounds. Long searches have small
    levels, which prefilter `found` during its scan and avoid shuffling all of it.
    """
    candidate_hops = candidates.rows.withColumnRenamed("hops", "offer")
    improved = (
        union_all([candidate_hops, candidates.narrow_down(found, "node")])
        .groupBy("node")
        .agg(expr("min(offer) AS offer"), expr("min(hops) AS best"))
        .where("best IS NULL OR offer < best")
        .selectExpr("node", "offer AS hops")
    )
    return replace(candidates, rows=improved)


def _prune_settled_edges(
    edges: DataFrame, frontier: Saved, found: DataFrame
) -> DataFrame:
    """Drop self-loops and edges into nodes whose distance is final."""
    min_frontier_hops = frontier.rows.agg(F.min("hops")).first()[0]
    settled = found.where(f"hops <= {min_frontier_hops}").selectExpr("node AS target")
    return skew_join(edges.where("source <> target"), settled, "target", "left_anti")


def _compress_chains(edges: DataFrame, visited: DataFrame) -> DataFrame:
    """Rewrite each edge to start at the head of the unbranched chain that leads to it.

    A shortest path never backtracks. So if u has only one incoming edge from a node other than v,
    a path can take u -> v only after that edge, unless it starts at u. These forced predecessors
    form a forest of edges, in which an edge's root and depth define an equivalent shortcut edge.
    """
    in_edge_stats = edges.groupBy(expr("target AS source")).agg(
        expr("count(*) AS entries"),
        expr("min(source) AS one"),
        expr("max(source) AS other"),
    )
    edges_with_stats = skew_join(edges, in_edge_stats, "source", "left")
    edge_forest = materialize_to_parquet(
        mark_matches(edges_with_stats, visited.toDF("source"), "reached")
        .withColumn("ways_in", expr("entries - CAST(target IN (one, other) AS INT)"))
        .where("reached OR ways_in > 0")
        .selectExpr(
            "struct(source, target) AS node",
            """IF(reached OR ways_in > 1, NULL,
                  struct(IF(one = target, other, one) AS source, source AS target)) AS parent""",
            "length",
        )
    )
    edge_roots = resolve_roots(edge_forest, link_length="length")
    return (
        skew_join(edge_roots, edge_forest.selectExpr("node AS root", "length"), "root")
        .groupBy(expr("root.source AS source"), expr("node.target AS target"))
        .agg(expr("min(length + depth) AS length"))
    )
