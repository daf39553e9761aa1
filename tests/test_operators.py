"""Test the core operators against brute-force implementations on adversarial inputs."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from reelyard.operators import graphs, lineage, numbering
from reelyard.operators.forests import mark_ancestors, resolve_roots
from reelyard.operators.frames import literal_frame
from reelyard.operators.joins import skew_join
from reelyard.operators.numbering import number_rows
from reelyard.operators.pairs import count_cooccurrences, count_cooccurrences_between
from reelyard.operators.windows import add_running_aggregate, top_per_group
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, bag, final_plan, settings


def _compute_shortest_distances(edges, start_nodes):
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


@pytest.mark.parametrize("partitions", [2, 7])
def test_row_numbers_are_consecutive_across_partitions(spark, partitions):
    df = spark.range(0, 1000, numPartitions=partitions).withColumn(
        "group", expr("id % 3")
    )
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        numbered = number_rows(df, [desc("group"), "id"], "n", start=2**40)
    expected = sorted(range(1000), key=lambda x: (-(x % 3), x))
    assert numbered.rows.rdd.getNumPartitions() == 8
    assert [(row.n, row.id) for row in numbered.rows.collect()] == list(
        enumerate(expected, 2**40)
    )
    assert numbered.count == 1000


@pytest.mark.parametrize(("size", "few"), [(0, -1), (3, 1), (1000, 10), (1000, 1000)])
def test_conditional_row_numbers_are_independent_and_span_partitions(
    spark, monkeypatch, size, few
):
    monkeypatch.setattr(numbering, "STRETCH_ROWS", few)
    df = spark.range(size, numPartitions=3).selectExpr("id * 7 % 1000 AS id")
    counters = {"odd": ("nullif(id, 7) % 2 = 1", 2**40), "late": ("id >= 700", 1)}
    numbered = numbering.add_conditional_row_numbers(df, ["id"], counters, size)
    ids = sorted(n * 7 % 1000 for n in range(size))
    expected_odd = {
        row_id: n
        for n, row_id in enumerate((x for x in ids if x % 2 and x != 7), 2**40)
    }
    expected_late = {
        row_id: n for n, row_id in enumerate((x for x in ids if x >= 700), 1)
    }
    assert bag(numbered.rows) == bag(
        (x, expected_odd.get(x), expected_late.get(x)) for x in ids
    )
    assert numbered.metrics == {"odd": len(expected_odd), "late": len(expected_late)}
    if size == 1000:
        assert numbered.rows.rdd.getNumPartitions() == (8 if few < size else 1)


@pytest.mark.parametrize(
    ("how", "backwards"), [("sum", False), ("max", False), ("min", True)]
)
def test_running_aggregate_carries_across_chunks(spark, how, backwards):
    rng = Random(3)
    rows = [
        (rng.choice("aab"), n, rng.choice([None, None, n % 17])) for n in range(-40, 80)
    ]
    df = literal_frame(spark, rows, "key string, n bigint, v bigint")
    result_df = add_running_aggregate(
        df,
        "r",
        how,
        "v",
        by=["key"],
        order_by=["n"],
        stretch="n DIV 5",
        backwards=backwards,
    )

    def combine(acc, value):
        non_null = [x for x in (acc, value) if x is not None]
        return {"sum": sum, "min": min, "max": max}[how](non_null) if non_null else None

    expected = []
    for key in "ab":
        group = sorted((row for row in rows if row[0] == key), reverse=backwards)
        expected += [
            (*r, x) for r, x in zip(group, accumulate((r[2] for r in group), combine))
        ]
    assert bag(result_df) == bag(expected)


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id * (id % 2) AS key", "hash(id) v"
    )
    skew_conf = {
        **NO_COALESCE_OR_BROADCAST_CONF,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_conf):
        joined_df = skew_join(df, df.groupBy("key").count(), "key", "left")
        agg_df = (
            joined_df.groupBy("key")
            .agg(F.max("v"), F.max("count").alias("n"))
            .where("n > 1")
        )
        assert "skew=true" in final_plan(agg_df)


def test_top_per_group_limits_rows_before_shuffle(spark):
    df = spark.range(0, 100, numPartitions=4).withColumn("key", expr("id % 2"))
    top_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert "row_number(), 2, Partial" in final_plan(top_df)
    assert bag(top_df) == bag([(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_broadcasts_only_when_measured_size_is_below_threshold(spark):
    saved = lineage.save(spark.range(100).withColumn("text", lit("é" * 42)))
    assert (saved.count, saved.bytes, saved.only("id").bytes) == (100, 10_000, 800)
    with settings(
        spark,
        {
            **NO_COALESCE_OR_BROADCAST_CONF,
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "1KB",
        },
    ):
        assert "Broadcast" not in final_plan(spark.range(9999).join(saved.lookup, "id"))
        projected_plan = final_plan(
            spark.range(9999).join(saved.only("id").lookup, "id")
        )
        assert (
            "Broadcast" in projected_plan and "hashpartitioning" not in projected_plan
        )


def test_resolve_roots_handles_deep_chains_cycles_and_orphans(spark):
    chain = [(0, None), *((n, n - 1) for n in range(1, 700))]
    orphans = [(n, n - 1) for n in range(1001, 1100)]
    cycles = [(2000, 2063), *((n, n - 1) for n in range(2001, 2100)), (3000, 3000)]
    edges_df = literal_frame(
        spark, chain + orphans + cycles, "node bigint, parent bigint"
    )
    assert bag(resolve_roots(edges_df)) == bag(
        [(node, "rooted", 0, node) for node, _ in chain]
        + [(node, "orphaned", None, None) for node, _ in orphans]
        + [(node, "cyclic", None, None) for node, _ in cycles]
    )


def test_marks_propagate_to_all_ancestors_and_no_other_nodes(spark):
    chain = [(n, n - 1, n == 21) for n in range(1, 30)]
    cycles = [
        (50, 51, True),
        (51, 52, False),
        (52, 50, False),
        (60, 61, False),
        (61, 60, False),
    ]
    edges_df = literal_frame(
        spark, chain + cycles, "node bigint, parent bigint, marked boolean"
    )
    marked_nodes = {
        row.node for row in mark_ancestors(edges_df).collect() if row.marked
    }
    assert marked_nodes == {*range(1, 22), 50, 51, 52}


def test_connected_components_of_chain_star_and_pair(spark):
    expected = [list(range(300)), list(range(1000, 1100)), [-1, 2**40]]
    edges = [
        *pairwise(expected[0]),
        *((1050, n) for n in expected[1] if n != 1050),
        tuple(expected[2]),
    ]
    components = defaultdict(list)
    edges_df = literal_frame(spark, edges, "source bigint, target bigint")
    for node, component in sorted(graphs.connected_components(edges_df).collect()):
        components[component].append(node)
    assert sorted(components.values()) == sorted(expected)


@pytest.mark.parametrize("directed", [True, False])
def test_hop_distances_match_bfs_on_long_chains_with_shortcut(
    spark, monkeypatch, directed
):
    monkeypatch.setattr(graphs, "_PASSES_BETWEEN_SHORTCUTS", 3)
    long_path = [*range(400)]
    short_path = [0, *range(1000, 1020), 300]
    cycle = [1010, 2000, 2001, 1010]
    edges = [
        *pairwise(long_path),
        *pairwise(short_path),
        *pairwise(cycle),
        (5000, 5001),
    ]
    edges += [] if directed else [(b, a) for a, b in edges]
    edges_df = literal_frame(spark, edges, "source bigint, target bigint")
    distances_df = graphs.hop_distances(
        edges_df, literal_frame(spark, [(0,)], "node bigint")
    )
    assert dict(distances_df.collect()) == _compute_shortest_distances(edges, [0])


def _generate_memberships(seed):
    rng = Random(seed)
    dense_pairs = {
        (item, g) for item in range(40) for g in range(4) if rng.random() < 0.8 - g / 6
    }
    return sorted(
        dense_pairs | {(rng.randrange(40), rng.randrange(4, 50)) for _ in range(120)}
    )


@pytest.mark.parametrize(("at_least", "crowd"), [(2, 100), (1, 4), (2, 4), (3, 4)])
def test_cooccurrence_counts_are_exact_for_any_large_group_threshold(
    spark, at_least, crowd
):
    memberships = _generate_memberships(1)
    counts = Counter(
        (a, b) for (a, g), (b, h) in combinations(memberships, 2) if g == h
    )
    df = literal_frame(spark, memberships, "item bigint, group bigint")
    result_df = count_cooccurrences(df, at_least, crowd)
    assert bag(result_df) == bag(
        (*pair, n) for pair, n in counts.items() if n >= at_least
    )


def test_counts_cooccurrences_between_two_dataframes(spark):
    sides = _generate_memberships(2), _generate_memberships(3)
    counts = Counter((a, b) for (a, g), (b, h) in product(*sides) if g == h and a != b)
    dfs = [literal_frame(spark, side, "item bigint, group bigint") for side in sides]
    result_df = count_cooccurrences_between(*dfs, at_least=2, crowd=6)
    assert bag(result_df) == bag((*pair, n) for pair, n in counts.items() if n >= 2)


def test_group_containing_all_items_is_not_expanded_into_pairs(spark):
    memberships_df = spark.range(200_000).selectExpr(
        "id AS item", "explode(array(-1, id DIV 2)) AS group"
    )
    assert count_cooccurrences(memberships_df, at_least=2).count() == 100_000
