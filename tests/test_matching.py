"""Test that all join strategies agree and that histogram-based selection matches a full sort."""

from random import Random

import pytest

from reelyard.edits.inserts import get_existing_external_ids
from reelyard.operators import bloom, selection
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import save
from reelyard.operators.matching import drop_matching, prefiltered_join, keep_matching
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    final_plan,
    plan_metrics,
    settings,
)

JOIN_STRATEGY_CONFS = {
    "broadcast": {},
    "filter": NO_COALESCE_OR_BROADCAST_CONF,
    "crowded filter": NO_COALESCE_OR_BROADCAST_CONF | {bloom.MAX_BYTES_CONF_KEY: "128"},
    "neither": NO_COALESCE_OR_BROADCAST_CONF | {bloom.MAX_BYTES_CONF_KEY: "0"},
}


@pytest.mark.parametrize("route", JOIN_STRATEGY_CONFS)
def test_all_join_strategies_return_same_rows(spark, route):
    rng = Random(1)

    def generate_key():
        return rng.choice([None, *range(-40, 200)]), rng.choice([None, "", "a", "é"])

    rows = [(*generate_key(), n // 2) for n in range(900)] * 2
    keys = [generate_key() for _ in range(300)]
    key_counts = bag(key for key in keys if None not in key)
    with settings(spark, JOIN_STRATEGY_CONFS[route]):
        df = literal_frame(spark, rows, "id bigint, tag string, word int")
        saved_keys = save(literal_frame(spark, keys, "id int, tag string"))
        matched_df = keep_matching(df, saved_keys)
        assert bag(matched_df) == bag(row for row in rows if row[:2] in key_counts)
        assert bag(drop_matching(df, saved_keys)) == bag(
            r for r in rows if r[:2] not in key_counts
        )
        joined_df = prefiltered_join(df, saved_keys, "id", "tag")
        assert bag(joined_df) == bag(
            row for row in rows for _ in range(key_counts[row[:2]])
        )
        assert ("_bloom_words" in final_plan(matched_df)) == ("filter" in route)


@pytest.mark.parametrize(
    ("match", "expected"), [(keep_matching, 5_000), (drop_matching, 495_000)]
)
def test_bloom_filter_avoids_shuffling_unmatched_rows(spark, match, expected):
    df = spark.range(500_000).selectExpr("'nm' || id AS nconst")
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        keys = save(spark.range(0, 500_000, 100).selectExpr("'nm' || id AS nconst"))
        count_df = match(df, keys).groupBy().count()
        assert (
            max(plan_metrics(count_df, "Exchange", "shuffleRecordsWritten"))
            < 5_000 + 4_950
        )
        assert count_df.collect()[0][0] == expected


@pytest.mark.parametrize("route", ["broadcast", "filter"])
def test_insert_avoids_shuffling_catalogue_ids(spark, route):
    tables = {
        "movies": spark.range(100_000).selectExpr("'tt' || id AS imdb_id"),
        "people": spark.range(100_000).selectExpr(
            "IF(id < 10, 'tt', 'nm') || -id AS imdb_id"
        ),
    }
    with settings(spark, JOIN_STRATEGY_CONFS[route]):
        edits = save(spark.range(-500, 500).selectExpr("'tt' || id AS imdb_id"))
        existing_ids_df = get_existing_external_ids(tables, edits).distinct()
        assert (
            max(plan_metrics(existing_ids_df, "Exchange", "shuffleRecordsWritten"))
            < 3_000
        )
        assert {row.imdb_id for row in existing_ids_df.collect()} >= {
            f"tt{n}" for n in range(-9, 500)
        }


def test_bloom_filter_is_skipped_when_key_types_hash_differently(spark):
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        keys = save(literal_frame(spark, [(1.0,)], "id double"))
        assert bag(keep_matching(spark.range(3), keys)) == bag([(1,)])


@pytest.mark.parametrize("n", [1, 150, 350, 602])
def test_nth_highest_is_exact_with_ties_and_extreme_values(spark, n):
    rng = Random(2)
    values = [rng.randrange(-(2**40), 2**40) >> rng.randrange(40) for _ in range(400)]
    values = sorted([*values, *[1000] * 200, 2**63 - 1, -(2**63)], reverse=True)
    df = literal_frame(spark, zip(values), "votes bigint")
    actual = selection.find_nth_highest(df, "votes", n, min(values), max(values))
    assert actual == (values[n - 1], sum(value >= values[n - 1] for value in values))


@pytest.mark.parametrize(("keep", "with_ties"), [(0, 20), (100, 100), (101, 120)])
def test_top_n_sorts_only_selected_rows_and_ties(spark, monkeypatch, keep, with_ties):
    original_number_rows = selection.number_rows
    sorted_row_counts = []

    def spy_number_rows(df, *args, **kwargs):
        sorted_row_counts.append(df.count())
        return original_number_rows(df, *args, **kwargs)

    monkeypatch.setattr(selection, "number_rows", spy_number_rows)
    df = spark.range(100_001).selectExpr(
        "id", "nullif(id, 100000) % 5000 * 999 AS votes"
    )
    top_n = selection.rank_top_n(df, "votes", ["id"], keep, "place")
    expected = sorted(range(100_000), key=lambda x: (-(x % 5000), x))[:keep]
    assert bag(top_n.rows["place", "id"]) == bag(enumerate(expected, 1))
    assert (top_n.count, sorted_row_counts) == (keep, [with_ties])
