"""Test that top-k similarity on large groups matches brute force and prunes more pairs at scale."""

from collections import defaultdict
from fractions import Fraction
from random import Random

import pytest

from reelyard import open_tables
from reelyard.audience import similarity, sql
from reelyard.operators import closest
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import checkpoint, save
from tests.support import (
    NOON,
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_matches_sql,
    bag,
    movie,
    settings,
    write_tables,
)

# Each distribution lists the probability that an item belongs to each group.
MEMBERSHIP_DISTRIBUTIONS = {
    "halves": [0.5] * 31,
    "two hold everyone": [1, 1] + [0.06] * 70,
    "ties": [1, 1, 1] + [0.5] * 4,
    "more crowds than bits": [0.9 / (1 + n / 12) for n in range(110)],
}


@pytest.mark.parametrize("shape", MEMBERSHIP_DISTRIBUTIONS)
def test_top_k_similar_items_match_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(closest, "SIGNATURE_BITS", 80)
    monkeypatch.setattr(closest, "_TILE_ITEMS", 7)
    rng, item_groups = Random(4), defaultdict(set)
    for item in range(-100, 150):
        item_groups[item] = {
            g
            for g, prob in enumerate(MEMBERSHIP_DISTRIBUTIONS[shape])
            if rng.random() < prob
        }
    sizes = {
        item: len(groups) + rng.choice([0, 0, 1, 40])
        for item, groups in item_groups.items()
    }
    expected = []
    for a in item_groups:
        overlaps = {
            b: len(item_groups[a] & item_groups[b]) for b in item_groups if b != a
        }
        union_sizes = {
            b: sizes[a] + sizes[b] - n for b, n in overlaps.items() if n >= 3
        }
        top_k = sorted(
            (-Fraction(overlaps[b], union_sizes[b]), b) for b in union_sizes
        )[:5]
        expected += [
            (a, b, overlaps[b], union_sizes[b], rank)
            for rank, (_, b) in enumerate(top_k, start=1)
        ]

    members = [
        (item, group) for item, groups in item_groups.items() for group in groups
    ]
    members_df = literal_frame(spark, members, "item bigint, group bigint")
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF if shape == "halves" else {}):
        saved_sizes = save(
            literal_frame(spark, sizes.items(), "item bigint, size bigint")
        )
        assert bag(
            closest.top_k_similar_items(members_df, saved_sizes, 3, keep=5, crowd=8)
        ) == bag(expected)


def test_fraction_of_pairs_compared_decreases_with_item_count(spark, record_property):
    compared_ratios, retained_ratios = [], []
    for num_items in (1_200, 2_400, 19_200):
        all_members_df = spark.range(num_items).selectExpr(
            "id AS item", "explode(sequence(0, 29)) AS group"
        )
        members_df = checkpoint(all_members_df.where("xxhash64(item, group) > 0"))
        sizes = save(members_df.groupBy("item").count().toDF("item", "size"))
        pairs_df = closest.Signatures.of(members_df, sizes, list(range(30))).compared(
            3, keep=10
        )
        retained_count_expr = "count_if(shared >= floor * (size_a + size_b - shared))"
        counts = pairs_df.selectExpr("count(*)", retained_count_expr).first()
        for ratios, count in zip((compared_ratios, retained_ratios), counts):
            ratios.append(count / num_items**2)
    record_property("shares", (compared_ratios, retained_ratios))
    assert 0.5 > compared_ratios[0] > compared_ratios[1] > 1.5 * compared_ratios[2]
    assert 0.05 > retained_ratios[0] > 1.3 * retained_ratios[1] > 3 * retained_ratios[2]


def test_similar_movies_are_exact_when_thirty_users_like_half_of_all_movies(
    spark, tmp_path
):
    rng = Random(2)
    ratings = [(u, m, 9, NOON) for u in range(30) for m in rng.sample(range(700), 350)]
    ratings += [
        (u, m, 8, NOON) for u in range(30, 90) for m in rng.sample(range(700), 9)
    ]
    source = write_tables(tmp_path, movies=map(movie, range(700)), ratings=ratings)
    tables = open_tables(spark, source)
    result_df = similarity.find_similar_movies(
        tables["ratings"], tables["movies"], keep=10, min_fans=3
    )
    assert_matches_sql(result_df, source, sql.SIMILAR_MOVIES_SQL)
