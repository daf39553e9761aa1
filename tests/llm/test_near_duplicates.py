"""Test that near-duplicate groups match an all-pairs comparison regardless of partitioning."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import near_duplicates, shingles
from reelyard.llm.near_duplicates import DedupConfig, find_near_duplicate_groups
from reelyard.llm.tiles import plan_tiles
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import NO_COALESCE_OR_BROADCAST_CONF, bag, settings


def _shingles(text):
    tokens = re.findall(rb"\S+", (text or "").encode().lower())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def _brute_force(rows):
    shingle_sets = {n: _shingles(text) for n, text in rows}
    group_ids = {n: n for n in shingle_sets}
    for (a, set_a), (b, set_b) in combinations(shingle_sets.items(), 2):
        if (
            set_a
            and group_ids[a] != group_ids[b]
            and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b)
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                n: low if label == high else label for n, label in group_ids.items()
            }
    return [(n, len(shingle_sets[n]), group_ids[n], n == group_ids[n]) for n, _ in rows]


def _edge_case_rows():
    """Build rows with near-threshold pairs, a transitive chain, a shared passage and edge cases."""
    rng = Random(1)
    original = words(1, 120)
    chain_words = words(2, 300)
    long_doc = words(3, 30_000)
    word_lists = [
        [f"new{n}" if rng.random() < n % 5 / 80 else word for word in original]
        for n in range(150)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 200, 10)]
    word_lists += [words(4, 60) + words(100 + n, 5 + n % 40) for n in range(250)]
    word_lists += [
        words(5, 16),
        words(5, 13),
        words(6, 104),
        words(6, 78),
        long_doc,
        long_doc[500:],
    ]
    word_lists += [
        ["A", "b"],
        ["a\tB"],
        ["É"],
        ["é"],
        ["la"] * 5,
        ["la"] * 50,
        ["la"] * 4,
    ]
    texts = [*map(" ".join, word_lists), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(zip(rng.sample(range(-500, 2**40), len(texts)), texts, strict=True))
    return rows + rows[:3]


def test_groups_match_brute_force(spark):
    rows = _edge_case_rows()
    groups_df = find_near_duplicate_groups(documents(spark, [*rows, (None, "a b")]))
    assert bag(groups_df) == bag([*_brute_force(rows), (None, 1, None, True)])


def test_groups_match_brute_force_with_small_tiles_and_no_broadcast(spark):
    rows = _edge_case_rows()
    config = DedupConfig(tile_rows=24, max_broadcast_ids=0)
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        assert bag(find_near_duplicate_groups(documents(spark, rows), config)) == bag(
            _brute_force(rows)
        )


def test_avoids_pairwise_comparison_for_duplicates_and_boilerplate(spark, monkeypatch):
    duplicates = [" ".join([*words(1, 80), f"end{n}"]) for n in range(3000)]
    boilerplate_texts = [
        " ".join(words(2, 55) + words(10 + n, 90)) for n in range(3000)
    ]
    boilerplate_texts += [
        " ".join(words(3, 160) + words(5000 + n, 40)) for n in range(3000)
    ]
    original_compare = near_duplicates.compare_in_tiles
    partner_counts = []

    def count_and_compare(tile_plan_df, *args):
        partner_counts.append(
            tile_plan_df.selectExpr("coalesce(sum(partners), 0)").first()[0]
        )
        return original_compare(tile_plan_df, *args)

    monkeypatch.setattr(near_duplicates, "compare_in_tiles", count_and_compare)
    groups_df = find_near_duplicate_groups(
        documents(spark, enumerate(duplicates + boilerplate_texts))
    )
    assert {row.doc_id for row in groups_df.where("kept").collect()} == {
        0,
        *range(3000, 9000),
    }
    assert sum(partner_counts) < 1500


def test_tile_plan_skips_comparisons_within_dominant_label(spark):
    members = spark.range(1000).selectExpr(
        "1 AS group", "id AS node", "greatest(id, 994) AS label", "1 AS weight"
    )
    assert {
        row.partners for row in plan_tiles(members, 100).where("label = 994").collect()
    } == {1}


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    word_lists = [
        [f"{n}-{i}" for i in range(size * quarters // 4)]
        for n in range(100)
        for quarters in (3, 4)
    ]
    shingle_sets = shingles.build_hashed_shingles(
        pa.array(map(" ".join, word_lists)), 1
    )
    sketches = shingles.compute_fast_sketches(shingle_sets, DedupConfig().bins)
    estimates = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert (sketches != -1).all() and estimates.mean() == pytest.approx(0.75, abs=0.015)
    assert estimates.std() <= 1.2 * np.sqrt(0.75 * 0.25 / DedupConfig().bins)
