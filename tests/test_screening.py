"""Test that validation needs few table scans and gives each row the first applicable verdict."""

from datetime import timedelta

import pytest

from reelyard import open_tables
from reelyard.operators.bloom import MAX_BYTES_CONF_KEY
from reelyard.operators.lineage import save
from reelyard.quality.screening import validate_rows
from reelyard.schema import MOVIE_COMMENTS, RATINGS
from tests.support import (
    NOON,
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    settings,
    traffic,
    write_tables,
)

LATER = NOON + timedelta(days=1)
JOIN_STRATEGY_CONFS = {
    "broadcast": {},
    "filtered": NO_COALESCE_OR_BROADCAST_CONF,
    "shuffled": NO_COALESCE_OR_BROADCAST_CONF | {MAX_BYTES_CONF_KEY: "0"},
}


def _create_parent_tables(spark):
    return dict.fromkeys(("users", "movies"), save(spark.range(200)))


@pytest.mark.parametrize("limits", JOIN_STRATEGY_CONFS)
def test_null_keys_and_duplicates_are_rejected_with_correct_verdict(
    spark, tmp_path, limits
):
    input_rows = [
        *[(None, 1, 5, NOON)] * 2,
        *[(1, 1, 5, NOON)] * 3,
        *[(2, 1, 5, NOON), (2, 1, 4, LATER), (2, 1, 11, LATER), (2, 1, 11, LATER)],
        *[(3, 999, 5, NOON), (3, 999, 6, LATER), (3, 999, 6, LATER)],
        *[(4, 1, None, NOON), (4, 1, 7, NOON), (5, 1, 7, NOON)],
    ]
    ratings_df = open_tables(spark, write_tables(tmp_path, ratings=input_rows))[
        "ratings"
    ]
    with settings(spark, JOIN_STRATEGY_CONFS[limits]):
        accepted, rejected = map(
            bag, validate_rows(RATINGS, ratings_df, _create_parent_tables(spark))
        )
    assert accepted == bag(
        [(1, 1, 5, NOON), (2, 1, 4, LATER), (4, 1, 7, NOON), (5, 1, 7, NOON)]
    )
    assert rejected == {
        (None, 1, 5, NOON, "invalid", 1): 2,
        (1, 1, 5, NOON, "duplicate", 2): 1,
        (2, 1, 5, NOON, "duplicate", 1): 1,
        (2, 1, 11, LATER, "invalid", 2): 1,
        (3, 999, 5, NOON, "duplicate", 1): 1,
        (3, 999, 6, LATER, "orphan", 1): 1,
        (3, 999, 6, LATER, "duplicate", 1): 1,
        (4, 1, None, NOON, "invalid", 1): 1,
    }


def test_reply_is_validated_against_deduplicated_parent(spark, tmp_path):
    valid_rows = [(2, 1, 1, None, "new", LATER), (4, 1, 1, 2, "reply", NOON)]
    orphans = [(1, 1, 1, 99, "new", LATER), (3, 1, 1, 1, "reply", NOON)]
    duplicates = [(1, 1, 1, None, "old", NOON), (2, 1, 1, 99, "old", NOON)]
    source = write_tables(tmp_path, movie_comments=valid_rows + orphans + duplicates)
    comments_df = open_tables(spark, source)["movie_comments"]
    accepted_df, rejected_df = validate_rows(
        MOVIE_COMMENTS, comments_df, _create_parent_tables(spark)
    )
    assert bag(accepted_df) == bag(valid_rows)
    assert bag(rejected_df) == bag(
        [
            *((*row, "orphan", 1) for row in orphans),
            *((*row, "duplicate", 1) for row in duplicates),
        ]
    )


def test_rejected_rows_and_duplicate_counts_need_no_extra_scan(spark, tmp_path):
    valid_rows = [
        (user_id, movie_id, 5, NOON)
        for user_id in range(100)
        for movie_id in range(100)
    ]
    source = write_tables(
        tmp_path, ratings=[*valid_rows, (7, 7, 5, NOON), (7, 999, 5, NOON)]
    )
    ratings_df = open_tables(spark, source)["ratings"]
    parent_tables = _create_parent_tables(spark)
    with traffic(spark) as io_metrics:
        accepted_df, rejected_df = validate_rows(RATINGS, ratings_df, parent_tables)
        assert bag(accepted_df) == bag(valid_rows)
        assert bag(rejected_df.select("verdict")) == bag([("duplicate",), ("orphan",)])
    assert io_metrics["read_rows"] < 3.5 * len(valid_rows)
