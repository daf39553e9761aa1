"""Test that edits to a bucketed store match an unbucketed one and rewrite few partitions."""

from datetime import timedelta

import pytest

from reelyard import Store, open_tables
from reelyard.edits import changes, jobs
from reelyard.edits.changes import Changes
from reelyard.edits.ratings import merge_latest_ratings, upsert_ratings
from reelyard.layout import arrangements, grouped, movies, title_search
from reelyard.operators.frames import literal_frame
from reelyard.quality.report import IntegrityError
from reelyard.schema import RATINGS
from tests.support import (
    NOON,
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    final_plan,
    movie,
    settings,
    statements,
    user,
    write_tables,
)

LATER = NOON + timedelta(days=1)
DELETED_USER_ID = 30
RATING_ROWS = [(u, m, 5, NOON) for u in range(2) for m in range(40)] + [
    (DELETED_USER_ID, 7, 5, NOON)
]
WATCH_HISTORY_ROWS = [(n, n % 40, 1, NOON, 60) for n in range(80)]
COMMENT_ROWS = [(n, n, 1, None, "top", NOON) for n in range(40)]
REPLY_ROWS = [
    (50, 3, DELETED_USER_ID, 3, "reply", NOON),
    (51, 3, 2, 50, "its reply", NOON),
]
FRIENDSHIP_ROWS = [
    (a, b, "accepted", NOON)
    for a, b in ((1, 2), (1, DELETED_USER_ID), (DELETED_USER_ID, 2))
]


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("audience"),
        users=[
            (*user(n)[:5], "N" if n == DELETED_USER_ID else "Y", NOON)
            for n in range(40)
        ],
        movies=map(movie, range(40)),
        friendships=FRIENDSHIP_ROWS,
        movie_comments=COMMENT_ROWS + REPLY_ROWS,
        ratings=RATING_ROWS,
        watch_history=WATCH_HISTORY_ROWS,
        change_log=statements(
            (1, "set_status", {"title": "M3", "status": None}), (1, "commit")
        ),
    )


@pytest.fixture(scope="module")
def before(spark, source):
    draft = Store(spark).draft(seed=open_tables(spark, source))
    grouped.store_grouped(draft, draft)
    return draft.commit()


@pytest.fixture
def store(spark, before, target):
    Store(spark, target).draft(seed=before).commit()
    return Store(spark, target)


def _count_partition_changes(before, after, name):
    """Return a table's (removed, added) partition counts, asserting its bucketing is unchanged."""
    assert grouped.get_grouping(after, name) == grouped.get_grouping(before, name)
    old_dirs, new_dirs = (
        set(snapshot.locations[name].folders) for snapshot in (before, after)
    )
    return len(old_dirs - new_dirs), len(new_dirs - old_dirs)


def test_key_update_moves_row_to_new_bucket(spark, before, store):
    savepoint = Changes.begin(store).update(
        "ratings", f"user_id = {DELETED_USER_ID}", {"movie_id": 8}
    )
    uncommitted = savepoint.delete("ratings", "user_id <> 1")
    assert uncommitted.tables["ratings"].count() == 40
    after = savepoint.update(
        "ratings", f"user_id = {DELETED_USER_ID}", {"score": 9}
    ).commit()
    assert bag(after["ratings"]) == bag(
        [*RATING_ROWS[:-1], (DELETED_USER_ID, 8, 9, NOON)]
    )
    assert _count_partition_changes(before, after, "ratings") == (1, 2)
    counts_df = grouped.summarise(
        after, "ratings", lambda df: df.groupBy("movie_id").count()
    )
    assert "Exchange" not in final_plan(counts_df)
    assert bag(counts_df) == bag((m, 3 if m == 8 else 2) for m in range(40))


def test_delete_rewrites_one_partition_and_id_is_not_reused(spark, before, store):
    keys_df = literal_frame(spark, [(79,), (None,), (500,)], "watch_id bigint")
    after = Changes.begin(store).delete_matching("watch_history", keys_df).commit()
    assert bag(after["watch_history"]) == bag(WATCH_HISTORY_ROWS[:-1])
    assert _count_partition_changes(before, after, "watch_history") == (1, 1)
    assert after.next_ids["watch_history"] == 80


def test_delete_violating_foreign_key_is_not_committed(store):
    with pytest.raises(IntegrityError, match="fk_comments_parent"):
        Changes.begin(store).delete("movie_comments", "comment_id = 50").commit()
    assert store.latest().version == 1


def test_child_tables_are_checked_only_when_parent_key_may_be_removed(
    store, monkeypatch
):
    checked_tables = []
    monkeypatch.setattr(
        changes, "require_integrity", lambda _, names: checked_tables.append(names)
    )
    Changes.begin(store).update("people", "true", {"birth_year": 1990}).commit()
    Changes.begin(store).update("people", "true", {"person_id": 9}).commit()
    assert checked_tables == [["people"], ["people", "movie_cast"]]


@pytest.mark.parametrize("changed", [{}, NO_COALESCE_OR_BROADCAST_CONF])
def test_erasing_one_user_rewrites_one_partition_per_table(
    spark, before, store, changed
):
    with settings(spark, changed):
        jobs.erase_inactive_users(spark, store.root, store.root)
    after = store.latest()
    assert [
        _count_partition_changes(before, after, name) for name in grouped.GROUPINGS
    ] == [(1, 1)] * 3
    assert bag(after["ratings"]) == bag(RATING_ROWS[:-1])
    assert bag(after["watch_history"]) == bag(
        row for row in WATCH_HISTORY_ROWS if row[1] != DELETED_USER_ID
    )
    assert bag(after["movie_comments"]) == bag(
        [*COMMENT_ROWS, (51, 3, 2, None, "its reply", NOON)]
    )
    assert (
        bag(after["friendships"]) == bag(FRIENDSHIP_ROWS[:1])
        and after["users"].count() == 39
    )


def test_upsert_appends_new_ratings_and_rewrites_only_updated_partitions(
    spark, before, store
):
    batch_df = literal_frame(spark, [(0, 7, 9, LATER), (5, 8, 2, NOON)], RATINGS.ddl())
    expected_df = merge_latest_ratings(before["ratings"], batch_df)
    assert bag(upsert_ratings(store, batch_df)) == bag(expected_df)
    assert bag(store.latest()["ratings"]) == bag(expected_df.drop("outcome"))
    assert _count_partition_changes(before, store.latest(), "ratings") == (1, 2)


@pytest.mark.parametrize("user_id", [1, None])
def test_upsert_deduplicates_existing_rows(spark, target, user_id):
    rows = [(user_id, 1, 3, NOON), (user_id, 1, 4, LATER), (1, 2, 5, NOON)]
    draft = Store(spark, target).draft()
    grouped.store_grouped(
        draft, {"ratings": literal_frame(spark, rows, RATINGS.ddl())}, ["ratings"]
    )
    draft.commit()
    upsert_ratings(draft.store, literal_frame(spark, [(2, 9, 6, NOON)], RATINGS.ddl()))
    after = draft.store.latest()
    assert bag(after["ratings"]) == bag([*rows[1:], (2, 9, 6, NOON)])
    assert grouped.get_grouping(after, "ratings")


def test_status_update_does_not_rebuild_search_index(spark, source, store):
    draft = store.draft()
    arrangements.write_missing_layouts(draft, [title_search.FRAGMENTS, movies.BY_CODES])
    before_update = draft.commit()
    jobs.update_status_by_title(spark, source, store.root)
    after = store.latest()
    assert all(
        after.locations[name] == before_update.locations[name]
        for name in title_search.SEARCH_DATA
    )
    assert bag(after[movies.BY_CODES].where("status IS NULL")[["movie_id"]]) == bag(
        [(3,)]
    )
