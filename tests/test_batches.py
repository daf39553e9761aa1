"""Test that small changes rewrite few bucketed partitions and batches apply exactly once."""

from datetime import timedelta

import pytest

from reelyard import Store, open_tables
from reelyard.edits.jobs import delete_comments
from reelyard.layout import grouped, pieces
from reelyard.operators.forests import resolve_roots
from reelyard.operators.frames import literal_frame
from reelyard.operators.lineage import save
from reelyard.quality.report import count_violations_by_rule
from reelyard.quality.screening import validate_rows
from reelyard.schema import RATINGS
from reelyard.upkeep import batches, jobs
from tests.support import (
    NOON,
    bag,
    final_plan,
    movie,
    statements,
    traffic,
    user,
    write_file,
    write_tables,
)

LATER = NOON + timedelta(days=1)
RATING_ROWS = [(u, m, 5, NOON) for u in range(3) for m in range(40)]


def _create_ratings_df(spark, rows):
    return literal_frame(spark, rows, RATINGS.ddl())


def _create_bucketed_ratings(spark, target):
    draft = Store(spark, target).draft()
    grouped.store_grouped(
        draft, {"ratings": _create_ratings_df(spark, RATING_ROWS)}, ["ratings"]
    )
    return draft


def _count_partition_changes(before, after, name):
    """Return the number of partitions removed from and added to a table."""
    old_folders, new_folders = (
        set(snapshot.locations[name].folders) for snapshot in (before, after)
    )
    return len(old_folders - new_folders), len(new_folders - old_folders)


def _count_rows_per_key(tables, name):
    key = grouped.get_grouping(tables, name).key
    return grouped.summarise(tables, name, lambda df: df.groupBy(key).count())


def test_batches_enforce_constraints_and_preserve_unaffected_files(
    spark, tmp_path, target, monkeypatch
):
    first_source = write_tables(
        tmp_path / "first",
        users=map(user, range(3)),
        movies=[*map(movie, range(40)), movie(50, runtime_min=0)],
        movie_comments=[(n, n, 1, None, "top", NOON) for n in range(40)],
        ratings=RATING_ROWS[:-1],
        watch_history=[(n, n % 3, 7, NOON, 60) for n in range(9)],
    )
    assert jobs.apply_batch(spark, first_source, target).count() == 40
    store = Store(spark, target)
    second_source = tmp_path / "second"
    incoming_rows = {
        "ratings": [
            (0, 7, 9, LATER),
            (2, 39, 1, NOON),
            (2, 39, 8, LATER),
            (1, 50, 5, NOON),
        ],
        "watch_history": [
            (8, 0, 39, LATER, 1),
            (9, 0, 7, LATER, -1),
            *[(20, 1, 7, LATER, 5)] * 2,
        ],
        "movie_comments": [
            (41, 39, 1, 5, "answers a stored comment", LATER),
            (42, 39, 1, 41, "answers a new one", LATER),
            (43, 39, 1, 99, "answers none", LATER),
            (6, 39, 1, None, "repeats an id", LATER),
        ],
        "change_log": statements(
            (1, "delete_comment", {"comment_id": 5}),
            (1, "delete_comment", {"comment_id": 7}),
            (1, "set_status", {"title": "M3", "status": None}),
            (1, "set_status", {"title": "M4", "status": "available"}),
            (1, "commit"),
        ),
    }
    for name, rows in incoming_rows.items():
        write_file(second_source / f"{name}.parquet", name, rows)
    before = store.latest()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(batches, "_apply_edits", lambda *_: 1 / 0)
        jobs.apply_batch(spark, str(second_source), target, batch_no=5)
    assert store.latest().version == before.version

    expected_stats = [
        (3, None, 0, 1, 5.0),
        (7, "available", 10, 0, 5.0),
        (39, "available", 0, 3, 6.0),
    ]
    for _ in range(2):
        stats_df = jobs.apply_batch(spark, str(second_source), target, batch_no=5)
        assert bag(stats_df) == bag((5, *row) for row in expected_stats)
    with pytest.raises(ValueError, match="arrived after batch 5"):
        jobs.apply_batch(spark, str(second_source), target, batch_no=4)

    after = store.latest()
    table_names = ("movies", *grouped.GROUPINGS)
    assert after.version == before.version + 1 and not count_violations_by_rule(
        after, table_names
    )
    assert [_count_partition_changes(before, after, name) for name in table_names] == [
        (1, 1),
        (0, 1),
        (1, 2),
        (0, 1),
    ]
    assert (after.next_ids["watch_history"], after.next_ids["movie_comments"]) == (
        21,
        43,
    )
    rejection_reasons = {
        "ratings": ["duplicate", "duplicate", "orphan"],
        "watch_history": ["duplicate", "duplicate", "invalid"],
        "movie_comments": ["duplicate", "orphan"],
    }
    for name, expected in rejection_reasons.items():
        rejected_df = after[batches.batch_quarantine_of(name)]["batch_no", "verdict"]
        assert bag(rejected_df) == bag((5, reason) for reason in expected)
        assert "Exchange" not in final_plan(_count_rows_per_key(after, name))


def test_batch_filtered_from_large_feed_scans_feed_once(spark, tmp_path, target):
    parent_tables = {"users": map(user, range(3)), "movies": map(movie, range(2))}
    first_source = write_tables(
        tmp_path / "first", **parent_tables, ratings=[(0, 0, 5, NOON)]
    )
    store = Store(spark, target)
    input_tables = open_tables(spark, first_source)
    batches.initialize_store(store, input_tables)
    batches.apply_batch(store, 1, {"ratings": input_tables["ratings"]})
    old_rows = [(n, 0, 1, NOON) for n in range(10_000)]
    new_rows = [
        (0, 0, 9, LATER),
        *[(1, 0, 7, LATER), (None, 1, 7, LATER)] * 2,
        (1, 9, 7, LATER),
    ]
    feed_df = open_tables(
        spark, write_tables(tmp_path / "feed", ratings=old_rows + new_rows)
    )["ratings"]
    with traffic(spark) as metrics:
        batch_df = feed_df.where(f"rated_at > TIMESTAMP_NTZ '{NOON}'")
        batches.apply_batch(store, 2, {"ratings": batch_df})
    assert metrics["read_rows"] < 1.5 * len(old_rows)

    after = batches.apply_batch(store, 3, {"ratings": feed_df.where("score = 2")})
    assert bag(after["ratings"]) == bag([(0, 0, 5, NOON), (1, 0, 7, LATER)])
    stats_df = after[batches.FIGURES]["batch_no", "movie_id", "avg_score"]
    assert bag(stats_df) == bag([(1, 0, 5.0), (2, 0, 6.0)])
    rejected_df = after[batches.batch_quarantine_of("ratings")][
        "user_id", "verdict", "copies"
    ]
    assert bag(rejected_df) == bag(
        [
            (0, "duplicate", 1),
            (1, "duplicate", 1),
            (1, "orphan", 1),
            *[(None, "invalid", 1)] * 2,
        ]
    )


def test_deleting_one_comment_rewrites_one_partition(spark, tmp_path, target):
    comments = [(n, n % 50, 1, None, "top", NOON) for n in range(200)]
    change_log = statements((1, "delete_comment", {"comment_id": 199}), (1, "commit"))
    source = write_tables(
        tmp_path / "given", movie_comments=comments, change_log=change_log
    )
    draft = Store(spark, target).draft()
    grouped.store_grouped(draft, open_tables(spark, source), ["movie_comments"])
    before = draft.commit()
    delete_comments(spark, source, target)
    after = open_tables(spark, target)
    assert _count_partition_changes(before, after, "movie_comments") == (1, 1)
    assert bag(after["movie_comments"]) == bag(comments[:-1])
    assert "Exchange" not in final_plan(_count_rows_per_key(after, "movie_comments"))
    replaced_folders = grouped.get_matching_folders(
        before, "movie_comments", spark.sql("SELECT 49 AS movie_id")
    )
    assert bag(jobs.unused_folders(spark, target)) == bag([replaced_folders])


def test_small_partitions_are_compacted_without_rewriting_initial_ones(
    spark, target, monkeypatch
):
    monkeypatch.setattr(pieces, "MOST_PIECES", 3)
    draft = _create_bucketed_ratings(spark, target)
    new_rows = [(u, 7, 1, NOON) for u in range(10, 14)]
    initial_folders = set(draft.locations["ratings"].folders)
    changed_counts = []
    for row in new_rows:
        pieces.change_rows(draft, "ratings", _create_ratings_df(spark, [row]))
        changed_counts.append(
            len(set(draft.locations["ratings"].folders) ^ initial_folders)
        )
    assert changed_counts == [1, 2, 1, 2]
    draft.commit()
    assert jobs.compact_store(spark, target).first().folders == len(initial_folders)
    assert bag(open_tables(spark, target)["ratings"]) == bag(RATING_ROWS + new_rows)


def test_new_hot_key_is_moved_out_of_its_bucket(spark, target, monkeypatch):
    monkeypatch.setattr(grouped, "ROWS_PER_BUCKET", 50)
    draft = _create_bucketed_ratings(spark, target)
    new_rows = [(u, 7, 1, NOON) for u in range(10, 110)]
    pieces.change_rows(draft, "ratings", _create_ratings_df(spark, new_rows))
    assert draft.locations["ratings"].hot_keys == (7,)
    delete_keys = save(
        literal_frame(spark, [(0, 7), (0, 8), (99, 99)], "user_id long, movie_id long")
    )
    pieces.change_rows(
        draft, "ratings", _create_ratings_df(spark, [(0, 7, 9, LATER)]), delete_keys
    )
    stored = draft.commit()
    assert bag(_count_rows_per_key(stored, "ratings")) == bag(
        (m, {7: 103, 8: 2}.get(m, 3)) for m in range(40)
    )
    hot_key_folders = grouped.get_matching_folders(
        stored, "ratings", spark.sql("SELECT 7 AS movie_id")
    )
    assert bag(stored.read("ratings", hot_key_folders)[["movie_id"]]) == {(7,): 103}


def test_validating_small_batch_does_not_collect_large_parent_tables(spark):
    parent_ids = save(spark.range(500_000))
    ratings_df = _create_ratings_df(
        spark, [(1, 2, 5, NOON), (1, 500_000, 5, NOON), (500_001, 2, 5, NOON)]
    )
    with traffic(spark) as metrics:
        valid_df, rejected_df = validate_rows(
            RATINGS, ratings_df, {"users": parent_ids, "movies": parent_ids}
        )
        assert bag(valid_df) == bag([(1, 2, 5, NOON)])
        assert bag(rejected_df.select("verdict")) == {("orphan",): 2}
    assert metrics["collected_bytes"] < parent_ids.bytes / 2


def test_resolving_roots_does_not_collect_large_reply_table(spark):
    replies_df = spark.range(300_000).selectExpr(
        "id AS node", "IF(id % 10 > 0, id - 1, NULL) parent"
    )
    edges = save(replies_df, as_table=True)
    with traffic(spark) as metrics:
        roots_df = resolve_roots(edges.rows)
        assert (
            roots_df.where("depth = node % 10 AND root = node - depth").count()
            == edges.count
        )
    assert metrics["collected_bytes"] < edges.bytes / 2
