"""Test the stored results of edit jobs against sequential execution of the same statements."""

from collections import Counter

import pytest

from reelyard import Store, open_tables
from reelyard.edits import jobs, sql, statements
from reelyard.edits.defaults import with_defaults
from reelyard.edits.script import EDITED_TABLES
from reelyard.operators import windows
from reelyard.schema import TABLES
from reelyard.sources.store import Draft
from tests import stepwise, support
from tests.messy import generate_messy_tables
from tests.support import NOON, assert_matches_sql, bag, movie, write_tables


def test_chunking_long_transactions_preserves_result(spark, messy, monkeypatch):
    for module in (statements, windows):
        monkeypatch.setattr(module, "STRETCH_ROWS", 3)
    assert_matches_sql(
        jobs.committed_changes(spark, messy), messy, sql.COMMITTED_CHANGES_SQL
    )


def test_edit_script_matches_sequential_execution(spark, messy, target):
    input_tables = generate_messy_tables()
    reference_db = stepwise.Database(input_tables)
    reference_db.run_script(input_tables["change_log"])

    report_df = jobs.run_edit_script(spark, messy, target, now=NOON)
    counts_by_table = {row.table_name: row for row in report_df.collect()}
    stored = open_tables(spark, target)
    for name in EDITED_TABLES:
        assert bag(stored[name]) == bag(reference_db.tables[name])
        key_columns = TABLES[name].key
        before, after = (
            Counter(
                tuple(row[column] for column in key_columns) for row in tables[name]
            )
            for tables in (input_tables, reference_db.tables)
        )
        assert before != after
        row = counts_by_table[name]
        assert (row.rows_before, row.rows_after) == (before.total(), after.total())
        assert row.rows_deleted == (before - after).total()
        assert row.rows_inserted == (after - before).total()
    reasons = {row.reason for row in stored["refused_statements"].collect()}
    assert reasons == set(
        "invalid bad_number missing_genre duplicate blocked not_found".split()
    )


def test_failed_run_loses_no_data_and_reruns_apply_only_new_commits(
    spark, tmp_path, target, monkeypatch
):
    add_movie_args = {
        "imdb_id": "tt9",
        "title": "Again",
        "genre_ref": "2",
        "person_name": "Ann",
    }
    change_log = support.statements(
        (1, "purge_title", {"imdb_id": "tt9"}),
        (2, "add_genre", {"tag": "Late"}),
        (1, "add_movie", add_movie_args),
        (1, "set_status", {"title": "Again", "status": "archived"}),
        (1, "savepoint", {"tag": "after_movie"}),
        (1, "add_genre", {"tag": "Mistake"}),
        (1, "rollback_to", {"tag": "after_movie"}),
        (1, "commit"),
        (2, "commit"),
    )
    tables = {"movies": [movie(9)], "genres": [(2, "Heist")]}
    source = write_tables(tmp_path / "given", change_log=change_log[:-1], **tables)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Draft, "commit")
        jobs.run_edit_script(spark, source, target)
    assert not Store(spark, target).latest()

    assert ("movies", 1, 1, 1, 1, 1) in bag(jobs.run_edit_script(spark, source, target))
    jobs.run_edit_script(
        spark, write_tables(tmp_path / "later", change_log=change_log, **tables), target
    )
    stored = open_tables(spark, target)
    assert bag(stored["movies"][["movie_id", "quality", "status"]]) == bag(
        [(10, "HD", "archived")]
    )
    assert bag(stored["movie_cast"]) == bag([(10, 1, "actor")])
    assert bag(stored["genres"]) == bag([(2, "Heist"), (3, "Late")])
    assert stored.next_ids["movies"] == 11


def test_ratings_upsert_is_idempotent(spark, tmp_path, target):
    later = NOON.replace(hour=13)
    ratings = [(1, 1, 9, NOON), (1, 1, 2, later), (1, 1, 3, later), (1, 2, None, NOON)]
    source = write_tables(tmp_path / "given", ratings=ratings)
    assert bag(jobs.merge_ratings(spark, source, target)) == bag(
        [(1, 1, 3, later, "inserted")]
    )
    assert bag(open_tables(spark, target)["refused_ratings"]) == bag(ratings[-1:])
    assert bag(jobs.merge_ratings(spark, source, target)) == bag(
        [(1, 1, 3, later, "updated")]
    )
    assert bag(open_tables(spark, target)["refused_ratings"]) == bag(ratings[-1:])


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark):
    applied_defaults = {
        f"{name}.{column}": value
        for name, table in TABLES.items()
        for column, value in with_defaults(spark.range(1), table, NOON)
        .first()
        .asDict()
        .items()
        if value is not None
    }
    assert applied_defaults == {
        "users.is_active": "Y",
        "users.created_at": NOON,
        "movies.quality": "HD",
        "movies.status": "available",
        "movies.added_at": NOON,
        "friendships.status": "pending",
        "friendships.requested_at": NOON,
        "movie_comments.created_at": NOON,
        "ratings.rated_at": NOON,
        "watch_history.watched_at": NOON,
    }
    explicit_null_df = spark.sql("SELECT CAST(NULL AS STRING) AS status")
    assert (
        with_defaults(explicit_null_df, TABLES["movies"], NOON).first().status is None
    )
