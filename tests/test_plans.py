"""Test the jobs that span all ten tables: what they write and what stays unchanged on failure."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reelyard import Store, open_tables
from reelyard.catalogue.sql import MOVIE_OVERVIEW_SQL
from reelyard.edits import removals
from reelyard.plans import jobs, rebuild
from reelyard.plans.loading import quarantine_of
from reelyard.quality.report import (
    IntegrityError,
    require_integrity,
    find_violating_rows,
)
from reelyard.quality.rules import rule_names
from reelyard.schema import TABLES
from tests import stepwise
from tests.messy import generate_messy_tables
from tests.support import (
    NOON,
    as_dicts,
    assert_matches_sql,
    bag,
    movie,
    statements,
    user,
    write_feeds,
    write_tables,
)


@pytest.fixture(scope="module")
def reloaded(spark, messy, tmp_path_factory):
    store_root = str(tmp_path_factory.mktemp("reloaded"))
    jobs.reload_tables(spark, messy, store_root)
    return open_tables(spark, store_root)


@pytest.fixture(scope="module")
def clean_rows(reloaded):
    return {name: as_dicts(name, reloaded[name].collect()) for name in TABLES}


def test_integrity_check_reports_violated_rules_and_passes_after_reload(
    spark, messy, reloaded
):
    with pytest.raises(
        IntegrityError, match="ck_ratings_score.*fk_watch_user.*pk_ratings"
    ):
        require_integrity(open_tables(spark, messy))
    require_integrity(reloaded)


def test_every_row_is_loaded_or_quarantined(reloaded, clean_rows):
    for name, input_rows in generate_messy_tables().items():
        if name in TABLES:
            rejected = Counter()
            for *row, _, copies in reloaded[quarantine_of(name)].collect():
                rejected[tuple(row)] += copies
            assert bag(clean_rows[name]) + rejected == bag(input_rows)
    assert reloaded.next_ids["genres"] == 5


def test_row_violating_multiple_rules_is_reported_once(spark, tmp_path):
    invalid_rows = [(1, 1, 5, NOON), (1, 1, 5, NOON), (7, 7, 100, NOON)]
    source = write_tables(
        tmp_path,
        users=[user(1)],
        movies=[movie(1), movie(2)],
        ratings=[*invalid_rows, (1, 2, 5, NOON)],
    )
    violations_df = find_violating_rows(
        open_tables(spark, source), "ratings", rule_names(TABLES["ratings"])
    )
    assert bag(violations_df) == bag(invalid_rows)


def test_create_schema_truncates_existing_tables(spark, messy, reloaded, target):
    Store(spark, target).draft(seed=reloaded).commit()
    data_dictionary = jobs.create_schema(spark, messy, target).collect()
    stored = open_tables(spark, target)
    assert all(
        stored[name].isEmpty() and stored.locations[name].description for name in TABLES
    )
    assert set(stored.next_ids.values()) == {1}
    assert len(data_dictionary) == 45 and all(
        column.description for column in data_dictionary
    )
    assert sum(column.max_size is not None for column in data_dictionary) == 19
    assert sum(column.is_required for column in data_dictionary) == 19 + 15
    assert ("movies", "quality", 6, "string", 4, False, "HD") in [
        row[:7] for row in data_dictionary
    ]


@pytest.mark.parametrize("job", [jobs.create_schema, jobs.reload_tables])
def test_rejects_table_with_missing_column(spark, tmp_path, job):
    pq.write_table(
        pa.table({"genre_id": [1], "label": ["x"]}), tmp_path / "genres.parquet"
    )
    with pytest.raises(ValueError, match="genres has the columns"):
        job(spark, str(tmp_path))


def test_full_load_replaces_all_tables_unless_any_row_is_invalid(
    spark, tmp_path, target
):
    row_counts = {
        "users": 5,
        "friendships": 100,
        "comments": 30,
        "ratings": 100,
        "viewings": 40,
    }
    report_df = jobs.load_database(spark, write_feeds(tmp_path), target, **row_counts)
    assert bag(report_df) == bag(
        [
            ("genres", 1, 2, 3, 0),
            ("people", 2, 1, 2, 0),
            ("users", 3, 5, 6, 0),
            ("movies", 4, 2, 3, 0),
            ("movie_genres", 5, 2, None, 0),
            ("movie_cast", 6, 1, None, 0),
            ("friendships", 7, 20, None, 0),
            ("movie_comments", 8, 30, 31, 0),
            ("ratings", 9, 10, None, 0),
            ("watch_history", 10, 40, 41, 0),
        ]
    )
    invalid_runtime_feed = [
        "tconst\ttitleType\tprimaryTitle\tstartYear\truntimeMinutes\tgenres",
        "tt1\tmovie\t\t1999\t10000\t",
    ]
    source = write_feeds(tmp_path, {"title.basics": invalid_runtime_feed})
    failures_df = jobs.load_database(spark, source, target, **row_counts).where(
        "bad_rows > 0"
    )
    assert bag(failures_df) == bag([("movies", 4, 1, 2, 1)])
    stored = open_tables(spark, target)
    assert bag(stored["movies"].select("movie_id", "title")) == bag(
        [(1, "Two"), (2, "One")]
    )
    assert stored.next_ids["watch_history"] == 41


def test_interrupted_rebuild_resumes_from_failed_stage(
    spark, messy, clean_rows, tmp_path, target, monkeypatch
):
    with pytest.raises(ValueError, match="'schema' must be run before 'edit'"):
        jobs.rebuild_database(spark, messy, target, stage="edit")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setitem(rebuild.STAGES, "edit", None)
        jobs.rebuild_database(spark, messy, target)
    overview_df = jobs.rebuild_database(spark, messy, target)

    stored = open_tables(spark, target)
    assert stored.version == len(rebuild.finished_stages(stored)) == 4
    expected = stepwise.Database(clean_rows)
    expected.run_script(generate_messy_tables()["change_log"])
    sql = (
        f"SELECT o.*, status FROM ({MOVIE_OVERVIEW_SQL}) o JOIN movies USING (movie_id)"
    )
    assert_matches_sql(
        overview_df, write_tables(tmp_path / "expected", **expected.tables), sql
    )


def _assert_replay_matches_sequential(
    spark, source, target, seed_tables, seed_rows, change_log
):
    Store(spark, target).draft(seed=seed_tables).commit()
    expected = stepwise.Database(seed_rows)
    assert bag(jobs.replay_change_log(spark, source, target, NOON)) == bag(
        expected.replay(change_log)
    )
    stored = open_tables(spark, target)
    for name in TABLES:
        assert bag(stored[name]) == bag(expected.tables[name])


def test_change_log_replay_matches_sequential_execution(
    spark, messy, target, reloaded, clean_rows
):
    change_log = generate_messy_tables()["change_log"]
    _assert_replay_matches_sequential(
        spark, messy, target, reloaded, clean_rows, change_log
    )
    require_integrity(open_tables(spark, target))


def test_replay_respects_dependencies_between_deletes(spark, tmp_path, target):
    operations = [
        (1, "purge_title", {"imdb_id": "tt2"}),
        (1, "purge_title", {"imdb_id": "tt1"}),
        (1, "delete_comment", {"comment_id": 1}),
        (1, "delete_comment", {"comment_id": 2}),
        (1, "add_movie", {"imdb_id": "tt2", "title": "Remake", "genre_ref": "1"}),
        (1, "add_genre", {"tag": "Heist"}),
    ]
    input_tables = dict.fromkeys(TABLES, ()) | {
        "users": [user(1)],
        "movies": [movie(1), movie(2)],
        "people": [(1, "tt2", "Ann", None)],
        "movie_cast": [(1, 1, "actor")],
        "movie_comments": [(1, 1, 1, None, "top", NOON), (2, 1, 1, 1, "reply", NOON)],
        "change_log": statements(*operations * 5, (1, "commit")),
    }
    source = write_tables(tmp_path / "given", **input_tables)
    rows = {name: as_dicts(name, table) for name, table in input_tables.items()}
    seed_tables = open_tables(spark, source)
    _assert_replay_matches_sequential(
        spark, source, target, seed_tables, rows, rows["change_log"]
    )
    assert bag(open_tables(spark, target)["movies"][["movie_id", "title"]]) == bag(
        [(4, "Remake")]
    )


def test_deep_thread_is_deleted_bottom_up_in_few_iterations(
    spark, tmp_path, monkeypatch
):
    rng = Random(4)
    parents = {n: n - 1 or None for n in range(1, 501)} | {1001: None}
    parents |= {n: rng.randint(1, 500) for n in range(501, 540)}
    parents |= {n: rng.randrange(max(n - 3, 1001), n) for n in range(1002, 1040)}
    delete_order = [*range(539, 0, -1), *rng.choices(range(1001, 1040), k=300)]
    for _ in range(100):
        delete_order.insert(rng.randrange(len(delete_order)), rng.randint(1, 500))
    change_log = statements(
        *((1, "delete_comment", {"comment_id": n}) for n in delete_order)
    )
    comments = [(n, 1, 1, parent, "c", NOON) for n, parent in parents.items()]
    tables = open_tables(
        spark, write_tables(tmp_path, movie_comments=comments, change_log=change_log)
    )

    expected = {}
    for position, n in enumerate(delete_order, start=1):
        if n in parents and n not in parents.values():
            expected[n] = position
            del parents[n]
    original_fn, calls = removals._settle_chains, []
    monkeypatch.setattr(
        removals, "_settle_chains", lambda *args: calls.append(1) or original_fn(*args)
    )
    removals_df = removals.resolve_comment_removals(
        tables["movie_comments"], tables["change_log"]
    )
    assert dict(removals_df.collect()) == expected and 1 in expected and len(calls) <= 5
