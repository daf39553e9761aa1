"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelyard import Store, open_tables
from reelyard.sources.store import Draft, Tables
from reelyard.streaming import jobs, sql
from reelyard.upkeep import jobs as upkeep
from tests.messy import generate_messy_tables
from tests.support import (
    NOON,
    assert_matches_sql,
    bag,
    movie,
    statements,
    user,
    write_file,
    write_tables,
)

STREAMING_JOB_SOURCES = {
    "stream_load_viewings": ["watch_history"],
    "stream_daily_viewing": ["watch_history"],
    "stream_viewing_sessions": ["watch_history"],
    "stream_movie_scores": ["ratings"],
    "stream_ratings_after_viewing": ["watch_history", "ratings"],
    "stream_movie_changes": ["change_log"],
}


def _write_stream_file(source_dir, name, file_index, rows):
    """Atomically add an input file, offsetting its mtime so that files arrive in index order."""
    path = source_dir / f"{name}.parquet" / "_unfinished"
    write_file(path, name, rows)
    mtime = path.stat().st_mtime + file_index
    os.utime(path, (mtime, mtime))
    path.rename(path.with_name(f"{file_index}.parquet"))


def _get_batch_rows(rows, batch_index):
    batch_size = len(rows) // 3 + 1
    return rows[batch_index * batch_size : (batch_index + 1) * batch_size]


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_recovers_from_failure_between_commit_and_checkpoint(
    spark, messy, tmp_path, target, monkeypatch, name
):
    job = getattr(jobs, name)
    source_tables = generate_messy_tables()
    source_dir = tmp_path / "arriving"
    first_batch = {
        table: _get_batch_rows(source_tables[table], 0)
        for table in STREAMING_JOB_SOURCES[name]
    }
    source = write_tables(source_dir, **(source_tables | first_batch))
    job(spark, source, target)
    for batch_index in (1, 2):
        for table in STREAMING_JOB_SOURCES[name]:
            _write_stream_file(
                source_dir,
                table,
                batch_index,
                _get_batch_rows(source_tables[table], batch_index),
            )

    original_publish = Store.publish

    def publish_then_fail(store, tables):
        original_publish(store, tables)
        raise RuntimeError("stopped before Spark could record the batch")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Store, "publish", publish_then_fail)
        job(spark, source, target, files_per_batch=1)
    result_df = job(spark, source, target, files_per_batch=1)
    assert_matches_sql(result_df, messy, getattr(sql, f"{name.upper()}_SQL"))


def test_late_out_of_order_statement_raises(spark, tmp_path, target):
    change_log = statements((1, "purge_title", {"imdb_id": "tt1"}), (1, "commit"))
    source = write_tables(tmp_path / "arriving", change_log=change_log[1:])
    jobs.stream_movie_changes(spark, source, target)
    _write_stream_file(tmp_path / "arriving", "change_log", 1, change_log[:1])
    with pytest.raises(Exception, match="Statement 1 arrived after statement 2"):
        jobs.stream_movie_changes(spark, source, target, files_per_batch=1)


def test_backlog_is_applied_in_log_order_regardless_of_mtime(spark, messy, tmp_path):
    source_tables = generate_messy_tables()
    source_dir = tmp_path / "arriving"
    change_log = sorted(
        source_tables["change_log"], key=lambda statement: statement["change_id"]
    )
    source = write_tables(
        source_dir, **(source_tables | {"change_log": _get_batch_rows(change_log, 1)})
    )
    _write_stream_file(source_dir, "change_log", 1, _get_batch_rows(change_log, 2))
    _write_stream_file(source_dir, "change_log", 2, _get_batch_rows(change_log, 0))
    result_df = jobs.stream_movie_changes(spark, source, files_per_batch=1)
    assert_matches_sql(result_df, messy, sql.STREAM_MOVIE_CHANGES_SQL)


@pytest.mark.parametrize("name", ["stream_movie_scores", "stream_movie_changes"])
def test_small_batch_reads_few_partitions_and_rewrites_none(
    spark, tmp_path, target, monkeypatch, name
):
    edits = [(n, "purge_title", {"imdb_id": f"tt{n}"}) for n in range(60)]
    change_log = statements(
        *(statement for edit in edits for statement in (edit, (edit[0], "commit")))
    )
    ratings = [(1, n, 5, NOON) for n in range(200)]
    source_dir = tmp_path / "arriving"
    job = getattr(jobs, name)
    movies = map(movie, range(200))
    source = write_tables(
        source_dir, movies=movies, ratings=ratings, change_log=change_log[:-2]
    )
    job(spark, source, target, section_rows=16)
    _write_stream_file(source_dir, "ratings", 1, [(1, 59, 9, NOON)])
    _write_stream_file(source_dir, "change_log", 1, change_log[-2:])

    def get_folders():
        return {
            f
            for location in open_tables(spark, target).locations.values()
            for f in location.folders
        }

    def read_and_record(draft, table, wanted, on_scan=None):
        scanned_folders.update(wanted)
        return Tables.revised(draft, table, wanted, on_scan)

    initial_folders = get_folders()
    scanned_folders = set()
    original_commit = Draft.commit
    monkeypatch.setattr(Draft, "revised", read_and_record)
    monkeypatch.setattr(
        Draft, "commit", lambda draft: monkeypatch.undo() or original_commit(draft)
    )
    changed_rows = bag(job(spark, source, target).where("movie_id = 59"))
    assert changed_rows == bag(
        [(59, 1, 9.0, NOON)] if name == "stream_movie_scores" else []
    )
    assert 0 < len(initial_folders & scanned_folders) <= len(initial_folders) / 5
    assert all(
        "/open_statements/" in folder for folder in initial_folders - get_folders()
    )


def test_daily_partitioning_and_compaction_preserve_results(
    spark, messy, tmp_path, target
):
    viewings = generate_messy_tables()["watch_history"]
    source = write_tables(
        tmp_path / "arriving", watch_history=_get_batch_rows(viewings, 0)
    )
    _write_stream_file(
        tmp_path / "arriving", "watch_history", 1, _get_batch_rows(viewings, 1)
    )
    jobs.stream_viewing_sessions(spark, source, target, files_per_batch=1, period="day")
    uncompacted_df = upkeep.list_tables(spark, target)
    compacted_df = upkeep.compact_store(spark, target)
    assert sum(r.folders for r in compacted_df.collect()) < sum(
        r.folders for r in uncompacted_df.collect()
    )

    _write_stream_file(
        tmp_path / "arriving", "watch_history", 2, _get_batch_rows(viewings, 2)
    )
    with pytest.raises(Exception, match="already cut by day"):
        jobs.stream_viewing_sessions(spark, source, target)
    result_df = jobs.stream_viewing_sessions(spark, source, target, period="day")
    assert_matches_sql(result_df, messy, sql.STREAM_VIEWING_SESSIONS_SQL)


def test_stream_deduplicates_against_bulk_loaded_viewings(spark, tmp_path, target):
    viewings = [(n, 1, 1, NOON, 60) for n in range(3)]
    bulk_source = write_tables(tmp_path / "bulk", watch_history=viewings[:2])
    Store(spark, target).put(
        "watch_history", open_tables(spark, bulk_source)["watch_history"]
    )
    source = write_tables(
        tmp_path / "arriving",
        users=[user(1)],
        movies=[movie(1)],
        watch_history=viewings[1:],
    )
    jobs.stream_load_viewings(spark, source, target)
    assert bag(open_tables(spark, target)["watch_history"]) == bag(viewings)


def test_running_stream_picks_up_new_files(spark, tmp_path, target):
    source = write_tables(tmp_path / "arriving", ratings=[(1, 1, 2, NOON)])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while Store(spark, target).latest().version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_movie_scores, spark, source, target, every_seconds=1
        )
        try:
            wait_for_version(1)
            _write_stream_file(
                tmp_path / "arriving", "ratings", 1, [(1, 1, 9, NOON), (2, 1, 4, NOON)]
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert bag(future.result()) == bag([(1, 2, 6.5, NOON)])


def test_stream_catches_up_after_checkpoint_loss(spark, tmp_path, target):
    source = write_tables(tmp_path / "arriving", watch_history=[(1, 1, 1, NOON, 60)])
    jobs.stream_daily_viewing(spark, source, target)
    target_copy = shutil.copytree(
        target, f"{target}-copy", ignore=shutil.ignore_patterns("_streams")
    )
    _write_stream_file(tmp_path / "arriving", "watch_history", 1, [(2, 1, 1, NOON, 5)])
    assert bag(jobs.stream_daily_viewing(spark, source, target_copy)) == bag(
        [(NOON.date(), 1, 2, 65)]
    )
