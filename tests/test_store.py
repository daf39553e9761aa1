"""Tests for atomic commits and versioning in the store."""

import shutil
from types import SimpleNamespace

import pytest

from reelyard import Store, open_tables
from reelyard.operators.frames import literal_frame
from reelyard.sources.scratch import ensure_checkpoint_dir
from reelyard.upkeep import jobs as upkeep
from tests.support import bag, write_tables


def _create_genres_df(spark, *ids):
    return literal_frame(
        spark, [(n, f"g{n}") for n in ids], "genre_id bigint, name string"
    )


def _ids(tables):
    return sorted(row.genre_id for row in tables["genres"].collect())


def test_only_commits_are_visible_and_old_versions_stay_readable(spark, target):
    store = Store(spark, target)
    for n in (1, 2, 3):
        draft = store.draft()
        assert draft.append("genres", _create_genres_df(spark, n)) == 1
        draft.commit()
    uncommitted_draft = store.draft()
    uncommitted_draft.replace("genres", _create_genres_df(spark, 9))
    assert _ids(uncommitted_draft) == [9]
    assert _ids(open_tables(spark, target)) == [1, 2, 3]
    assert _ids(store.at(2)) == [1, 2]


def test_resolves_latest_version_across_many_commits(spark, target):
    store = Store(spark, target)
    assert [store.draft().commit().version for _ in range(12)] == list(range(1, 13))


def test_second_concurrent_commit_fails(spark, target):
    first = Store(spark, target).draft()
    second = Store(spark, target).draft()
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()


def test_modified_table_is_independent_of_source_and_store_path(
    spark, tmp_path, target
):
    source = write_tables(tmp_path / "given", genres=[(1, "g1")])
    draft = Store(spark, target).draft(seed=open_tables(spark, source))
    draft.append("genres", _create_genres_df(spark, 2))
    draft.commit()
    write_tables(tmp_path / "given", genres=[(7, "g7")])
    copied_tables = open_tables(spark, shutil.copytree(target, str(tmp_path / "copy")))
    assert bag(copied_tables["genres"]) == bag([(1, "g1"), (2, "g2")])
    assert all("/copy/" in path for path in copied_tables["genres"].inputFiles())


def test_rejects_write_with_missing_column(spark, target):
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        Store(spark, target).draft().replace(
            "genres", _create_genres_df(spark, 1).drop("name")
        )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_compares_versions_and_lists_unused_folders(spark, target):
    store = Store(spark, target)
    for ids in ((1, 2, 2), (2, 3)):
        draft = store.draft()
        draft.replace("genres", _create_genres_df(spark, *ids))
        draft.commit()
    assert ("genres", 3, 2, 1, 2, 0) in bag(upkeep.compare_versions(spark, target))
    reverse_diff_df = upkeep.compare_versions(spark, target, since=2, until=1)
    assert ("genres", 2, 3, 2, 1, 0) in bag(reverse_diff_df)
    assert ("genres", 0, 2, 2, 0, 0) in bag(
        upkeep.compare_versions(spark, target, since=0)
    )
    first_version_folders = store.at(1).locations["genres"].folders
    assert bag(upkeep.unused_folders(spark, target)) == bag([first_version_folders])
    assert upkeep.unused_folders(spark, target, keep_versions=2).isEmpty()


def test_copy_is_dropped_when_base_table_changes(spark, target):
    draft = Store(spark, target).draft()
    draft.replace("genres_again", _create_genres_df(spark, 1), copy_of="genres")
    assert "genres_again" in draft.commit()
    draft = Store(spark, target).draft()
    draft.append("genres", _create_genres_df(spark, 2))
    assert list(draft.commit()) == ["genres"]
