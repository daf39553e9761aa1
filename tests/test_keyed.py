"""Test that keyed writes scale with change size and are visible to all readers before compaction."""

from random import Random

import pytest

from reelyard import Store, open_tables
from reelyard.catalogue import publishing
from reelyard.layout import jobs as layout
from reelyard.operators.frames import empty_frame, literal_frame
from reelyard.operators.lineage import save
from reelyard.streaming import jobs, keyed
from reelyard.upkeep import jobs as upkeep
from tests.support import (
    NOON,
    bag,
    local_path,
    movie,
    rows_read,
    statements,
    write_file,
    write_tables,
)

VALUES = keyed.KeyedTable("numbers", key=("id",), filed_by=("id",))


def _get_parquet_size_bytes(target):
    return sum(path.stat().st_size for path in local_path(target).rglob("*.parquet"))


def _ids(spark, *bounds):
    return save(spark.range(*bounds))


def test_upserts_and_deletes_match_reference_dict(spark, target):
    rng = Random(6)
    expected = {}
    store = Store(spark, target)
    layout_counts = []
    store.put(VALUES.name, empty_frame(spark, "id bigint, value bigint"))
    for batch_size in (300, 40, 5, 1, 0, 2, 6, 500, 3):
        changes = [
            (key, rng.choice([None, batch_size]), rng.random() < 0.2)
            for key in rng.sample(range(batch_size + 8), batch_size)
        ]
        for key, value, is_removed in changes:
            expected[key] = value
            if is_removed:
                del expected[key]
        draft = store.draft()
        keyed.set_partition_rows(draft, 100)
        changes_df = literal_frame(
            spark, changes, "id bigint, value bigint, _removed boolean"
        )
        VALUES.change(draft, save(changes_df))
        tables = draft.commit()
        assert bag(tables[VALUES.name]) == bag(expected.items())
        matched_df = VALUES.matching(store.draft(), _ids(spark, 3, 6))
        assert bag(matched_df) == bag(
            (key, expected[key]) for key in range(3, 6) if key in expected
        )
        location = tables.locations[VALUES.name]
        layout_counts.append((len(location.folders), len(location.write_rows)))
    assert layout_counts == [
        (4, 1),
        (4, 2),
        (4, 3),
        (4, 4),
        (4, 4),
        (4, 3),
        (4, 2),
        (8, 1),
        (8, 2),
    ]


def test_point_lookup_reads_few_pages_of_one_partition(spark, target):
    draft = Store(spark, target).draft()
    VALUES.replace(
        draft, spark.range(500_000).selectExpr("id", "-id AS value"), 500_000
    )
    assert bag(VALUES.matching(draft, _ids(spark, 77, 78))) == bag([(77, -77)])
    assert rows_read(VALUES.matching(draft, _ids(spark, 77, 78))) < 500_000 / 10


@pytest.mark.parametrize("name", ["stream_movie_scores", "stream_movie_changes"])
def test_updating_random_keys_does_not_rewrite_large_table(
    spark, tmp_path, target, name
):
    updated_ids = Random(8).sample(range(1, 1_000_000), 1_000)
    source_dir = tmp_path / "arriving"
    archive_edits = [
        (n, "set_status", {"title": f"M{n}", "status": "archived"})
        for n in [0, *updated_ids]
    ]
    change_log = statements(
        *(stmt for edit in archive_edits for stmt in (edit, (edit[0], "commit")))
    )
    source = write_tables(source_dir, change_log=change_log[:2])
    job = getattr(jobs, name)
    noon_literal = f"TIMESTAMP_NTZ '{NOON}'"
    if name == "stream_movie_scores":
        table = "ratings"
        changed_predicate = "avg_score = 9"
        columns = ["1L AS user_id", "5 AS score", f"{noon_literal} AS rated_at"]
    else:
        table = "movies"
        changed_predicate = "status = 'archived' AND movie_id > 0"
        columns = [
            "'tt' || id AS imdb_id",
            "'M' || id AS title",
            f"{noon_literal} AS added_at",
        ]
    initial_df = spark.range(1_000_000).selectExpr("id AS movie_id", *columns)
    initial_df.write.parquet(f"{source}/{table}.parquet", mode="append")
    job(spark, source, target, section_rows=150_000)
    initial_bytes = _get_parquet_size_bytes(target)

    new_ratings = [(1, n, 9, NOON) for n in updated_ids]
    write_file(source_dir / "ratings.parquet" / "later.parquet", "ratings", new_ratings)
    write_file(
        source_dir / "change_log.parquet" / "later.parquet",
        "change_log",
        change_log[2:],
    )
    result_df = job(spark, source, target)
    assert bag(result_df.where(changed_predicate).select("movie_id")) == bag(
        zip(updated_ids)
    )
    assert result_df.count() == 1_000_000
    assert _get_parquet_size_bytes(target) - initial_bytes < initial_bytes / 100


def test_movie_revisions_are_visible_to_other_jobs(spark, tmp_path, target):
    edits = [
        ("purge_title", {"imdb_id": "tt0"}),
        ("purge_title", {"imdb_id": "tt1"}),
        ("set_status", {"title": "M2", "status": "archived"}),
        ("add_movie", {"imdb_id": "tt1", "title": "Again"}),
        ("add_movie", {"imdb_id": "tt3", "title": "Refused"}),
        ("purge_title", {"imdb_id": "tt99"}),
    ]
    change_log = statements(
        *(stmt for n, edit in enumerate(edits) for stmt in ((n, *edit), (n, "commit")))
    )
    movies = [movie(n, title=None) if n == 1 else movie(n) for n in range(40)]
    source_dir = tmp_path / "arriving"
    store = Store(spark, target)
    source = write_tables(source_dir, movies=movies, change_log=change_log[:2])
    jobs.stream_movie_changes(spark, source, target, section_rows=16)
    write_file(
        source_dir / "change_log.parquet" / "second.parquet",
        "change_log",
        change_log[2:-2],
    )
    result_df = jobs.stream_movie_changes(spark, source, target)
    columns = result_df.columns
    expected = bag((n, f"tt{n}", f"M{n}", "available") for n in range(3, 40))
    expected += bag([(2, "tt2", "M2", "archived"), (40, "tt1", "Again", "available")])
    tables = open_tables(spark, target)
    assert tables.locations["movies"].revisions and bag(result_df) == expected

    assert (
        bag(publishing.get_sql_session(tables).table("movies").select(*columns))
        == expected
    )
    publishing.publish_to_metastore(tables, "revised")
    assert bag(spark.table("revised.movies").select(*columns)) == expected
    profile_df = layout.profile_value_files(spark, target, columns=["status"])
    status_counts = dict(profile_df.select("column_value", "row_count").collect())
    assert status_counts == {"available": 38, "archived": 1}
    diff_df = upkeep.compare_versions(spark, target).where("table_name = 'movies'")
    assert bag(diff_df.select("rows_added", "rows_removed")) == bag([(2, 2)])
    unused_folders = [
        row.folder for row in upkeep.unused_folders(spark, target).collect()
    ]
    assert not [folder for folder in unused_folders if "_revisions/" in folder]

    other_source = write_tables(tmp_path / "other", movies=[movie(99)])
    draft = store.draft()
    draft.append("movies", open_tables(spark, other_source)["movies"])
    assert bag(draft["movies"].select(*columns).where("movie_id < 99")) == expected

    upkeep.compact_store(spark, target)
    assert not any(location.revisions for location in store.latest().locations.values())
    assert bag(store.latest()["movies"].select(*columns)) == expected

    store.put("movies", draft["movies"])
    write_file(
        source_dir / "change_log.parquet" / "third.parquet",
        "change_log",
        change_log[-2:],
    )
    assert bag(jobs.stream_movie_changes(spark, source, target)) == expected
