"""Test that storage layouts affect scans and shuffles without changing query results."""

from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from reelyard import Store, open_tables
from reelyard.layout import grouped, jobs, movies, sql
from reelyard.schema import TABLES
from tests.messy import generate_messy_tables
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    assert_matches_sql,
    bag,
    final_plan,
    local_path,
    settings,
)


def _get_hot_key_partitions(tables):
    partitions = tables.locations["watch_history"].folders
    return tuple(
        partition for partition in partitions if grouped.bucket_of(partition) is None
    )


def test_sorted_files_cover_disjoint_ranges(spark, messy, target):
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        sorted_df = jobs.store_sorted_by_title(spark, messy, target)
    arrow_tables = [
        pq.read_table(local_path(path)) for path in sorted(sorted_df.inputFiles())
    ]
    ranks = [rank for table in arrow_tables for rank in table["title_rank"].to_pylist()]
    assert len(arrow_tables) > 1 and all(b == a + 1 for a, b in pairwise(ranks))
    page_df = movies.get_title_page(open_tables(spark, target), page_no=2, page_size=4)
    assert sorted(row.title_rank for row in page_df.collect()) == [5, 6, 7, 8]


def test_movies_are_partitioned_by_code_and_reads_prune_partitions(
    spark, messy, target
):
    for _ in range(2):
        archived_df = jobs.store_partitioned_movies(spark, messy, target)
    assert "PartitionFilters: [isnotnull(status_folder" in final_plan(archived_df)
    stored = open_tables(spark, target)
    input_rows = generate_messy_tables()["movies"]
    partition_dirs = {
        path.rsplit("/", 1)[0].lower() for path in stored[movies.BY_CODES].inputFiles()
    }
    assert len(partition_dirs) == len(
        {(row["quality"], row["status"]) for row in input_rows}
    )
    for quality in {row["quality"] for row in input_rows}:
        expected = [row for row in input_rows if row["quality"] == quality]
        assert bag(movies.filter_movies_by_code(stored, quality=quality)) == bag(
            expected
        )


def test_search_key_filter_is_pushed_down(spark, messy, target):
    jobs.find_titles_any_case(spark, messy, target)
    result_df = movies.find_movies_by_title(open_tables(spark, target), "straße")
    assert "EqualTo(search_key,STRASSE)" in final_plan(result_df)
    spellings = ("Straße", "STRASSE")
    assert bag(result_df) == bag(
        row for row in generate_messy_tables()["movies"] if row["title"] in spellings
    )


def test_bucketed_tables_avoid_shuffle_and_leave_no_catalog_entries(
    spark, messy, target
):
    jobs.store_grouped_activity(spark, messy, target)
    stored = open_tables(spark, target)
    for name, (key, *_) in grouped.GROUPINGS.items():
        summary_df = grouped.summarise(
            stored, name, lambda df, key=key: df.groupBy(key).count()
        )
        assert "Exchange" not in final_plan(summary_df)
        assert bag(stored[name]) == bag(generate_messy_tables()[name])
    assert spark.sql("SHOW TABLES").where("NOT isTemporary").isEmpty()


def test_hot_keys_are_stored_outside_buckets_and_appended_rows_are_included(
    spark, messy, target
):
    summary_df = jobs.store_grouped_activity(spark, messy, target, rows_per_bucket=60)
    assert_matches_sql(summary_df, messy, sql.STORE_GROUPED_ACTIVITY_SQL)
    draft = Store(spark, target).draft()
    hot_key_df = draft.read("watch_history", _get_hot_key_partitions(draft))
    viewing_counts = Counter(
        row["user_id"] for row in generate_messy_tables()["watch_history"]
    )
    avg_bucket_rows = viewing_counts.total() / draft.locations["watch_history"].buckets
    hot_key_counts = {
        user_id: n
        for user_id, n in viewing_counts.items()
        if n > max(avg_bucket_rows, 60)
    }
    assert 1 in hot_key_counts
    assert Counter(row.user_id for row in hot_key_df.collect()) == hot_key_counts

    draft.append("watch_history", draft["watch_history"])
    doubled_df = grouped.summarise(draft, "watch_history", grouped.viewings_per_movie)
    assert bag(doubled_df[["watch_count"]]) == bag(
        summary_df.selectExpr("2 * watch_count")
    )


def test_files_are_sorted_by_key_and_hot_key_spans_multiple_files(spark, messy, target):
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        jobs.store_grouped_activity(spark, messy, target, rows_per_bucket=20)
    stored = open_tables(spark, target)
    for name, sort_columns in grouped.GROUPINGS.items():
        for path in stored[name].inputFiles():
            keys = pq.read_table(local_path(path), columns=list(sort_columns))
            assert keys == keys.sort_by(
                [(column, "ascending") for column in sort_columns]
            )
    assert (
        len(stored.read("watch_history", _get_hot_key_partitions(stored)).inputFiles())
        > 1
    )


def test_both_layouts_return_same_results(spark, messy):
    comparisons = jobs.compare_layouts(spark, messy).collect()
    assert len({(row.query_name, row.layout_name) for row in comparisons}) == 6
    assert all(
        r.result_rows and r.rows_differing == 0 and r.elapsed_seconds > 0
        for r in comparisons
    )


def test_statistics_are_computed_for_every_column(spark, messy):
    input_tables = generate_messy_tables()
    statistics = jobs.column_statistics(spark, messy).collect()
    assert {row[:2] for row in statistics} == {
        (n, c) for n in TABLES for c in TABLES[n].columns
    }
    for table, column, *metrics in statistics:
        values = [row[column] for row in input_tables[table]]
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        distinct_count = pytest.approx(len(set(values) - {None}), rel=0.05)
        assert metrics == [len(values), values.count(None), max_length, distinct_count]
