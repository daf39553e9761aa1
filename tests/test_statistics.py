"""Tests that published tables expose their layouts and statistics to SQL and are read-only."""

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from reelyard import Store, open_tables
from reelyard.catalogue import jobs
from reelyard.catalogue.publishing import (
    DisallowedStatementError,
    run_read_only,
    get_sql_session,
)
from reelyard.layout import arrangements, grouped, profiles
from reelyard.layout.jobs import profile_value_files
from reelyard.schema import TABLES, TEXT
from tests.messy import generate_messy_tables
from tests.support import bag, final_plan, movie, plan_metrics, write_file

SOURCE_TABLES = generate_messy_tables()


@pytest.fixture(scope="module")
def published(spark, messy, tmp_path_factory):
    """Publish to a path that needs escaping and return the store root and percentile rows."""
    root = str(tmp_path_factory.mktemp("analyzed") / "the store")
    return root, jobs.publish_analyzed_tables(spark, messy, root).collect()


@pytest.fixture(scope="module")
def session(spark, published):
    return get_sql_session(open_tables(spark, published[0]))


def _get_estimated_row_count(session, query):
    plan = session.sql(f"EXPLAIN COST {query}").first()[0]
    return float(re.search(r"rowCount=([^)]+)", plan.splitlines()[1])[1])


def _as_double(value):
    if isinstance(value, datetime):
        value = (value - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return float(value)


def test_percentiles_match_source_data(published):
    columns = [
        (n, c.name)
        for n, table in TABLES.items()
        for c in table.fields
        if c.type != TEXT
    ]
    assert bag(row[:3] for row in published[1]) == bag(
        (*c, p) for c in columns for p in range(101)
    )
    for table, column in columns:
        values = sorted(
            _as_double(row[column])
            for row in SOURCE_TABLES[table]
            if row[column] is not None
        )
        percentiles = sorted(
            row[2:] for row in published[1] if row[:2] == (table, column)
        )
        assert (percentiles[0][2], percentiles[-1][2]) == (values[0], values[-1])
        for p, count, boundary in percentiles:
            assert count == len(values)
            assert (
                sum(value < boundary for value in values) <= count * (p + 0.5) / 100 + 1
            )
            assert (
                sum(value <= boundary for value in values)
                >= count * (p - 0.5) / 100 - 1
            )


def test_published_tables_match_source_data(session):
    for name in TABLES:
        assert bag(session.table(name)) == bag(SOURCE_TABLES[name])


def test_optimizer_estimates_row_counts_from_histograms(spark, session):
    viewing_counts = Counter(row["movie_id"] for row in SOURCE_TABLES["watch_history"])
    assert (
        _get_estimated_row_count(session, "SELECT * FROM watch_history")
        == viewing_counts.total()
    )
    for movie_id in (1, 5):
        query = f"SELECT * FROM watch_history WHERE movie_id = {movie_id}"
        estimate = _get_estimated_row_count(session, query)
        assert estimate == pytest.approx(
            viewing_counts[movie_id], abs=0.02 * viewing_counts.total()
        )
    assert spark.conf.get("spark.sql.cbo.enabled") == "false"


def test_timestamp_comparisons_work_with_cbo_enabled(session):
    recent_df = session.sql(
        "SELECT * FROM ratings WHERE rated_at > TIMESTAMP_NTZ '2025-06-01 00:00:00'"
    )
    assert recent_df.count() == sum(
        row["rated_at"] > datetime(2025, 6, 1) for row in SOURCE_TABLES["ratings"]
    )
    assert session.sql(
        "SELECT * FROM ratings JOIN users ON rated_at = created_at"
    ).take(1)


def test_group_by_bucket_key_avoids_shuffle(session):
    for name, (key, *_) in grouped.GROUPINGS.items():
        counts_df = session.sql(f"SELECT {key}, count(*) FROM {name} GROUP BY {key}")
        assert "Exchange" not in final_plan(counts_df)
        assert dict(counts_df.collect()) == Counter(
            row[key] for row in SOURCE_TABLES[name]
        )


def test_filters_scan_only_profiled_files(session):
    profile_rows = session.table(profiles.VALUE_FILES).collect()
    assert {"", None, "hd", "HD"} <= {row.column_value for row in profile_rows}
    for column, value, row_count, _, file_count, _ in profile_rows:
        filtered_df = session.sql(
            f"SELECT * FROM movies WHERE {column} <=> :value", {"value": value}
        )
        assert plan_metrics(filtered_df, "Scan parquet", "numFiles") == [file_count]
        assert (
            len(filtered_df.collect())
            == row_count
            == sum(row[column] == value for row in SOURCE_TABLES["movies"])
        )


def test_allows_only_read_only_statements(spark, published, session, tmp_path):
    backing_table = arrangements.get_catalog_entry(
        open_tables(spark, published[0]), "genres"
    ).table
    for statement in (
        "INSERT INTO genres VALUES (9, 'x')",
        f"INSERT INTO {backing_table} VALUES (9, 'x', '0')",
        f"WITH g AS (SELECT 9, 'x', '0') INSERT OVERWRITE {backing_table} SELECT * FROM g",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}' USING csv SELECT 1",
        f"/* SHOW */ TRUNCATE TABLE {backing_table}",
        "SELECT 1); DROP VIEW (genres",
    ):
        with pytest.raises(DisallowedStatementError):
            run_read_only(session, statement)
    assert (
        run_read_only(
            session, "WITH g AS (TABLE genres) SELECT * FROM g -- all\n;"
        ).count()
        == 6
    )
    assert (
        run_read_only(session, "describe genres").first().comment == "Id of the genre"
    )


def test_skewed_keys_are_aggregated_across_tasks(spark, messy, target):
    draft = Store(spark, target).draft()
    grouped.store_grouped(
        draft, open_tables(spark, messy), ["ratings"], rows_per_bucket=60
    )
    draft.commit()
    counts_df = jobs.run_sql(
        spark, target, "SELECT movie_id, count(*) FROM ratings GROUP BY 1"
    )
    expected = Counter(row["movie_id"] for row in SOURCE_TABLES["ratings"])
    assert sum(plan_metrics(counts_df, "Exchange", "shuffleRecordsWritten")) == len(
        expected
    )
    assert dict(counts_df.collect()) == expected


def test_republishing_refreshes_only_changed_tables(spark, published):
    root = published[0]
    store = Store(spark, published[0])
    draft, before = store.draft(), store.latest()
    draft.replace("movie_cast", draft["movie_cast"].limit(0))
    draft.append("genres", draft["genres"])
    draft.commit()
    percentiles_df = jobs.publish_analyzed_tables(
        spark, root, root, database="analyzed"
    )
    empty_table_stats_df = percentiles_df.where("table_name = 'movie_cast'")[
        "value_count", "boundary_value"
    ]
    assert bag(empty_table_stats_df) == {(0, None): 202}
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.cbo.enabled", "true")
    assert (
        _get_estimated_row_count(other_session, "SELECT * FROM analyzed.genres") == 12
    )
    after = store.latest()
    old_views, new_views = (
        {arrangements.get_catalog_entry(t, name).view for name in TABLES}
        for t in (before, after)
    )
    assert len(new_views - old_views) == 2


def test_analyze_again_recomputes_missing_catalog_statistics(spark, published):
    entry = arrangements.get_catalog_entry(open_tables(spark, published[0]), "people")
    spark.sql(f"DROP VIEW {entry.view}")
    spark.sql(f"DROP TABLE {entry.table}")
    people_df = jobs.run_sql(spark, published[0], "TABLE people", analyze_again=True)
    assert (
        _get_estimated_row_count(people_df.sparkSession, "TABLE people")
        == people_df.count()
        == 30
    )


def test_profile_counts_physical_files_per_value(spark, tmp_path):
    for n, statuses in enumerate([("a", "a", None), ("a", "b"), ("a",)]):
        rows = [movie(n, status=status) for status in statuses]
        write_file(tmp_path / "movies.parquet" / f"{n}.parquet", "movies", rows)
    profile_df = profile_value_files(spark, str(tmp_path), columns=["status"]).drop(
        "column_name"
    )
    rare_value_stats = (1, 1 / 6, 1, 1 / 3)
    assert bag(profile_df) == bag(
        [("a", 4, 4 / 6, 3, 1.0), ("b", *rare_value_stats), (None, *rare_value_stats)]
    )
