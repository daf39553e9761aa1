"""Test view and lookup behaviour that row-level comparisons do not cover."""

import pytest
from pyspark.errors import AnalysisException

from reelyard import Store, open_tables
from reelyard.catalogue import jobs
from reelyard.catalogue.sql import MOVIE_OVERVIEW_SQL
from reelyard.schema import TABLES
from tests.messy import IDS, generate_messy_tables
from tests.support import NOON, assert_matches_sql, bag, final_plan, movie, write_tables


def test_aggregates_avoid_join_fanout_and_round_half_away_from_zero(spark, tmp_path):
    scores = [1] * 39 + [2]
    source = write_tables(
        tmp_path,
        movies=[movie(1), movie(2), movie(3)],
        genres=[(1, "b"), (2, "Z")],
        movie_genres=[(1, 1), (1, 2), (1, 1), (1, None)],
        ratings=[(1, 1, s, NOON) for s in scores] + [(1, 2, -s, NOON) for s in scores],
        movie_comments=[(n, 1, 1, None, "c", NOON) for n in range(3)],
    )
    assert bag(jobs.movie_overview(spark, source)) == bag(
        [
            (1, "M1", 2000, "Z, b, b", 1.03, 3),
            (2, "M2", 2000, None, -1.03, 0),
            (3, "M3", 2000, None, None, 0),
        ]
    )


@pytest.mark.parametrize("database", [None, "published"])
def test_views_have_column_comments_exclude_pii_and_are_read_only(
    spark, messy, database
):
    jobs.publish_views(spark, messy, database)
    prefix = f"{database}." if database else ""
    for view in ("v_movie_overview", "v_public_users", "v_available_movies"):
        columns = spark.sql(f"DESCRIBE {prefix}{view}").collect()
        assert all(column.comment for column in columns)
        assert not {"email", "password_hash"} & {column.col_name for column in columns}
    with pytest.raises(AnalysisException):
        spark.sql(f"INSERT INTO {prefix}v_public_users VALUES (99, 'x', 'x', NULL)")
    with pytest.raises(Exception, match="UPDATE|VIEW"):
        spark.sql(f"UPDATE {prefix}v_public_users SET username = 'x'")


def test_other_sessions_see_latest_published_views(spark, empty, messy):
    for source in (empty, messy):
        jobs.publish_views(spark, source, database="shared")
    overview_df = spark.newSession().table("shared.v_movie_overview")
    assert_matches_sql(overview_df, messy, MOVIE_OVERVIEW_SQL)


def test_sql_can_query_tables_and_views(spark, messy):
    query = "SELECT count(*) FROM movies JOIN v_movie_overview USING (movie_id)"
    assert jobs.run_sql(spark, messy, query).first()[0] == len(IDS)


def test_backslash_in_search_pattern_is_literal(spark, tmp_path):
    source = write_tables(
        tmp_path, movies=[movie(1, title="a\\b\nc"), movie(2, title="a%")]
    )
    assert [
        row.movie_id for row in jobs.search_titles(spark, source, ["a\\%"]).collect()
    ] == [1]


def test_filters_projections_and_limits_are_pushed_down(spark, messy):
    assert "EqualTo(status,archived)" in final_plan(jobs.movies_by_status(spark, messy))
    assert "email" not in final_plan(jobs.public_users(spark, messy))
    assert "TakeOrderedAndProject" in final_plan(jobs.first_by_title(spark, messy))
    assert "body" not in final_plan(jobs.movie_overview(spark, messy))


def test_sql_cannot_write_to_source_directory_or_store(spark, tmp_path, target):
    parquet_source = write_tables(tmp_path / "plain", **generate_messy_tables())
    draft = Store(spark, target).draft()
    draft.replace_all(
        {name: open_tables(spark, parquet_source)[name] for name in TABLES}
    )
    draft.commit()
    paths_before = sorted(tmp_path.rglob("*"))
    for source in (parquet_source, target):
        jobs.run_sql(spark, source)
        for name in TABLES:
            for command in ("INSERT INTO", "INSERT OVERWRITE"):
                nulls = ", ".join("NULL" for _ in TABLES[name].columns)
                with pytest.raises(AnalysisException, match="UNSUPPORTED_INSERT"):
                    spark.sql(f"{command} {name} VALUES ({nulls})")
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_stored_pages_are_fetched_by_id_or_title_without_a_join(
    spark, tmp_path, target
):
    movies = [movie(1, title="Maß"), movie(2, title="MASS")]
    source = write_tables(tmp_path / "given", movies=movies)
    jobs.publish_movie_pages(spark, source, target)

    def fetch_ids(**filters):
        pages_df = jobs.fetch_movie_pages(spark, target, **filters)
        assert "EqualTo(" in final_plan(pages_df) and "Join" not in final_plan(pages_df)
        return sorted(row.movie_id for row in pages_df.collect())

    assert fetch_ids(imdb_id="tt2") == [2] and fetch_ids(title="Maß") == [1]
    assert fetch_ids(title="mass") == [] and fetch_ids(title="mass", any_case=True) == [
        1,
        2,
    ]
