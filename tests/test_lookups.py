"""Test that external ID and wildcard lookups skip most of a large table and find every match."""

import re
from random import Random

import pytest
from pyspark.sql.functions import lit

from reelyard import Store, open_tables
from reelyard.catalogue import jobs as catalogue
from reelyard.layout import arrangements, external_ids, jobs, skipping, title_search
from reelyard.operators.frames import literal_frame
from tests.support import (
    NO_COALESCE_OR_BROADCAST_CONF,
    bag,
    final_plan,
    movie,
    plan_metrics,
    rows_read,
    settings,
    write_tables,
)

MOVIES = 15_000


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a store of many movies, with row groups scaled down to mimic a production store."""
    base_dir = tmp_path_factory.mktemp("large")
    source = write_tables(
        base_dir / "given",
        movies=[
            movie(n, title=f"The Night {n * 7919 % MOVIES} Falls")
            for n in range(MOVIES)
        ],
        people=[(1, "tt777", "Ann", 1980), (2, None, "Bo", None), (3, "", None, None)],
        movie_genres=[(777, 1)],
        movie_cast=[(777, 1, "actor")],
    )
    store_root = str(base_dir / "store")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skipping, "ROWS_PER_GROUP", 500)
        jobs.resolve_external_ids(spark, source, store_root)
        jobs.match_title_fragments(spark, store_root, store_root, terms=["unused"])
        catalogue.publish_movie_pages(spark, source, store_root)
    return store_root


@pytest.mark.parametrize(("imdb_id", "most_rows"), [("tt777", 500), ("tt777x", 0)])
def test_point_lookup_reads_one_file_and_at_most_one_row_group(
    spark, large, imdb_id, most_rows
):
    matches_df = external_ids.find_by_external_ids(
        open_tables(spark, large), "movies", [imdb_id]
    )
    assert rows_read(matches_df) <= most_rows and len(matches_df.inputFiles()) == 1
    page_df = catalogue.fetch_movie_pages(spark, large, imdb_id)
    assert rows_read(page_df) <= most_rows
    assert matches_df.count() == page_df.count() == bool(most_rows)


def test_movie_detail_skips_unrelated_row_groups(spark, large):
    detail_df = catalogue.movie_detail(spark, large, ["tt777"])
    assert max(plan_metrics(detail_df, "Scan parquet", "numOutputRows")) <= 500
    assert bag(detail_df["movie_id", "full_name"]) == bag([(777, "Ann")])


def test_explicit_ids_resolve_without_change_log_or_commit(spark, large):
    version = Store(spark, large).latest().version
    resolved_df = jobs.resolve_external_ids(
        spark, large, imdb_ids=["tt777", "TT777", "", "tt777"]
    )
    assert bag(resolved_df.drop("row_name")) == bag(
        [
            ("tt777", "movies", 777),
            ("tt777", "people", 1),
            ("", "people", 3),
            ("TT777", None, None),
        ]
    )
    assert Store(spark, large).latest().version == version


def test_rare_term_reads_small_fraction_of_search_index(spark, large, monkeypatch):
    original_save, read_counts = title_search.save, []

    def measure_and_save(df):
        read_counts.append(rows_read(df))
        return original_save(df)

    monkeypatch.setattr(title_search, "save", measure_and_save)
    matches_df = jobs.match_title_fragments(spark, large, terms=["ight 12345 F"])
    index_row_count = open_tables(spark, large)[title_search.FRAGMENTS].count()
    assert sum(read_counts) + rows_read(matches_df) < index_row_count / 100
    assert [row.title for row in matches_df.collect()] == ["The Night 12345 Falls"]


def test_full_title_patterns_use_search_index(spark, large):
    matches_df = catalogue.search_titles(
        spark, large, ["%t 123_ %", "Night%", "The Night 5 Falls"]
    )
    assert (
        title_search.TITLES in "".join(matches_df.inputFiles())
        and matches_df.count() == 11
    )


@pytest.mark.parametrize("changed", [{}, NO_COALESCE_OR_BROADCAST_CONF])
def test_random_pattern_results_match_full_scan(spark, target, changed):
    rng = Random(1)
    alphabet = "aaaabbb \n\\.(🎬é%_$"
    titles = ["".join(rng.choices(alphabet, k=rng.randrange(24))) for _ in range(200)]
    patterns = {
        "".join(rng.choices(alphabet + "%%%%_", k=rng.randrange(7))) for _ in range(400)
    }
    patterns |= {f"%{title[rng.randrange(6) :]}" for title in titles} | {
        "%" + "_" * 20 + "%"
    }
    wildcards = {"%": ".*", "_": "."}
    expected = [
        (pattern, n, title)
        for pattern in patterns
        for regex in [
            re.compile("".join(wildcards.get(c, re.escape(c)) for c in pattern), re.S)
        ]
        for n, title in enumerate(titles)
        if regex.fullmatch(title)
    ]
    draft = Store(spark, target).draft()
    movies_df = literal_frame(
        spark, enumerate([*titles, None]), "movie_id bigint, title string"
    )
    patterns_df = literal_frame(
        spark, zip([*patterns, *patterns, None]), "title_pattern string"
    )
    with settings(spark, changed):
        title_search.store_search_data(draft, movies_df)
        matches_df = title_search.match_patterns(draft, patterns_df)
        assert bag(matches_df) == bag(expected) and "NestedLoop" not in final_plan(
            matches_df
        )
        subset = ["%", "%a_b%", "%🎬%", "", "%aab%"]
        matches_df = title_search.match_patterns(
            draft, patterns_df.where(patterns_df.title_pattern.isin(subset))
        )
        assert bag(matches_df) == bag(row for row in expected if row[0] in subset)


def test_reruns_and_edits_refresh_derived_layouts(spark, tmp_path, target):
    for title in ("Old", "New"):
        source = write_tables(tmp_path / "given", movies=[movie(1, title=title)])
        assert (
            jobs.match_title_fragments(spark, source, target, [""]).first().title
            == title
        )
    jobs.resolve_external_ids(spark, target, target, ["tt1"])
    draft = Store(spark, target).draft()
    with arrangements.kept_current(draft):
        draft.replace("movies", draft["movies"].withColumn("title", lit("Newer")))
    version = draft.commit().version
    assert jobs.match_title_fragments(spark, target, terms=["wer"]).count() == 1
    assert (
        jobs.resolve_external_ids(spark, target, imdb_ids=["tt1"]).first().row_name
        == "Newer"
    )
    with pytest.raises(ValueError, match="tables of its own"):
        jobs.resolve_external_ids(spark, source, target)
    latest = Store(spark, target).latest()
    assert latest.version == version and title_search.FRAGMENTS in latest
