"""Tests for store maintenance jobs: layouts, view writes, refreshes, erasure and version diffs."""

from collections import Counter

import pytest

from reelyard import Store, open_tables
from reelyard.audience.jobs import watch_counts
from reelyard.catalogue import jobs as catalogue
from reelyard.edits import jobs as edits
from reelyard.ingest.jobs import refresh_catalogue
from reelyard.layout import arrangements, movies
from reelyard.layout.jobs import find_titles_any_case, maintain_layouts
from reelyard.schema import TABLES
from reelyard.upkeep.jobs import compare_versions
from tests import stepwise
from tests.messy import generate_messy_tables
from tests.support import NOON, NO_COALESCE_OR_BROADCAST_CONF, bag, final_plan, settings


@pytest.fixture(scope="module")
def arranged(spark, messy, tmp_path_factory):
    """Return a store root with the source tables at version 1 and edited tables at version 2."""
    root = str(tmp_path_factory.mktemp("arranged") / "store")
    maintain_layouts(spark, messy, root, now=NOON)
    return root


@pytest.fixture(scope="module")
def edited():
    database = stepwise.Database(
        {name: generate_messy_tables()[name] for name in TABLES}
    )
    database.run_script(generate_messy_tables()["change_log"])
    return database.tables


def test_edits_rewrite_only_stale_layouts(spark, arranged, edited):
    before, after = (Store(spark, arranged).at(version) for version in (1, 2))
    assert arrangements.get_existing_layouts(after) == set(arrangements.ALL_LAYOUTS)
    unchanged = {
        n for n in arrangements.ALL_LAYOUTS if before.locations[n] == after.locations[n]
    }
    assert unchanged == {"ratings", "watch_history"}
    for layout in (movies.BY_TITLE, movies.BY_CODES, movies.BY_SEARCH_KEY):
        assert bag(after[layout].select(*TABLES["movies"].columns)) == bag(
            edited["movies"]
        )
    ranked_rows = (
        arrangements.get_movies_with_layout_info(after).orderBy("title_rank").collect()
    )
    sorted_movies = sorted(
        edited["movies"], key=lambda m: (m["title"] is None, m["title"], m["movie_id"])
    )
    comment_counts = Counter(row["movie_id"] for row in edited["movie_comments"])
    assert [(row.movie_id, row.status, row.comment_count) for row in ranked_rows] == [
        (m["movie_id"], m["status"], comment_counts[m["movie_id"]])
        for m in sorted_movies
    ]


@pytest.mark.parametrize(
    ("job", "saved"), [(watch_counts, 1), (catalogue.movie_overview, 2)]
)
def test_aggregations_avoid_shuffling_bucketed_tables(spark, arranged, job, saved):
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        optimized_df = job(spark, arranged)
        baseline_df = job(spark, arranged, ignore_layouts=True)
        assert bag(optimized_df) == bag(baseline_df)
        assert final_plan(optimized_df).count("Bucketed: true") == saved
        assert (
            final_plan(optimized_df).count("Exchange")
            == final_plan(baseline_df).count("Exchange") - saved
        )


@pytest.mark.parametrize(
    ("job", "in_plan"),
    [
        (catalogue.first_by_title, "isnotnull(title_rank"),
        (catalogue.movies_by_status, "PartitionFilters: [isnotnull(status_folder"),
        (catalogue.movies_by_quality, "PartitionFilters: [isnotnull(quality_folder"),
    ],
)
def test_pagination_and_filters_use_movie_layouts(spark, arranged, job, in_plan):
    optimized_df = job(spark, arranged)
    baseline_df = job(spark, arranged, ignore_layouts=True)
    assert bag(optimized_df) and bag(optimized_df) == bag(baseline_df)
    assert in_plan in final_plan(optimized_df) and in_plan not in final_plan(
        baseline_df
    )


def test_explicit_lookups_push_down_filters_and_need_no_change_log(
    spark, arranged, edited
):
    movie_ids_with_cast = {row["movie_id"] for row in edited["movie_cast"]}
    latest_movie = max(
        (m for m in edited["movies"] if m["movie_id"] in movie_ids_with_cast),
        key=lambda m: m["movie_id"],
    )
    lookups = {
        "EqualTo(imdb_id": catalogue.movie_detail(
            spark, arranged, [latest_movie["imdb_id"]]
        ),
        "EqualTo(title": catalogue.movie_genre_links(
            spark, arranged, [latest_movie["title"]]
        ),
        "EqualTo(search_key": find_titles_any_case(
            spark, arranged, titles=[latest_movie["title"].upper()]
        ),
    }
    for pushed_filter, result_df in lookups.items():
        assert pushed_filter in final_plan(result_df)
        assert latest_movie["movie_id"] in {row.movie_id for row in result_df.collect()}


def test_compare_versions_reports_row_level_diffs(spark, arranged, edited, target):
    expected = []
    for name, table in TABLES.items():
        old, new = bag(generate_messy_tables()[name]), bag(edited[name])
        added_keys, removed_keys = (
            {r[: len(table.key)] for r in rows} for rows in (new - old, old - new)
        )
        totals = (rows.total() for rows in (old, new, new - old, old - new))
        expected.append((name, *totals, len(added_keys & removed_keys)))
    assert bag(compare_versions(spark, arranged, target)) == bag(expected)
    new_genres = bag(edited["genres"]) - bag(generate_messy_tables()["genres"])
    diff_df = open_tables(spark, target)["differing_genres"]
    assert bag(diff_df) == bag((*row, "added", 1) for row in new_genres)
    assert Store(spark, arranged).latest().version == 2


def test_view_writes_are_idempotent_and_reject_archived_inserts(spark, messy, target):
    written_df = edits.apply_view_writes(spark, messy, target).where(
        "change_id IS NOT NULL"
    )
    edits.apply_view_writes(spark, messy, target)
    first, second = (Store(spark, target).at(version) for version in (1, 2))
    assert all(
        bag(first[name]) == bag(second[name])
        for name in ("movies", "refused_statements")
    )
    available_df = catalogue.available_movies(spark, target)
    assert (
        bag(written_df[["movie_id"]]) <= bag(available_df[["movie_id"]])
        and not written_df.isEmpty()
    )
    change_log_df = open_tables(spark, messy)["change_log"].select(
        "change_id", "status"
    )
    rejected_df = second["refused_statements"].join(change_log_df, "change_id")
    assert ("add_movie", "archived", "outside_view") in bag(
        rejected_df["kind", "status", "reason"]
    )


def test_refresh_catalogue_is_idempotent(spark, messy, target):
    refresh_catalogue(spark, messy, target)
    assert {
        row.outcome for row in refresh_catalogue(spark, messy, target).collect()
    } == {"kept"}
    assert (
        compare_versions(spark, target).where("rows_added + rows_removed > 0").isEmpty()
    )


def test_erase_inactive_users_is_idempotent(spark, messy, target):
    assert (
        not edits.erase_inactive_users(spark, messy, target)
        .where("rows_updated > 0")
        .isEmpty()
    )
    rerun_df = edits.erase_inactive_users(spark, messy, target)
    assert bag(rerun_df["rows_deleted", "rows_updated"]) == bag([(0, 0)] * 5)
