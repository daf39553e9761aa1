"""Test feed file parsing, ingestion limits and merge idempotency."""

import gzip
from collections import Counter

import pytest

from reelyard import open_tables
from reelyard.ingest import jobs
from reelyard.sources.feeds import FeedError, read_feed_files
from tests.support import bag, write_feeds


def test_columns_are_resolved_by_header_and_malformed_lines_are_quarantined(
    spark, tmp_path, target
):
    # The malformed lines are synthetic test data.
    lines = [
        "extra\tbirthYear\tprimaryName\tnconst",
        'x\t\\N\t"Unclosed 😀\tnm1',
        "x\t\t back\\slash \tnm2",
        "extra\tbirthYear\tprimaryName\tnconst",
        "too\tshort",
        "",
        "x\t1980\tcarriage\rreturn\tnm3",
    ]
    staged_df = jobs.stage_feeds(
        spark, write_feeds(tmp_path, {"name.basics": lines}), target
    )
    people_df = staged_df.where("feed = 'name.basics'").select(
        "nconst", "primary_name", "birth_year"
    )
    assert bag(people_df) == bag(
        [
            ("nm1", '"Unclosed 😀', "\\N"),
            ("nm2", " back\\slash ", None),
            ("nconst", "primaryName", "birthYear"),
        ]
    )
    rejected_rows = (
        open_tables(spark, target)["rejected_feed_lines"].orderBy("line_id").collect()
    )
    assert [row.raw_line for row in rejected_rows] == lines[4:]


def test_feed_part_files_are_read_in_filename_order(spark, tmp_path):
    feed_dir = tmp_path / "title.ratings.tsv.gz"
    feed_dir.mkdir()
    for filename, vote_counts in (
        ("b.gz", ["3000"] * 50),
        ("a.gz", ["9000"]),
        ("c.gz", ["8000", "2000"]),
    ):
        lines = ["tconst\tnumVotes", *(f"tt1\t{count}" for count in vote_counts)]
        (feed_dir / filename).write_bytes(gzip.compress("\n".join(lines).encode()))
    source = write_feeds(tmp_path, {"title.ratings": None})
    assert [row.votes for row in jobs.ingest_movies(spark, source).collect()] == [2000]


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (None, "not found.*title.ratings"),
        (["tconst\tvotes"], "title.ratings lacks numVotes"),
    ],
)
def test_error_identifies_missing_file_or_column(spark, tmp_path, lines, complaint):
    with pytest.raises(FeedError, match=complaint):
        read_feed_files(spark, write_feeds(tmp_path, {"title.ratings": lines}))


def test_titles_over_limit_are_reported_in_drop_reasons(spark, tmp_path):
    outcomes_df = jobs.ingest_drop_reasons(spark, write_feeds(tmp_path), max_movies=1)
    assert [row.outcome for row in sorted(outcomes_df.collect())] == [
        "over_limit",
        "kept",
    ]


def test_feed_merge_is_idempotent(spark, messy, target):
    first_run_df = jobs.refresh_movies_from_feeds(spark, messy, target)
    second_run_df = jobs.refresh_movies_from_feeds(spark, messy, target)
    assert Counter(row.outcome for row in second_run_df.collect()).keys() == {
        "unchanged"
    }
    assert bag(open_tables(spark, target)["movies"]) == bag(
        first_run_df.drop("outcome")
    )
