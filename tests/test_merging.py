"""Test that merging keeps the lowest ID, remaps references and deduplicates only affected rows."""

from datetime import timedelta

from reelyard import Store, open_tables
from reelyard.edits.jobs import merge_duplicate_entries
from reelyard.edits.merging import MERGED_ENTRIES_TABLE
from reelyard.layout.grouped import get_grouping, store_grouped
from tests.support import NOON, bag, movie, write_tables

LATER = NOON + timedelta(days=1)


def test_merge_updates_stored_tables_and_is_idempotent(spark, tmp_path, target):
    imdb_ids = {1: "a", 2: "A", 3: None, 4: None, 9: "a"}
    movies = [movie(n, imdb_id=imdb_id) for n, imdb_id in imdb_ids.items()]
    source = write_tables(
        tmp_path / "given",
        movies=movies,
        people=[(5, "a", "Ann", 1980), (6, "a", "Anne", None), (7, "b", "Bo", None)],
        movie_genres=[(1, None), (9, None), (9, 3), (2, 3), (2, 3)],
        movie_cast=[
            (1, 6, "actor"),
            (9, 5, "actor"),
            (2, 6, None),
            *[(2, 7, "actor")] * 2,
        ],
        movie_comments=[(1, 9, 1, None, "x", NOON)],
        ratings=[
            (1, 1, 9, NOON),
            (1, 9, 2, LATER),
            (2, 1, None, NOON),
            (2, 9, 5, NOON),
        ],
        watch_history=[(1, 1, 9, NOON, 5)] * 2,
    )
    draft = Store(spark, target).draft()
    store_grouped(draft, open_tables(spark, source), ["ratings"])
    draft.commit()
    expected = {
        "movies": movies[:-1],
        "people": [(5, "a", "Ann", 1980), (7, "b", "Bo", None)],
        "movie_genres": [(1, None), (1, 3), (2, 3), (2, 3)],
        "movie_cast": [(1, 5, "actor"), (2, 5, None), *[(2, 7, "actor")] * 2],
        "movie_comments": [(1, 1, 1, None, "x", NOON)],
        "ratings": [(1, 1, 2, LATER), (2, 1, 5, NOON)],
        "watch_history": [(1, 1, 1, NOON, 5)] * 2,
        MERGED_ENTRIES_TABLE: [("movies", 9, 1), ("people", 6, 5)],
    }
    for expected_report in (
        [("movies", 1, "a", 1, 8, 8, 3.5), ("people", 5, "a", 1, 2, 2, None)],
        [],
    ):
        assert bag(merge_duplicate_entries(spark, source, target)) == bag(
            expected_report
        )
        stored = open_tables(spark, target)
        assert {name: bag(stored[name]) for name in expected} == {
            name: bag(rows) for name, rows in expected.items()
        }
    assert get_grouping(stored, "ratings") and stored.next_ids["movies"] == 10
