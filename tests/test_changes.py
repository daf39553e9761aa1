"""Test ad hoc changes: ID generation, defaults, savepoints, views and constraint violations."""

import pytest

from reelyard import Store, open_tables
from reelyard.edits.changes import Changes
from reelyard.facts import AVAILABLE
from reelyard.operators.frames import literal_frame
from reelyard.quality.report import IntegrityError
from tests.support import NOON, bag, movie, user, write_tables


@pytest.fixture
def changes(spark, tmp_path, target):
    source = write_tables(
        tmp_path / "given",
        users=[user(1)],
        movies=[
            movie(1),
            movie(2, title="M1", status="archived"),
            movie(3, status=None),
        ],
        movie_comments=[(1, 1, 1, None, "top", NOON), (2, 1, 1, 1, "reply", NOON)],
    )
    return Changes.begin(Store(spark, target), seed=open_tables(spark, source))


def test_rollback_to_savepoint_keeps_only_earlier_changes(spark, changes):
    new_movies_df = literal_frame(
        spark, [("tt8", "B"), ("tt9", "A")], "imdb_id string, title string"
    )
    savepoint = changes.delete("movies", "movie_id = 3").insert(
        "movies", new_movies_df, order_by=["title"]
    )
    uncommitted = savepoint.insert(
        "genres", literal_frame(spark, [("Mistake",)], "name string")
    )
    assert bag(uncommitted.tables["genres"]) == bag([(1, "Mistake")])

    stored = savepoint.commit()
    inserted_df = (
        stored["movies"].where("movie_id > 2").select("movie_id", "title", "quality")
    )
    assert bag(inserted_df) == bag([(4, "A", "HD"), (5, "B", "HD")])
    assert stored["genres"].isEmpty()


def test_inserts_do_not_rewrite_existing_files(spark, changes):
    def create_genre_df(name):
        return literal_frame(spark, [(name,)], "name string")

    before = (
        changes.insert("genres", create_genre_df("a"))
        .update("genres", "true", {"name": "A"})
        .commit()
    )
    pending = (
        Changes.begin(changes.store)
        .insert("genres", create_genre_df("B"))
        .insert("genres", create_genre_df("C"))
    )
    after = pending.commit()
    assert bag(after["genres"]) == bag([(1, "A"), (2, "B"), (3, "C")])
    assert set(before["genres"].inputFiles()) < set(after["genres"].inputFiles())


def test_update_and_delete_skip_rows_where_predicate_is_null(changes):
    after = changes.update("movies", "status = 'available'", {"quality": "4K"})
    after = after.delete("movies", "status <> 'available'")
    assert bag(after.tables["movies"][["movie_id", "quality"]]) == bag(
        [(1, "4K"), (3, "HD")]
    )


def test_timestamp_is_preserved_and_unknown_column_is_rejected(spark, changes):
    after = changes.update("users", "true", {"created_at": NOON.replace(month=7)})
    assert after.tables["users"].first().created_at == NOON.replace(month=7)
    with pytest.raises(ValueError, match="no column label"):
        changes.insert("genres", literal_frame(spark, [("Noir",)], "label string"))


def test_deleting_comment_requires_deleting_its_reply(spark, changes):
    with pytest.raises(IntegrityError, match="fk_comments_parent"):
        changes.delete("movie_comments", "comment_id = 1").commit()
    assert not changes.store.latest()
    movie_ids_df = literal_frame(spark, [(1,), (None,)], "movie_id bigint")
    assert (
        changes.delete_matching("movie_comments", movie_ids_df)
        .commit()["movie_comments"]
        .isEmpty()
    )


def test_writes_through_view_must_satisfy_view_predicate(spark, changes):
    view = AVAILABLE
    archived_df = literal_frame(
        spark, [(9, "archived")], "movie_id bigint, status string"
    )
    with pytest.raises(IntegrityError):
        changes.insert("movies", archived_df, view=view)
    with pytest.raises(IntegrityError):
        changes.update("movies", "title = 'M1'", {"status": None}, view=view)
    after = changes.update("movies", "title = 'M1'", {"quality": "SD"}, view=view)
    assert bag(after.tables["movies"].where("quality = 'SD'")[["movie_id"]]) == bag(
        [(1,)]
    )
