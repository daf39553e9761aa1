"""Edit jobs.

`source` holds the change log and the initial tables, and is never modified. `target` is the store
that new versions are written to. Later runs on the same target are incremental: they start from its
tables and apply the statements committed since. The store's derived layouts are kept up to date.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelyard.concurrency import run_concurrently
from reelyard.edits import (
    counters,
    deletes,
    erasure,
    inserts,
    ratings,
    replay,
    script,
    updates,
)
from reelyard.edits.merging import merge_duplicates
from reelyard.edits.result import EditResult
from reelyard.edits.statements import (
    MOVIE_KINDS,
    get_committed_edits,
    summarise_transactions,
    consume_unapplied_edits,
)
from reelyard.edits.view_writes import VIEW_WRITE_KINDS, write_through_view
from reelyard.functions.times import resolve_load_time
from reelyard.layout.arrangements import kept_current
from reelyard.operators.lineage import Saved
from reelyard.sources.store import Draft, Store, open_tables


def _begin_edit(
    spark: SparkSession,
    source: str,
    target: str | None,
    kinds: tuple[str, ...],
    counter_tables: tuple[str, ...],
) -> tuple[Draft, Saved, dict[str, int]]:
    """Return a new draft, its unapplied edits and the next ids, captured before any deletion."""
    source_tables = open_tables(spark, source)
    draft = Store(spark, target).draft(seed=source_tables)
    edits, start_ids = run_concurrently(
        spark,
        lambda: consume_unapplied_edits(source_tables["change_log"], draft, kinds),
        lambda: counters.init_counters(draft, counter_tables),
    )
    return draft, edits, start_ids


def _commit_edit(
    draft: Draft, result: EditResult, same_titles: bool = False
) -> DataFrame:
    with kept_current(draft, same_titles):
        result.write_to(draft)
    draft.commit()
    return result.report


def next_ids(spark: SparkSession, source: str) -> DataFrame:
    """Compute the restart value for each of the six id counters after a bulk load."""
    return counters.compute_next_ids(open_tables(spark, source))


def committed_changes(spark: SparkSession, source: str) -> DataFrame:
    """Filter the change log to the edits that were committed and not rolled back."""
    edits = get_committed_edits(open_tables(spark, source)["change_log"])
    return edits.select("change_id", "txn_id", "kind", "commit_id")


def transaction_report(spark: SparkSession, source: str) -> DataFrame:
    """Report which transactions are still open and how many edits each one has committed."""
    return summarise_transactions(open_tables(spark, source)["change_log"])


def check_view_writes(spark: SparkSession, source: str) -> DataFrame:
    """Report which logged writes the available-movies view would accept."""
    tables = open_tables(spark, source)
    return updates.validate_view_writes(tables["movies"], tables["change_log"])


def apply_view_writes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply the committed writes that the available-movies view accepts, and reject the rest."""
    draft, edits, start_ids = _begin_edit(
        spark, source, target, VIEW_WRITE_KINDS, ("movies",)
    )
    result = write_through_view(
        draft["movies"], edits.rows, start_ids["movies"], resolve_load_time(now)
    )
    return _commit_edit(draft, result)


def insert_linked_movies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Insert the requested movies with their genre link, actor and credit; report rejections."""
    draft, edits, start_ids = _begin_edit(
        spark, source, target, ("add_movie",), ("movies", "people")
    )
    return _commit_edit(
        draft,
        inserts.insert_linked_movies(draft, edits, start_ids, resolve_load_time(now)),
    )


def insert_genres(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Insert the requested genres with new ids, rejecting null, overlong and duplicate names."""
    draft, edits, start_ids = _begin_edit(
        spark, source, target, ("add_genre",), ("genres",)
    )
    return _commit_edit(
        draft, inserts.insert_genres(draft["genres"], edits.rows, start_ids["genres"])
    )


def update_status_by_title(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive or restore movies by title, and report every movie's old and new status."""
    draft, edits, _ = _begin_edit(spark, source, target, ("set_status",), ("movies",))
    return _commit_edit(
        draft, updates.set_statuses(draft["movies"], edits.rows), same_titles=True
    )


def delete_comments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested comments, except those that a remaining reply depends on."""
    draft, edits, _ = _begin_edit(
        spark, source, target, ("delete_comment",), ("movie_comments",)
    )
    return _commit_edit(
        draft, deletes.delete_comments(draft["movie_comments"], edits.rows)
    )


def purge_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete movies and people by external id, with the movies' links, unless still referenced."""
    draft, edits, _ = _begin_edit(
        spark, source, target, ("purge_title",), ("movies", "people")
    )
    return _commit_edit(draft, deletes.purge_titles(draft, edits.rows))


def erase_inactive_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete deactivated accounts and every row that references them, and report the row counts.

    Earlier store versions retain those rows until the folders in `unused_folders` are removed.
    """
    draft = Store(spark, target).draft(seed=open_tables(spark, source))
    counters.init_counters(draft, ("users", "movie_comments", "watch_history"))
    before = {name: draft[name] for name in erasure.AUDIENCE_TABLES}
    with kept_current(draft):
        erasure.erase_users(draft, erasure.IS_INACTIVE)
    return erasure.build_erasure_report(before, draft.commit())


def merge_duplicate_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Deduplicate movies and people by external id, and remap the foreign keys to them."""
    draft = Store(spark, target).draft(seed=open_tables(spark, source))
    with kept_current(draft):
        report = merge_duplicates(draft)
    draft.commit()
    return report


def run_edit_script(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply all five kinds of edit as one new version, and count the changes per table."""
    source_tables = open_tables(spark, source)
    draft = Store(spark, target).draft(seed=source_tables)
    with kept_current(draft):
        change_counts = script.apply_edit_script(
            source_tables["change_log"], draft, resolve_load_time(now)
        )
    draft.commit()
    return change_counts


def replay_movie_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Apply the committed inserts, updates and purges to the movies table in log order."""
    draft, edits, start_ids = _begin_edit(
        spark, source, target, MOVIE_KINDS, ("movies",)
    )
    movies, next_id = replay.replay_movies(
        draft["movies"],
        edits.rows,
        replay.LOG_ORDER,
        start_ids["movies"],
        resolve_load_time(now),
    )
    with kept_current(draft):
        draft.replace("movies", movies)
    draft.next_ids["movies"] = next_id
    return draft.commit()["movies"].select("movie_id", "imdb_id", "title", "status")


def merge_ratings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the ratings from `source` into the target, keeping one per user and movie."""
    return ratings.upsert_ratings(
        Store(spark, target), open_tables(spark, source)["ratings"]
    )
