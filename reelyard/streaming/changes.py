"""Change data capture (CDC) for the movies table, where transactions may span micro-batches.

Movies are partitioned by title, with a secondary index (`movie_directory`) partitioned by external
id. Each batch reads only the partitions its statements can affect and writes only changed movies.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from reelyard.concurrency import run_concurrently
from reelyard.edits.counters import init_counters
from reelyard.edits.replay import COMMIT_ORDER, replay_movies
from reelyard.edits.statements import MOVIE_KINDS, consume_unapplied_edits
from reelyard.functions.times import resolve_load_time
from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.matching import keep_matching
from reelyard.schema import CHANGE_LOG
from reelyard.sources.revisions import REMOVED
from reelyard.sources.store import Draft
from reelyard.streaming.keyed import KeyedTable, set_partition_rows
from reelyard.streaming.runner import Consumer

# State tables: buffered statements of uncommitted transactions, and ids of committed transactions.
_PENDING_TABLE = "open_statements"
_ENDED_TRANSACTIONS = KeyedTable(
    "ended_transactions", key=("txn_id",), filed_by=("txn_id",)
)
_TABLE_SCHEMAS = {_ENDED_TRANSACTIONS.name: "txn_id bigint"}

_MOVIES = KeyedTable("movies", key=("movie_id",), filed_by=("title",))

# The index is a derived copy, so it is dropped when another job writes `movies` and later rebuilt.
_MOVIE_DIRECTORY = KeyedTable(
    "movie_directory", key=("movie_id",), filed_by=("imdb_id",), copy_of="movies"
)
_DIRECTORY_COLUMNS = ("movie_id", "imdb_id", "title")

_RELEVANT_KINDS = (*MOVIE_KINDS, "savepoint", "rollback_to", "commit")
_READ_THROUGH = "change_log_read_through"
_READ_AHEAD = "change_log_read_ahead"


def filter_relevant_statements(change_log_df: DataFrame) -> DataFrame:
    """Keep statements relevant to movies, adding the file modification time as `delivered_at`."""
    timestamped_df = change_log_df.selectExpr(
        "*", "unix_millis(_metadata.file_modification_time) AS delivered_at"
    )
    return timestamped_df.where(f"txn_id IS NOT NULL AND kind IN {_RELEVANT_KINDS}")


def create_cdc_consumer(
    read_change_log: Callable[[], DataFrame], now: datetime | None, section_rows: int
) -> Consumer:
    """Create a consumer that updates `movies` from the output of `filter_relevant_statements`.

    `read_change_log` reads all files delivered so far. New movies are timestamped with `now`, or
    with the processing time if it is None.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        set_partition_rows(draft, section_rows)
        unprocessed = _read_unprocessed_statements(
            draft, batch_df, filter_relevant_statements(read_change_log())
        )
        if unprocessed.count:
            _apply_statements(draft, unprocessed, resolve_load_time(now))

    return Consumer("movie_changes", apply_batch, _TABLE_SCHEMAS)


def _read_unprocessed_statements(
    draft: Draft, batch_df: DataFrame, change_log_df: DataFrame
) -> Saved:
    """Return all unprocessed statements up to the batch's highest `change_id`.

    Spark processes a backlog in file modification order, which may differ from `change_id` order.
    Earlier statements are therefore read ahead from pending files and skipped when their own batch
    arrives. A statement delivered after a later one has been applied fails the stream.
    """
    batch = save(
        batch_df, first="min(change_id)", last="max(change_id)", at="max(delivered_at)"
    )
    if not batch.count:
        return batch
    min_change_id, max_change_id, max_delivered_at = batch.metrics.values()
    high_water_mark = draft.state.get(_READ_THROUGH)
    unprocessed_filter = (
        "true" if high_water_mark is None else f"change_id > {high_water_mark}"
    )
    read_ahead_df = change_log_df.where(
        f"delivered_at >= {max_delivered_at} AND change_id <= {max_change_id}"
    ).join(batch.only("change_id").lookup, "change_id", "left_anti")
    unprocessed = save(
        union_all([batch.rows, read_ahead_df])
        .where(unprocessed_filter)
        .drop("delivered_at")
    )
    draft.state[_READ_AHEAD] = (
        draft.state.get(_READ_AHEAD, 0) + unprocessed.count - batch.count
    )
    if draft.state[_READ_AHEAD] < 0:
        raise ValueError(
            f"Statement {min_change_id} arrived after statement {high_water_mark}"
        )
    if unprocessed.count:
        draft.state[_READ_THROUGH] = max_change_id
    return unprocessed


def _apply_statements(draft: Draft, statements: Saved, now: datetime) -> None:
    """Apply committed transactions and buffer the rest, ignoring statements after their commit."""
    draft.create_if_missing(_PENDING_TABLE, CHANGE_LOG)
    ended_txns_df = _ENDED_TRANSACTIONS.matching(draft, statements)
    active_statements_df = union_all(
        [
            draft[_PENDING_TABLE],
            skew_join(statements.rows, ended_txns_df, "txn_id", "left_anti"),
        ]
    )
    committed_txns_df = (
        active_statements_df.where("kind = 'commit'").select("txn_id").distinct()
    )
    run_concurrently(
        draft.spark,
        lambda: _apply_committed(draft, active_statements_df, now),
        lambda: draft.replace(
            _PENDING_TABLE,
            skew_join(active_statements_df, committed_txns_df, "txn_id", "left_anti"),
        ),
        lambda: _ENDED_TRANSACTIONS.change(draft, save(committed_txns_df)),
    )


def _apply_committed(draft: Draft, statements_df: DataFrame, now: datetime) -> None:
    edits = consume_unapplied_edits(statements_df, draft, MOVIE_KINDS)
    if not edits.count:
        return
    index_location = draft.locations.get(_MOVIE_DIRECTORY.name)
    next_id = init_counters(draft, ["movies"])["movies"]
    before_df = checkpoint(_find_affected_movies(draft, edits))
    after_df, next_id = replay_movies(before_df, edits.rows, COMMIT_ORDER, next_id, now)
    changes = save(_diff_movies(before_df, after_df))
    _MOVIES.change(draft, changes)
    if index_location:
        draft.locations[_MOVIE_DIRECTORY.name] = index_location
        _MOVIE_DIRECTORY.change(draft, save(changes.rows.where("NOT is_update")))
    elif changes.count:
        _MOVIE_DIRECTORY.replace(
            draft, draft["movies"].select(*_DIRECTORY_COLUMNS), draft.written["movies"]
        )
    draft.next_ids["movies"] = next_id


def _find_affected_movies(draft: Draft, edits: Saved) -> DataFrame:
    """Return the movies that the edits reference by title or external id.

    A movie referenced only by id can only be deleted or conflict with an insert, so its index
    entry is sufficient and the full row is not needed.
    """
    title_matches_df = _MOVIES.matching(draft, edits.where("kind = 'set_status'"))
    imdb_ids = edits.where("kind <> 'set_status'").only("imdb_id")
    has_index = _MOVIE_DIRECTORY.name in draft
    id_matches_df = (
        _MOVIE_DIRECTORY.matching(draft, imdb_ids)
        if has_index
        else keep_matching(draft["movies"], imdb_ids)
    )
    return union_all(
        [
            title_matches_df,
            id_matches_df.join(
                title_matches_df.select("movie_id"), "movie_id", "left_anti"
            ),
        ]
    )


def _diff_movies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the inserted, deleted (`REMOVED`) and updated (`is_update`) movies."""
    old_df = before_df.selectExpr(
        "movie_id", f"struct({', '.join(after_df.columns)}) AS old"
    )
    new_df = after_df.selectExpr("movie_id", "struct(*) AS new")
    return (
        old_df.join(new_df, "movie_id", "full")
        .where("old IS DISTINCT FROM new")
        .withColumn("row", coalesce("new", "old"))
        .selectExpr(
            "row.*",
            f"new IS NULL AS {REMOVED}",
            "old IS NOT NULL AND new IS NOT NULL AS is_update",
        )
    )
