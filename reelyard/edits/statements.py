"""Resolve commits and rollbacks in the change log, and track which edits a store has applied."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import union_all
from reelyard.operators.joins import join_aggregates, skew_join
from reelyard.operators.lineage import Saved, save
from reelyard.operators.numbering import number_rows
from reelyard.operators.windows import STRETCH_ROWS, id_chunk_sql, add_running_aggregate
from reelyard.sources.store import Draft

MOVIE_KINDS = ("add_movie", "set_status", "purge_title")
EDIT_KINDS = (*MOVIE_KINDS, "delete_comment", "add_genre")

_VALUES = (
    "imdb_id",
    "title",
    "status",
    "genre_ref",
    "person_name",
    "comment_id",
    "tag",
)
_COMMIT_ID = "min(IF(kind = 'commit', change_id, NULL)) AS commit_id"


def get_committed_edits(change_log: DataFrame) -> DataFrame:
    """Return edits that were committed and not rolled back, with their values and `commit_id`.

    A transaction ends at its first commit. A rollback undoes every statement since the latest
    preceding savepoint with the same name, so an edit is undone if any later rollback targets a
    savepoint before it.
    """
    transactional_log = change_log.where("txn_id IS NOT NULL")
    statements = transactional_log.select("change_id", "txn_id", "kind", *_VALUES)
    transactions = save(
        statements.groupBy("txn_id").agg(expr(_COMMIT_ID), expr("count(*) AS length")),
        oversized=f"count_if(length > {STRETCH_ROWS})",
    )
    chunk_expr = None
    if transactions.metrics["oversized"]:
        # Ids can have arbitrarily large gaps, so chunk long transactions by row number instead.
        statements = number_rows(statements, ["change_id"], "position").rows
        chunk_expr = id_chunk_sql("position")

    savepoint_events = statements.where(
        "kind IN ('savepoint', 'rollback_to') AND tag IS NOT NULL"
    )
    rollbacks = add_running_aggregate(
        savepoint_events,
        "back_to",
        "max",
        "IF(kind = 'savepoint', change_id, NULL)",
        by=["txn_id", "tag"],
        order_by=["change_id"],
        stretch=chunk_expr,
    ).where("kind = 'rollback_to'")
    edits_and_rollbacks = union_all(
        [statements.where(f"kind IN {EDIT_KINDS}"), rollbacks]
    )
    commits = transactions.only("txn_id", "commit_id").lookup
    with_rollback_bounds = add_running_aggregate(
        skew_join(edits_and_rollbacks, commits, "txn_id").where(
            "change_id < commit_id"
        ),
        "undone_from",
        "min",
        "back_to",
        by=["txn_id"],
        order_by=["change_id"],
        stretch=chunk_expr,
        backwards=True,
    )
    committed = with_rollback_bounds.where(
        "kind <> 'rollback_to' AND (undone_from < change_id) IS NOT TRUE"
    )
    return committed.select("change_id", "txn_id", "kind", "commit_id", *_VALUES)


def summarise_transactions(change_log: DataFrame) -> DataFrame:
    """Return each transaction's first and commit ids, rollback count, and edit counts."""
    committed_counts = (
        get_committed_edits(change_log)
        .groupBy("txn_id")
        .agg(expr("count(*) AS edits_lasting"))
    )
    transaction_stats = (
        change_log.where("txn_id IS NOT NULL")
        .groupBy("txn_id")
        .agg(
            expr("min(change_id) AS first_change_id"),
            expr(_COMMIT_ID),
            expr("count_if(kind = 'rollback_to') AS rollbacks"),
            expr(f"count_if(kind IN {EDIT_KINDS}) AS edits_sent"),
        )
    )
    return join_aggregates(
        transaction_stats, "txn_id", committed_counts, zero=["edits_lasting"]
    )


def consume_unapplied_edits(
    change_log: DataFrame, draft: Draft, kinds: Collection[str]
) -> Saved:
    """Return unapplied committed edits of the given kinds and mark them as applied in `draft`.

    Each kind has a high-water mark: its last applied commit id. It is published together with the
    changed tables, so a job that is interrupted and rerun neither repeats nor skips a statement.
    """
    high_water_marks = draft.applied_through
    is_unapplied = " OR ".join(
        f"kind = '{kind}'"
        + (
            f" AND commit_id > {high_water_marks[kind]}"
            if kind in high_water_marks
            else ""
        )
        for kind in kinds
    )
    edits = save(
        get_committed_edits(change_log).where(is_unapplied), last="max(commit_id)"
    )
    if edits.count:
        last_commit_id = edits.metrics["last"]
        high_water_marks.update(
            {
                kind: max(last_commit_id, high_water_marks.get(kind, last_commit_id))
                for kind in kinds
            }
        )
    return edits
