"""Incrementally update a bucketed store from numbered batches of new activity and edits.

A batch is validated against the declared constraints and the stored data, and modifies only the
affected segments. Its rows, quarantined rows, statistics and batch number are committed atomically
as one version, so a restarted job applies each batch exactly once.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from reelyard.catalogue.views import get_table_or_summary
from reelyard.concurrency import map_concurrently, run_concurrently
from reelyard.edits.counters import init_counters
from reelyard.edits.deletes import delete_comments
from reelyard.edits.result import REJECTED_STATEMENTS_TABLE
from reelyard.edits.statements import consume_unapplied_edits
from reelyard.edits.updates import set_statuses
from reelyard.layout.arrangements import kept_current
from reelyard.layout.grouped import (
    GROUPINGS,
    get_grouping,
    get_matching_folders,
    store_grouped,
)
from reelyard.layout.pieces import apply_segment_changes, measured
from reelyard.operators.frames import empty_frame, union_all
from reelyard.operators.joins import join_aggregates
from reelyard.operators.lineage import Saved, checkpoint, save
from reelyard.operators.matching import keep_matching
from reelyard.plans.loading import quarantine_of
from reelyard.quality.parents import distinct_parent_ids
from reelyard.quality.screening import validate_rows
from reelyard.schema import TABLES, Table
from reelyard.sources.store import Draft, Store, Tables

log = logging.getLogger(__name__)

# Table with one row per batch and affected movie, holding the movie's totals after that batch.
FIGURES = "batch_figures"

# The tables that a batch may contain.
CONTENTS = (*GROUPINGS, "change_log")

_PARENTS = ("users", "movies")
_EDIT_KINDS = ("set_status", "delete_comment")


def batch_quarantine_of(name: str) -> str:
    """Return the name of the quarantine table for a table's rejected rows and their `batch_no`."""
    return f"batch_rejected_{name}"


def initialize_store(store: Store, given: Mapping[str, DataFrame]) -> None:
    """Validate and load the given users and movies, if the store does not have them yet."""
    draft = store.draft()

    def load_table(name: str) -> None:
        accepted, rejected = validate_rows(TABLES[name], given[name], parents={})
        draft.replace_all({name: accepted, quarantine_of(name): rejected})

    if map_concurrently(
        store.spark, load_table, [name for name in _PARENTS if name not in draft]
    ):
        draft.commit()


def apply_batch(store: Store, batch_no: int, batch: Mapping[str, DataFrame]) -> Tables:
    """Atomically apply a batch of any `CONTENTS` tables to a store that has users and movies.

    New comments, ratings and watch events are validated as in a full load, with stored rows taking
    precedence. A stored rating is therefore never overwritten, and a reply's parent must be in the
    store or the batch. The change log's committed status updates and comment deletes are applied next.

    An already applied batch number is skipped, and an unused one below the latest raises
    `ValueError`. Tables that are not bucketed yet are bucketed once, as part of the batch.
    """
    draft = store.draft()
    if batch_no in draft.batches:
        log.warning("Batch %d was applied before and is skipped", batch_no)
        return store.latest()
    if batch_no < max(draft.batches, default=batch_no):
        raise ValueError(f"Batch {batch_no} arrived after batch {max(draft.batches)}")

    with kept_current(draft, same_titles=True):
        _prepare_tables(draft)
        changed_dfs = [empty_frame(store.spark, "movie_id bigint")]
        if activity_tables := [name for name in GROUPINGS if name in batch]:
            append_table = partial(
                _append_activity,
                draft,
                batch_no,
                batch,
                distinct_parent_ids(draft, _PARENTS),
            )
            changed_dfs += map_concurrently(
                store.spark, append_table, activity_tables
            ).values()
        if "change_log" in batch:
            changed_dfs += _apply_edits(draft, batch["change_log"])
    affected_ids = save(
        union_all(df.select("movie_id") for df in changed_dfs).distinct()
    )
    draft.append(
        FIGURES,
        _compute_movie_stats(draft, affected_ids).select(
            lit(batch_no).alias("batch_no"), "*"
        ),
    )
    draft.batches.append(batch_no)
    return draft.commit()


def _prepare_tables(draft: Draft) -> None:
    if not draft.batches:
        for name in (FIGURES, *map(batch_quarantine_of, GROUPINGS)):
            draft.drop(name)
    for name in GROUPINGS:
        draft.create_if_missing(name, TABLES[name].struct)
    init_counters(draft, ("movies", "movie_comments", "watch_history"))
    unbucketed = [
        name for name in ("movies", *GROUPINGS) if not get_grouping(draft, name)
    ]
    store_grouped(draft, draft, unbucketed)


def _append_activity(
    draft: Draft,
    batch_no: int,
    batch: Mapping[str, DataFrame],
    parents: Mapping[str, Saved],
    name: str,
) -> DataFrame:
    """Append and return one table's valid rows, and quarantine the rest.

    Validation takes several passes, and a small batch may be filtered from a large source, so its
    rows are checkpointed. A batch into an empty table is a bulk load and is read from the source.
    """
    table = TABLES[name]
    rows = batch[name].select(*TABLES[name].columns)
    existing_keys = None
    if draft.locations[name].folders:
        rows = checkpoint(rows)
        existing_keys = _find_existing_keys(draft, table, rows)
    accepted, rejected = validate_rows(table, rows, parents, existing_keys)
    added, rejected = measured(name, accepted), rejected.withColumn(
        "batch_no", lit(batch_no)
    )
    run_concurrently(
        draft.spark,
        lambda: apply_segment_changes(draft, name, added, removed=None),
        lambda: draft.append(batch_quarantine_of(name), rejected),
    )
    return added.rows


def _find_existing_keys(tables: Tables, table: Table, rows: DataFrame) -> Saved:
    """Return the stored primary keys that the new rows duplicate or reference as their parent.

    Only key columns are read. Buckets are pruned when the key determines the bucket, and row groups
    are pruned by the range of the new ids, which for increasing ids leaves only the latest few.
    """
    candidate_keys = rows.select(*table.key)
    for foreign_key in table.foreign_keys:
        if foreign_key.parent == table.name:
            candidate_keys = candidate_keys.union(rows.select(foreign_key.column))
    leading_column = table.key[0]
    lookup_keys = save(
        candidate_keys.dropna(),
        low=f"min({leading_column})",
        high=f"max({leading_column})",
    )
    in_range = col(leading_column).between(
        lookup_keys.metrics["low"], lookup_keys.metrics["high"]
    )
    return save(
        _read_matching_rows(tables, table.name, lookup_keys)
        .where(in_range)
        .select(*table.key)
        .distinct()
    )


def _apply_edits(draft: Draft, change_log: DataFrame) -> list[DataFrame]:
    """Apply status updates and comment deletes, and return the keys of the affected rows."""
    edits = consume_unapplied_edits(change_log, draft, _EDIT_KINDS).rows

    def apply_updates() -> tuple[DataFrame, DataFrame]:
        result = set_statuses(draft["movies"], edits)
        updated_keys = save(
            result.report.where("NOT status <=> old_status").select("movie_id")
        )
        updated_movies = measured(
            "movies", keep_matching(result.rewritten["movies"], updated_keys)
        )
        apply_segment_changes(draft, "movies", updated_movies, updated_keys)
        return updated_keys.rows, result.refused

    def apply_deletes() -> tuple[DataFrame, DataFrame]:
        result = delete_comments(draft["movie_comments"], edits)
        keys = draft["movie_comments"].select("movie_id", "comment_id")
        deleted_keys = save(keep_matching(keys, result.removed["movie_comments"]))
        apply_segment_changes(draft, "movie_comments", None, deleted_keys)
        return deleted_keys.rows, result.refused

    changed_dfs, rejected_dfs = zip(
        *run_concurrently(draft.spark, apply_updates, apply_deletes), strict=True
    )
    draft.append(REJECTED_STATEMENTS_TABLE, union_all(rejected_dfs))
    return list(changed_dfs)


def _compute_movie_stats(tables: Tables, movie_ids: Saved) -> DataFrame:
    """Compute the status and totals of the given movies from the stored files."""
    names = ("movies", *GROUPINGS)
    filtered = map_concurrently(
        tables.spark, lambda name: _read_matching_rows(tables, name, movie_ids), names
    )
    return join_aggregates(
        filtered["movies"].select("movie_id", "status"),
        "movie_id",
        filtered["watch_history"]
        .groupBy("movie_id")
        .agg(expr("count(*) AS watch_count")),
        get_table_or_summary("comment_counts", filtered).withColumnRenamed(
            "comments", "comment_count"
        ),
        get_table_or_summary("average_scores", filtered),
        zero=["watch_count", "comment_count"],
    )


def _read_matching_rows(tables: Tables, name: str, keys: Saved) -> DataFrame:
    return keep_matching(
        tables.read(name, get_matching_folders(tables, name, keys.rows)), keys
    )
