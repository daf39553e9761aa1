"""Incremental changes to a bucketed table, at a cost proportional to the changed rows.

Inserts append a new segment to each affected bucket without rewriting existing data. Deletes
rewrite only the segments that contain the deleted rows. All other files are left untouched, and
the table stays bucketed.
"""

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from reelyard.layout import grouped
from reelyard.layout.grouped import bucket_of, get_grouping, get_matching_folders
from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved, save
from reelyard.operators.matching import drop_matching, keep_matching
from reelyard.schema import TABLES
from reelyard.sources.store import Draft, Tables

# Once a bucket has this many segments, the next insert into it compacts all but the oldest.
MOST_PIECES = 16


def change_rows(
    draft: Draft,
    name: str,
    added: DataFrame | None = None,
    removed: Saved | None = None,
) -> None:
    """Delete the rows that match `removed`, then insert `added`. Pass both for an update.

    An unbucketed table is appended to if there are only inserts, and fully rewritten otherwise.
    """
    if get_grouping(draft, name):
        apply_segment_changes(
            draft, name, None if added is None else measured(name, added), removed
        )
    elif removed is None:
        draft.append(name, added)
    else:
        remaining = drop_matching(draft[name], removed)
        draft.replace(
            name, remaining if added is None else union_all([remaining, added])
        )


def measured(name: str, rows: DataFrame) -> Saved:
    """Materialize a table's new rows with the metrics that `apply_segment_changes` needs."""
    table = TABLES[name]
    metrics = {"next_id": table.next_id} if table.sequence else {}
    return save(rows.select(*table.columns).to(table.struct), **metrics)


def apply_segment_changes(
    draft: Draft, name: str, added: Saved | None, removed: Saved | None
) -> None:
    """Apply deletes and inserts to a bucketed table. `added` must be prepared with `measured`."""
    added, removed = (
        delta if delta and delta.count else None for delta in (added, removed)
    )
    grouping = get_grouping(draft, name)
    segments = draft.locations[name].folders
    if added and "next_id" in added.metrics and name in draft.next_ids:
        draft.next_ids[name] = max(draft.next_ids[name], added.metrics["next_id"])
    if added and not segments:
        grouped.store_grouped(
            draft, {name: added.rows}, [name], grouped.ROWS_PER_BUCKET
        )
        return

    to_rewrite = pieces_matching(draft, name, removed) if removed else set()
    if added:
        to_rewrite |= _get_segments_to_compact(draft, name, added.rows)
    if added and added.count > grouped.ROWS_PER_BUCKET:
        hot_key_threshold = max(
            grouped.ROWS_PER_BUCKET, added.count // grouping.buckets
        )
        cold_rows = added.rows.where(f"{grouping.bucket} IS NOT NULL")
        grouping = grouping.noting_keys_above(hot_key_threshold, cold_rows)
        # A key's rows are colocated, so a newly hot key's existing rows must leave their bucket.
        to_rewrite.update(
            get_matching_folders(
                draft, name, cold_rows.where(f"{grouping.bucket} IS NULL")
            )
        )
    if not (added or to_rewrite):
        return

    rows = draft.read(name, tuple(sorted(to_rewrite)))
    rows = drop_matching(rows, removed) if removed else rows
    rows = rows.unionByName(added.rows) if added else rows
    unchanged = [segment for segment in segments if segment not in to_rewrite]
    grouping.attach(
        draft, [*unchanged, *grouping.write(draft.store, rows, is_whole=False)]
    )


def compact_segments(draft: Draft, name: str) -> None:
    """Rewrite a table if any bucket has multiple segments, recomputing its buckets and hot keys."""
    buckets = [
        b for b in map(bucket_of, draft.locations[name].folders) if b is not None
    ]
    if len(set(buckets)) < len(buckets):
        copies = {
            table: loc for table, loc in draft.locations.items() if loc.copy_of == name
        }
        grouped.store_grouped(draft, draft, [name])
        draft.locations.update(copies)


def pieces_matching(tables: Tables, name: str, keys: Saved) -> set[str]:
    """Return the segments with a row that matches `keys`, reading only the key columns."""
    candidates = get_matching_folders(tables, name, keys.rows)
    return _find_matching_segments(
        tables, name, candidates, lambda df: keep_matching(df, keys)
    )


def pieces_where(tables: Tables, name: str, condition: Column) -> set[str]:
    """Return the segments with a row that satisfies `condition`, reading only its columns."""
    segments = tables.locations[name].folders
    return _find_matching_segments(
        tables, name, segments, lambda df: df.where(condition)
    )


def _find_matching_segments(
    tables: Tables,
    name: str,
    segments: tuple[str, ...],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> set[str]:
    if not segments:
        return set()
    # Spark escapes the paths it reports, but the suffix that identifies the segment is unaffected.
    suffix = regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1).alias(
        "_piece"
    )
    matches = filter_fn(tables.read(name, segments).select("*", suffix))
    suffixes = {value for (value,) in matches.select("_piece").distinct().collect()}
    return {
        segment for segment in segments if "/".join(segment.split("/")[-2:]) in suffixes
    }


def _get_segments_to_compact(draft: Draft, name: str, added: DataFrame) -> set[str]:
    """Return all but the oldest segment of each bucket that receives rows and is at the limit."""
    by_bucket = defaultdict(list)
    for segment in draft.locations[name].folders:
        by_bucket[bucket_of(segment)].append(segment)
    by_bucket.pop(None, None)
    candidates = {
        s
        for paths in by_bucket.values()
        if len(paths) >= MOST_PIECES
        for s in paths[1:]
    }
    return candidates and candidates.intersection(
        get_matching_folders(draft, name, added)
    )
