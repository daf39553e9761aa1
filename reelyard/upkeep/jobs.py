"""Store maintenance jobs. Each operates on the store at `source`, unless it takes a `target`."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.concurrency import map_concurrently
from reelyard.layout.grouped import get_grouping
from reelyard.layout.pieces import compact_segments
from reelyard.operators.frames import literal_frame
from reelyard.sources import files
from reelyard.sources.store import Store, open_tables
from reelyard.streaming.keyed import compact_revisions
from reelyard.upkeep import batches, versions

_LISTING_SCHEMA = "table_name string, version bigint, row_count bigint, folders int, description string"


def apply_batch(
    spark: SparkSession, source: str, target: str | None = None, batch_no: int = 1
) -> DataFrame:
    """Apply one batch of activity and edits to a store, and return the affected movies' totals.

    `source` contains any of `movie_comments`, `ratings`, `watch_history` and `change_log`. If
    `target` has no users and movies, they are loaded from `source` first. Batch numbers must be
    increasing; reapplying a batch number is a no-op.
    """
    source_tables = open_tables(spark, source)
    store = Store(spark, target)
    batch = {
        name: source_tables[name]
        for name in batches.CONTENTS
        if source_tables.has_files(name)
    }
    if not batch:
        raise ValueError(f"There is none of {', '.join(batches.CONTENTS)} at {source}")
    batches.initialize_store(store, source_tables)
    snapshot = batches.apply_batch(store, batch_no, batch)
    return snapshot[batches.FIGURES].where(f"batch_no = {batch_no}")


def list_tables(spark: SparkSession, source: str) -> DataFrame:
    """List the tables in the latest version with their row and folder counts."""
    tables = Store(spark, source).latest()
    row_counts = map_concurrently(spark, lambda name: tables[name].count(), tables)
    listing = [
        (
            name,
            tables.version,
            row_counts[name],
            len(location.all_folders),
            location.description,
        )
        for name, location in sorted(tables.locations.items())
    ]
    return literal_frame(spark, listing, _LISTING_SCHEMA)


def compare_versions(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Count the rows added to and removed from each of the ten tables between two versions.

    `until` defaults to the latest version, and `since` to the one before `until`. The differing
    rows are written to the store at `target`.
    """
    store = Store(spark, source)
    new = store.latest() if until is None else store.at(until)
    old = store.at(max(new.version - 1, 0) if since is None else since)
    return versions.write_version_diff(old, new, Store(spark, target))


def compact_store(spark: SparkSession, source: str) -> DataFrame:
    """Compact the folders written by appends and streams, and list the resulting tables.

    A bucketed table that has grown is rebucketed to suit its current size.
    """
    draft = Store(spark, source).draft()
    original_locations = dict(draft.locations)
    for name in original_locations:
        compact_revisions(draft, name)
    map_concurrently(spark, draft.compact, draft)
    for name in [name for name in draft if get_grouping(draft, name)]:
        compact_segments(draft, name)
    if draft.locations != original_locations:
        draft.commit()
    return list_tables(spark, source)


def unused_folders(
    spark: SparkSession, source: str, keep_versions: int = 1
) -> DataFrame:
    """List data folders unreferenced by the last `keep_versions` versions, for manual cleanup.

    Uncommitted folders of a running job are listed too, so run this between jobs.
    """
    store = Store(spark, source)
    latest_version = store.latest().version
    retained = (
        store.at(version)
        for version in range(latest_version, max(latest_version - keep_versions, 0), -1)
    )
    referenced = {
        f
        for tables in retained
        for location in tables.locations.values()
        for f in location.all_folders
    }
    # When a folder's partitions or segments are referenced individually, some may be superseded.
    partitioned_folders = {folder.rsplit("/", 1)[0] for folder in referenced}
    unused = [
        (path,)
        for folder in store.data_folders()
        for path in (
            files.matching(spark, f"{folder}/*=*")
            if folder in partitioned_folders
            else [folder]
        )
        if path not in referenced
    ]
    return literal_frame(spark, unused, "folder string")
