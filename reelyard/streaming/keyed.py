"""Merge-on-read tables whose lookup and upsert cost scales with the number of keys in a batch.

Changed rows are appended as revisions without rewriting existing data. A write is compacted with
earlier ones only while they are of similar size. A table therefore consists of O(log n) writes,
and each row is rewritten O(log n) times, regardless of key distribution.

Each write is hash-partitioned, with more partitions for more rows, and sorted within partitions.
A lookup reads only the partitions of its keys and, for a small key set, only some of their pages.
"""

from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from reelyard.layout.skipping import get_bloom_filter_options
from reelyard.operators.lineage import Saved
from reelyard.operators.matching import SMALL_KEY_SET_SIZE, keep_matching, with_values
from reelyard.sources import revisions
from reelyard.sources.store import Draft, WriteLayout, Tables

DEFAULT_PARTITION_ROWS = 1_000_000

# An earlier write is compacted with the new rows if it has at most this many times as many rows.
_GROWTH_FACTOR = 4
_MAX_PARTITIONS = 2**16
_PARTITION_ROWS_STATE_KEY = "section_rows"


def set_partition_rows(draft: Draft, rows: int) -> None:
    """Set the target rows per partition for future writes. Earlier writes remain readable."""
    if rows < 1:
        raise ValueError("A section must have room for at least one row")
    draft.state[_PARTITION_ROWS_STATE_KEY] = rows


def compact_revisions(draft: Draft, name: str) -> None:
    """Compact a table's revisions into its base data. Copies of the table remain valid."""
    location = draft.locations[name]
    if location.revisions:
        copies = {
            copy_name: loc
            for copy_name, loc in draft.locations.items()
            if loc.copy_of == name
        }
        table = KeyedTable(name, location.key, location.filed_by, location.copy_of)
        table.replace(draft, draft[name], sum(location.write_rows))
        draft.locations.update(copies)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`, hash-partitioned and looked up by the `filed_by` columns.

    The `filed_by` values must never change for a given key.
    """

    name: str
    key: tuple[str, ...]
    filed_by: tuple[str, ...]
    copy_of: str | None = None

    def is_filed(self, draft: Draft) -> bool:
        """Return whether the table is hash-partitioned. A write by another job drops the layout."""
        return draft.locations[self.name].filed_by == self.filed_by and draft.holds(
            self.name
        )

    def matching(self, draft: Draft, lookup_keys: Saved) -> DataFrame:
        """Return the current rows that match `lookup_keys` on the `filed_by` columns."""
        lookup_keys, location = (
            lookup_keys.only(*self.filed_by),
            draft.locations[self.name],
        )
        if not (location.folders and self.is_filed(draft)):
            return keep_matching(draft[self.name], lookup_keys)
        pushdown_filter = None
        first_column = self.filed_by[0]
        if lookup_keys.count <= SMALL_KEY_SET_SIZE:
            values = [
                value
                for (value,) in lookup_keys.rows.select(first_column).dropna().collect()
            ]
            pushdown_filter = partial(with_values, column=first_column, values=values)
        candidates = draft.revised(
            self.name, self._sections_for(draft, lookup_keys.rows), pushdown_filter
        )
        return keep_matching(candidates, lookup_keys)

    def change(self, draft: Draft, changes: Saved) -> None:
        """Upsert rows and delete those marked `REMOVED`.

        Keys must be distinct. Call at most once per version.
        """
        if not changes.count:
            return
        location = draft.locations[self.name]
        row_count = changes.count
        rows = changes.rows
        if revisions.REMOVED not in rows.columns:
            rows = rows.withColumn(revisions.REMOVED, lit(False))
        schema = revisions.revision_schema(location.schema)
        rows = rows.withColumn(revisions.NUMBER, lit(draft.version)).to(schema)
        if not self.is_filed(draft):
            existing = draft[self.name]
            row_count += existing.count() if location.folders else 0
            self.replace(draft, revisions.applied(existing, rows, self.key), row_count)
            return

        writes = list(revisions.group_partitions_by_write(location.revisions).values())
        paths_to_compact = []
        write_sizes = list(location.write_rows)
        while write_sizes and write_sizes[-1] <= _GROWTH_FACTOR * row_count:
            row_count += write_sizes.pop()
            paths_to_compact += writes.pop() if writes else []
        if not write_sizes:
            self.replace(
                draft, revisions.applied(draft[self.name], rows, self.key), row_count
            )
            return
        if paths_to_compact:
            previous_revisions = draft.spark.read.schema(schema).parquet(
                *paths_to_compact
            )
            rows = revisions.latest(previous_revisions.union(rows), self.key)
        staging_table = f"{self.name}_revisions"
        write_sizes.append(
            draft.replace(staging_table, rows, self._filing(draft, row_count))
        )
        writes.append(draft.locations.pop(staging_table).folders)
        self._attach(draft, tuple(chain(*writes)), tuple(write_sizes))

    def replace(self, draft: Draft, rows: DataFrame, max_rows: int) -> None:
        """Overwrite the table with `rows`, choosing the partition count for up to `max_rows` rows."""
        self._attach(
            draft, (), (draft.replace(self.name, rows, self._filing(draft, max_rows)),)
        )

    def _attach(
        self,
        draft: Draft,
        revision_paths: tuple[str, ...],
        write_sizes: tuple[int, ...],
    ) -> None:
        location = draft.locations[self.name]
        layout = {"key": self.key, "filed_by": self.filed_by, "copy_of": self.copy_of}
        layout |= {"revisions": revision_paths, "write_rows": write_sizes}
        draft.attach(self.name, location.schema, *location.folders, **layout)

    def _filing(self, draft: Draft, rows: int) -> WriteLayout:
        """Build the layout for a write of `rows` rows.

        The partition count is a power of two, so each partition maps to exactly one partition of
        any write with fewer partitions.
        """
        exponent = (
            max(rows - 1, 0)
            // draft.state.get(_PARTITION_ROWS_STATE_KEY, DEFAULT_PARTITION_ROWS)
        ).bit_length()
        num_partitions = min(2**exponent, _MAX_PARTITIONS)
        partition_column = expr(
            f"concat({self._place(num_partitions)}, 'of{num_partitions}')"
        )
        return WriteLayout(partition_column, self.filed_by, get_bloom_filter_options())

    def _place(self, num_partitions: int) -> str:
        return f"pmod(xxhash64({', '.join(self.filed_by)}), {num_partitions})"

    def _sections_for(self, tables: Tables, lookup_keys: DataFrame) -> set[str]:
        """Return the partition paths that may contain the keys. Collects one id per partition."""
        location = tables.locations[self.name]
        labels = {path: _label(path) for path in location.all_folders}
        partition_counts = {count for _, count in labels.values()}
        if max(partition_counts) == 1:
            return set(labels)
        buckets = (
            lookup_keys.selectExpr(self._place(max(partition_counts)))
            .distinct()
            .collect()
        )
        matching_labels = {
            (bucket % count, count)
            for (bucket,) in buckets
            for count in partition_counts
        }
        return {path for path, label in labels.items() if label in matching_labels}


def _label(path: str) -> tuple[int, int]:
    bucket, num_partitions = path.rpartition("=")[2].split("of")
    return int(bucket), int(num_partitions)
