"""A versioned store of Parquet tables with atomic multi-table commits.

Spark commits one directory at a time, but a load or an edit changes several tables. Data is
therefore never overwritten: every write goes to a new directory, and a numbered JSON manifest,
created last, lists each table's directories. Readers use the highest version. A job that fails
before writing its manifest has no visible effect. A store supports only one writer at a time.
"""

import copy
import dataclasses
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from reelyard.concurrency import map_concurrently
from reelyard.operators.frames import empty_frame
from reelyard.schema import RAW_INPUTS, TABLES
from reelyard.session import shuffle_partitions
from reelyard.sources import files, revisions
from reelyard.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

_VERSIONS_DIR = "_versions"
_PARTITION_COLUMN = "section"
_FOLDER_FIELDS = ("folders", "revisions")

# High enough that table partitions rarely share a task. AQE coalesces or splits tasks as needed.
_PARTITIONED_WRITE_TASKS = 256


@dataclasses.dataclass(frozen=True)
class TableLocation:
    """A table's schema, data directories and physical layout.

    If `buckets` is set, rows are hashed by key into that many groups of directories, except for
    rows with `hot_keys`. A table that is a `copy_of` another is dropped as soon as its source
    changes, so it is never stale.

    A table that a stream upserts by `key` is partitioned by the `filed_by` columns and may also
    have `revisions` directories. `write_rows` holds the row count of each write, base data first.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    description: str = ""
    buckets: int | None = None
    copy_of: str | None = None
    format: str = "parquet"
    hot_keys: tuple[int, ...] = ()
    key: tuple[str, ...] = ()
    filed_by: tuple[str, ...] = ()
    revisions: tuple[str, ...] = ()
    write_rows: tuple[int, ...] = ()

    @property
    def all_folders(self) -> tuple[str, ...]:
        """The base data directories followed by the revision directories."""
        return self.folders + self.revisions


@dataclasses.dataclass(frozen=True)
class WriteLayout:
    """A write's partition expression (`section`), per-partition `order` and Parquet `options`."""

    section: Column | None = None
    order: tuple[str, ...] = ()
    options: Mapping[str, str] = dataclasses.field(default_factory=dict)


def _parse_partition_value(folder: str) -> str | None:
    name, _, value = folder.rsplit("/", 1)[-1].partition("=")
    return value if name == _PARTITION_COLUMN else None


class Tables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames, each read with an explicit schema.

    `state` holds metadata versioned with the tables, such as id counters and change log offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, TableLocation],
        state: Mapping | None = None,
        version: int = 0,
    ):
        self.spark = spark
        self.locations = dict(locations)
        self.state = copy.deepcopy(dict(state or {}))
        self.version = version
        self._frames: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"There is no table {name!r}, only {sorted(self)}")
        return self.read(name, self.locations[name].folders)

    def __contains__(self, name: object) -> bool:
        return name in self.locations

    def __iter__(self) -> Iterator[str]:
        return iter(self.locations)

    def __len__(self) -> int:
        return len(self.locations)

    @property
    def next_ids(self) -> dict[str, int]:
        """The next id for each written table that has an id sequence. Writes never decrease it."""
        return self.state.setdefault("next_ids", {})

    @property
    def applied_through(self) -> dict[str, int]:
        """The last applied change log commit for each statement kind."""
        return self.state.setdefault("applied_through", {})

    @property
    def batches(self) -> list[int]:
        """The ids of the applied batches, in arrival order."""
        return self.state.setdefault("batches", [])

    def has_files(self, name: str) -> bool:
        """Return whether a table exists in storage. A plain directory may lack some tables."""
        location = self.locations.get(name)
        return bool(location) and all(
            files.exists(self.spark, path) for path in location.folders
        )

    def without_layouts(self) -> "Tables":
        """Return the same tables without bucketing metadata or derived copies."""
        plain_locations = {
            name: dataclasses.replace(location, buckets=None)
            for name, location in self.locations.items()
            if not location.copy_of
        }
        return Tables(self.spark, plain_locations, self.state, self.version)

    def folders_of(self, name: str, partitions: Collection[str]) -> tuple[str, ...]:
        """Return the directories of `partitions` and unpartitioned ones, which may hold any row."""
        folders = self.locations[name].folders if name in self else ()
        partition_values = {None, *partitions}
        return tuple(
            path for path in folders if _parse_partition_value(path) in partition_values
        )

    def sections(self, name: str, partitions: Collection[str]) -> DataFrame:
        """Read a table, pruned to the directories that `folders_of` selects for `partitions`."""
        return self.read(name, self.folders_of(name, partitions))

    def read(self, name: str, folders: tuple[str, ...]) -> DataFrame:
        """Read the given directories of a table and apply all of its revisions."""
        return self.revised(name, (*folders, *self.locations[name].revisions))

    def revised(
        self,
        name: str,
        folders: Collection[str],
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Merge a subset of `all_folders`, first applying `transform` to base and revision rows."""
        location = self.locations[name]
        transform = transform or (lambda df: df)
        revision_dirs = set(location.revisions).intersection(folders)
        base_df = transform(
            self._scan(location, tuple(f for f in folders if f not in revision_dirs))
        )
        if not revision_dirs:
            return base_df
        revisions_df = self._scan(
            TableLocation(revisions.revision_schema(location.schema)),
            tuple(sorted(revision_dirs)),
        )
        return revisions.applied(base_df, transform(revisions_df), location.key)

    def _scan(self, location: TableLocation, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, location.schema)
        if folders not in self._frames:
            reader = self.spark.read.schema(location.schema).format(location.format)
            self._frames[folders] = reader.load(list(folders))
        return self._frames[folders]


class Store:
    """A directory of versioned tables. `root` defaults to a new path in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_path(spark, "store"))

    def latest(self) -> Tables:
        """Return the latest committed version, or an empty one if there are no commits."""
        # Version numbers are contiguous, so exponential search finds the latest in a few probes.
        version, step = 0, 1
        while step:
            if files.exists(self.spark, self._listing(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return self.at(version)

    def at(self, version: int) -> Tables:
        """Return the tables as of `version`. Version 0 is empty."""
        if not version:
            return Tables(self.spark, {})
        manifest = json.loads(files.read_text(self.spark, self._listing(version)))
        locations = {
            name: self._from_entry(entry) for name, entry in manifest["tables"].items()
        }
        return Tables(self.spark, locations, manifest["state"], version)

    def draft(self, seed: Tables | None = None) -> "Draft":
        """Start a draft of the next version.

        Any of `TABLES` missing from the store are read from `seed` in place and copied only on
        write. A new store also inherits the seed's id counters and change log offsets.
        """
        draft = Draft(self, self.latest())
        if seed is not None:
            for name in TABLES:
                if name not in draft and seed.has_files(name):
                    draft.locations[name] = seed.locations[name]
            if draft.version == 1:
                draft.next_ids.update(seed.next_ids)
                draft.applied_through.update(seed.applied_through)
        return draft

    def put(
        self, name: str, rows: DataFrame, filing: WriteLayout = WriteLayout()
    ) -> DataFrame:
        """Overwrite one table in its own commit and return the committed table."""
        draft = self.draft()
        draft.replace(name, rows, filing)
        return draft.commit()[name]

    def new_folder(self, name: str) -> str:
        """Return a unique, unused data directory path for table `name`."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def data_folders(self) -> list[str]:
        """List all existing data directories, including those that no version references."""
        return files.matching(self.spark, f"{self.root}/[^_]*/*")

    def owns(self, folder: str) -> bool:
        """Return whether a directory is under the store's root."""
        return folder.startswith(f"{self.root}/")

    def publish(self, tables: Tables) -> None:
        """Write a version's manifest. Raises `FileExistsError` if another job committed first."""
        entries = {
            name: self._to_entry(location)
            for name, location in tables.locations.items()
        }
        manifest = {"state": tables.state, "tables": entries}
        files.create_text_atomically(
            self.spark, self._listing(tables.version), json.dumps(manifest, indent=1)
        )
        log.info("Committed version %d of %s", tables.version, self.root)

    def _listing(self, version: int) -> str:
        return f"{self.root}/{_VERSIONS_DIR}/{version:010d}.json"

    def _to_entry(self, location: TableLocation) -> dict:
        """Serialize a location. Paths inside the store are relative, so the store can be moved."""
        entry = vars(location) | {"schema": location.schema.jsonValue()}
        for field in _FOLDER_FIELDS:
            folders = entry[field]
            entry[field] = [
                "." + f.removeprefix(self.root) if self.owns(f) else f for f in folders
            ]
        return entry

    def _from_entry(self, entry: dict) -> TableLocation:
        fields = {
            name: tuple(v) if isinstance(v, list) else v for name, v in entry.items()
        }
        for field in _FOLDER_FIELDS:
            folders = entry.get(field, ())
            fields[field] = tuple(
                self.root + f[1:] if f.startswith("./") else f for f in folders
            )
        return TableLocation(
            **fields | {"schema": StructType.fromJson(entry["schema"])}
        )


class Draft(Tables):
    """An uncommitted store version. It reads its own writes; others see them only after `commit`.

    `written` holds the number of rows written to each table so far.

    A table can be partitioned, for example by month, so that later jobs read and overwrite only
    the partitions they need. `partition_expr` computes each row's partition value.
    """

    def __init__(self, store: Store, base: Tables):
        super().__init__(store.spark, base.locations, base.state, base.version + 1)
        self.store = store
        self.written: dict[str, int] = {}

    def holds(self, name: str) -> bool:
        """Return whether all of a table's files are in the store rather than at a seed location."""
        return all(map(self.store.owns, self.locations[name].all_folders))

    def take_over(self, source: Tables) -> None:
        """Point all `TABLES` at their locations in `source` and adopt its counters and offsets.

        External files may have been modified in place, so derived copies are dropped. This is a
        no-op if `source` is this store's own latest version.
        """
        if source.locations == self.locations:
            return
        for name in TABLES:
            self.drop(name)
            if source.has_files(name):
                self.locations[name] = source.locations[name]
        self.state |= {
            "next_ids": dict(source.next_ids),
            "applied_through": dict(source.applied_through),
            "batches": list(source.batches),
        }

    def create_if_missing(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not already exist."""
        self.locations.setdefault(name, TableLocation(schema))

    def attach(self, name: str, schema: StructType, *folders: str, **layout) -> None:
        """Register a table whose data the caller wrote to paths from `Store.new_folder`."""
        self._drop_copies_of(name)
        description = TABLES[name].description if name in TABLES else ""
        self.locations[name] = TableLocation(schema, folders, description, **layout)

    def drop(self, name: str) -> None:
        """Drop a table from this version if it exists."""
        self._drop_copies_of(name)
        self.locations.pop(name, None)

    def replace(
        self, name: str, rows: DataFrame, filing: WriteLayout = WriteLayout(), **layout
    ) -> int:
        """Overwrite a table and return the row count. `layout` is passed to `TableLocation`."""
        return self._write(name, rows, (), filing, **layout)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Overwrite tables concurrently, submitted in order, and return their row counts."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def replace_sections(
        self,
        name: str,
        rows: DataFrame,
        partition_expr: Column,
        partitions: Collection[str],
    ) -> int:
        """Overwrite the given partitions with `rows` and return the number of rows written."""
        replaced_dirs = self.folders_of(name, partitions)
        retained_dirs = tuple(
            path for path in self.locations[name].folders if path not in replaced_dirs
        )
        return self._write(name, rows, retained_dirs, WriteLayout(partition_expr))

    def append(
        self, name: str, rows: DataFrame, partition_expr: Column | None = None
    ) -> int:
        """Append rows to a table, creating it if needed, and return the number appended."""
        if name not in self:
            return self._write(name, rows, (), WriteLayout(partition_expr))
        if not self.holds(name) or self.locations[name].revisions:
            self._write(name, self[name], (), WriteLayout(partition_expr))
        location = self.locations[name]
        return self._write(
            name,
            _conform_to_schema(rows, location.schema),
            location.folders,
            WriteLayout(partition_expr),
        )

    def compact(self, name: str) -> None:
        """Compact a table, or each partition, that appends have spread over several directories."""
        location = self.locations[name]
        if location.buckets:
            return
        folders = []
        output_root = self.store.new_folder(name)
        for partition in dict.fromkeys(map(_parse_partition_value, location.folders)):
            partition_dirs = [
                path
                for path in location.folders
                if _parse_partition_value(path) == partition
            ]
            if len(partition_dirs) > 1:
                compacted_dir = (
                    f"{output_root}/{_PARTITION_COLUMN}={partition}"
                    if partition
                    else self.store.new_folder(name)
                )
                self.read(name, tuple(partition_dirs)).hint("rebalance").write.parquet(
                    compacted_dir
                )
                partition_dirs = [compacted_dir]
            folders += partition_dirs
        self.locations[name] = dataclasses.replace(location, folders=tuple(folders))

    def commit(self) -> Tables:
        """Atomically publish all writes and the state, and return the committed version."""
        self.store.publish(self)
        return self.store.at(self.version)

    def _drop_copies_of(self, name: str) -> None:
        for other_name, location in list(self.locations.items()):
            if location.copy_of == name:
                del self.locations[other_name]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        retained_dirs: tuple[str, ...],
        filing: WriteLayout,
        **layout,
    ) -> int:
        table_def = TABLES.get(name)
        schema = table_def.struct if table_def else rows.schema
        rows = _conform_to_schema(rows, schema) if table_def else rows
        metric_exprs = ["count(*) AS rows"]
        if table_def and table_def.sequence:
            metric_exprs.append(f"{table_def.next_id} AS next_id")
        output_dir = self.store.new_folder(name)
        observation = Observation()
        if filing.section is None:
            observed_df = rows.observe(observation, *map(expr, metric_exprs))
            observed_df.write.options(**filing.options).parquet(output_dir)
            written_dirs = [output_dir]
        else:
            num_partitions = max(
                shuffle_partitions(self.spark), _PARTITIONED_WRITE_TASKS
            )
            partitioned_df = (
                rows.withColumn(_PARTITION_COLUMN, filing.section)
                .hint("rebalance", num_partitions, _PARTITION_COLUMN)
                .observe(observation, *map(expr, metric_exprs))
            )
            partitioned_df = (
                partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *filing.order)
                if filing.order
                else partitioned_df
            )
            partitioned_df.write.options(**filing.options).partitionBy(
                _PARTITION_COLUMN
            ).parquet(output_dir)
            written_dirs = files.matching(
                self.spark, f"{output_dir}/{_PARTITION_COLUMN}=*"
            )
        self.attach(name, schema, *retained_dirs, *written_dirs, **layout)

        row_count = observation.get["rows"]
        next_id = observation.get.get("next_id")
        if next_id is not None:
            self.next_ids[name] = max(next_id, self.next_ids.get(name, next_id))
        self.written[name] = self.written.get(name, 0) + row_count
        log.info("Wrote %d rows of %s", row_count, name)
        return row_count


def _conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to `schema`. Missing columns raise instead of becoming null."""
    return rows.select(*schema.names).to(schema)


def open_tables(
    spark: SparkSession, source: str, ignore_layouts: bool = False
) -> Tables:
    """Open `source` as a store's latest version or as a directory of `<table>.parquet` paths."""
    root = files.qualify_path(spark, source)
    if files.exists(spark, f"{root}/{_VERSIONS_DIR}"):
        latest = Store(spark, root).latest()
        return latest.without_layouts() if ignore_layouts else latest
    schemas = {name: table.struct for name, table in TABLES.items()} | RAW_INPUTS
    return Tables(
        spark,
        {
            name: TableLocation(schema, (f"{root}/{name}.parquet",))
            for name, schema in schemas.items()
        },
    )
