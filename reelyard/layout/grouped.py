"""Hash-bucketed tables, which avoid a shuffle for aggregations and joins on the bucket key.

Each write creates one new folder (a "piece") per bucket it touches. A lookup therefore reads only
the folders for its keys, and a small change adds or replaces only a few folders.

Spark reads each bucket in a single task. To avoid skew, hot keys (those with more rows than a bucket
should hold) are stored outside the buckets, in range-partitioned folders with the same sort order.
An aggregation then shuffles only the partial aggregates of those keys.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from reelyard.concurrency import map_concurrently
from reelyard.layout.entries import Entry
from reelyard.operators.frames import union_all
from reelyard.schema import TABLES
from reelyard.sources import files
from reelyard.sources.store import Draft, Store, Tables

# Sort columns within each activity table's buckets. The first column is the bucket key.
GROUPINGS = {
    "watch_history": ("user_id", "movie_id"),
    "movie_comments": ("movie_id",),
    "ratings": ("movie_id",),
}

# The movies table can also be bucketed, for workloads that update a few rows at a time.
_ORDERS = GROUPINGS | {"movies": ("movie_id",)}

ROWS_PER_BUCKET = 1_000_000

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 100_000
_BUCKET, _HOT = "bucket", "hot"


@dataclass(frozen=True)
class Grouping:
    """A table's bucketing spec: the number of `buckets` and the `hot_keys` stored outside them."""

    name: str
    buckets: int
    hot_keys: tuple[int, ...] = ()

    @property
    def key(self) -> str:
        """The column the table is bucketed by."""
        return _ORDERS[self.name][0]

    @property
    def bucket(self) -> str:
        """The SQL expression for a row's Spark bucket id, which is null for hot keys."""
        bucket_expr = f"pmod(hash(bigint({self.key})), {self.buckets})"
        hot_keys_sql = ", ".join(f"{key}L" for key in self.hot_keys)
        return (
            f"IF({self.key} IN ({hot_keys_sql}), NULL, {bucket_expr})"
            if hot_keys_sql
            else bucket_expr
        )

    @property
    def clause(self) -> str:
        """The DDL clause that declares the bucketing in the catalog."""
        sort_columns = ", ".join(_ORDERS[self.name])
        return f"CLUSTERED BY ({self.key}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"

    def noting_keys_above(self, threshold: int, rows: DataFrame) -> "Grouping":
        """Return a copy that also marks keys with more than `threshold` rows as hot.

        Fewer than (row count / `threshold`) keys can qualify, which bounds the collect.
        """
        hot_key_counts = (
            rows.groupBy(self.key)
            .count()
            .where(f"count > {threshold}")
            .dropna()
            .collect()
        )
        hot_keys = sorted({*self.hot_keys, *(key for key, _ in hot_key_counts)})
        return Grouping(self.name, self.buckets, tuple(hot_keys))

    def write(self, store: Store, rows: DataFrame, is_whole: bool) -> list[str]:
        """Write rows to new folders and return their paths. Set `is_whole` for a full table."""
        bucketed_df = rows.select(
            *TABLES[self.name].columns, expr(self.bucket).alias(_BUCKET)
        )
        cold_df = bucketed_df.where(f"{_BUCKET} IS NOT NULL")
        # In both cases each bucket is written by a single task, producing one sorted file.
        repartitioned_df = (
            cold_df.repartition(self.buckets, self.key)
            if is_whole
            else cold_df.repartition(_BUCKET)
        )
        folders = self._write_buckets(repartitioned_df, store.new_folder(self.name))
        if self.hot_keys:
            hot_df = bucketed_df.where(f"{_BUCKET} IS NULL").drop(_BUCKET)
            folders += self._write_ranges(hot_df, store.new_folder(self.name))
        return folders

    def attach(self, draft: Draft, folders: Collection[str]) -> None:
        """Set the given folders as the table's data in the draft."""
        schema = TABLES[self.name].struct
        draft.attach(
            self.name, schema, *folders, buckets=self.buckets, hot_keys=self.hot_keys
        )

    def _write_buckets(self, df: DataFrame, folder: str) -> list[str]:
        """Write buckets through a temporary external table, since `bucketBy` needs a catalog table.

        The files remain after the table is dropped.
        """
        spark = df.sparkSession
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        writer = df.write.partitionBy(_BUCKET).bucketBy(self.buckets, self.key)
        try:
            writer.sortBy(*_ORDERS[self.name]).saveAsTable(
                temp_table, format="parquet", path=folder
            )
        finally:
            spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
        return files.matching(spark, f"{folder}/{_BUCKET}=*")

    def _write_ranges(self, rows: DataFrame, folder: str) -> list[str]:
        sort_columns = dict.fromkeys([*_ORDERS[self.name], *TABLES[self.name].key])
        partitioned_df = rows.repartitionByRange(*sort_columns).withColumn(
            _HOT, spark_partition_id()
        )
        partitioned_df.sortWithinPartitions(_HOT, *sort_columns).write.partitionBy(
            _HOT
        ).parquet(folder)
        return files.matching(rows.sparkSession, f"{folder}/{_HOT}=*")


def get_grouping(tables: Mapping[str, DataFrame], name: str) -> Grouping | None:
    """Return a table's bucketing spec, or None if it is unbucketed or has had unbucketed writes."""
    location = tables.locations.get(name) if isinstance(tables, Tables) else None
    if not (name in _ORDERS and location and location.buckets):
        return None
    if any(_label(folder)[0] not in (_BUCKET, _HOT) for folder in location.folders):
        return None
    return Grouping(name, location.buckets, location.hot_keys)


def bucket_of(piece: str) -> int | None:
    """Return the bucket id of a data folder, or None if it holds hot keys."""
    partition_column, partition_value = _label(piece)
    return int(partition_value) if partition_column == _BUCKET else None


def _label(folder: str) -> tuple[str, str]:
    return folder.rsplit("/", 1)[-1].partition("=")[::2]


def store_grouped(
    draft: Draft,
    tables: Mapping[str, DataFrame],
    names: Collection[str] = tuple(GROUPINGS),
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Rewrite the named tables with the same bucket count, so that they are co-partitioned."""
    row_counts = map_concurrently(draft.spark, lambda name: tables[name].count(), names)
    required_buckets = max(row_counts.values(), default=0) // rows_per_bucket
    num_buckets = min(max(required_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)

    def rewrite_table(name: str) -> None:
        grouping = Grouping(name, num_buckets)
        threshold = max(rows_per_bucket, row_counts[name] // num_buckets)
        if row_counts[name] > threshold:
            grouping = grouping.noting_keys_above(threshold, tables[name])
        grouping.attach(draft, grouping.write(draft.store, tables[name], is_whole=True))
        draft.written[name] = row_counts[name]

    map_concurrently(draft.spark, rewrite_table, names)


def get_matching_folders(tables: Tables, name: str, keys: DataFrame) -> tuple[str, ...]:
    """Return the table's folders that may contain rows matching `keys`.

    Folders are pruned only if the table is bucketed by a column of `keys`.
    """
    grouping = get_grouping(tables, name)
    folders = tables.locations[name].folders
    if not grouping or grouping.key not in keys.columns:
        return folders
    bucket_ids = {
        bucket for (bucket,) in keys.selectExpr(grouping.bucket).distinct().collect()
    }
    return tuple(folder for folder in folders if bucket_of(folder) in bucket_ids)


def summarise(
    tables: Mapping[str, DataFrame],
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate the bucketed rows and the hot keys separately, and union the results.

    `aggregate` must group by the bucket key. An unbucketed table is aggregated directly.
    """
    grouping = get_grouping(tables, name)
    if not grouping:
        return aggregate(tables[name])
    folders = tables.locations[name].folders
    bucket_folders = tuple(
        folder for folder in folders if bucket_of(folder) is not None
    )
    entry = Entry(
        tables.spark, TABLES[name], bucket_folders, grouping.clause
    ).declared()
    dfs = [tables.spark.table(entry.view)]
    if hot_folders := tuple(folder for folder in folders if bucket_of(folder) is None):
        dfs.append(tables.read(name, hot_folders))
    return union_all(aggregate(df) for df in dfs)


def viewings_per_movie(viewings: DataFrame) -> DataFrame:
    """Return the stored row count, total seconds and latest start time per user and movie."""
    return viewings.groupBy("user_id", "movie_id").agg(
        expr("count(*) AS watch_count"),
        expr("sum(seconds_watched) AS total_seconds"),
        expr("max(watched_at) AS last_watched_at"),
    )
