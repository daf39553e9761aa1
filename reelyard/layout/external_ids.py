"""Copies of the movies and people tables in which an external id lookup reads a single row group.

Rows are hash-partitioned by id, and the partition count grows with the table, so a lookup lists and
opens only one folder. Each partition is sorted by id, and a Bloom filter per row group skips reads
for ids that do not exist.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from reelyard.layout.skipping import get_bloom_filter_options
from reelyard.operators.frames import literal_frame, union_all
from reelyard.operators.lineage import checkpoint, save
from reelyard.operators.matching import lookup_by_keys, with_values
from reelyard.schema import TABLES
from reelyard.sources.store import Draft, WriteLayout, Tables

EXTERNAL_ID_TABLES = {"movies": "movies_by_imdb_id", "people": "people_by_imdb_id"}

ROWS_PER_PARTITION = 2_000_000

_MIN_PARTITIONS = 16
_DISPLAY_NAME_COLUMNS = {"movies": "title", "people": "full_name"}


def store_by_external_id(draft: Draft, rows: DataFrame, name: str) -> None:
    """Write the lookup copy of `movies` or `people`, including rows with a null external id."""
    num_partitions = max(rows.count() // ROWS_PER_PARTITION, _MIN_PARTITIONS)
    layout = WriteLayout(
        _hash_partition(num_partitions),
        ("imdb_id",),
        get_bloom_filter_options("imdb_id"),
    )
    draft.replace(
        EXTERNAL_ID_TABLES[name], rows, layout, copy_of=name, buckets=num_partitions
    )


def find_by_external_ids(
    tables: Tables, name: str, imdb_ids: Sequence[str]
) -> DataFrame:
    """Find `movies` or `people` by a short list of ids, using the lookup copy if it exists."""
    ids_df = literal_frame(tables.spark, zip(imdb_ids), "imdb_id string")
    return with_values(
        _read_matching_partitions(tables, name, ids_df), "imdb_id", list(imdb_ids)
    )


def resolve_ids(tables: Tables, ids_df: DataFrame) -> DataFrame:
    """Return the `table_name`, `row_id` and `row_name` of every match for each distinct `imdb_id`.

    Ids must match exactly. An unmatched id yields one row with nulls, and null ids are dropped.
    """
    distinct_ids = save(ids_df.select("imdb_id").dropna().distinct())
    matched_df = union_all(
        lookup_by_keys(
            _read_matching_partitions(tables, name, distinct_ids.rows), distinct_ids
        ).selectExpr(
            "imdb_id",
            f"'{name}' AS table_name",
            f"{TABLES[name].id_column} AS row_id",
            f"{display_column} AS row_name",
        )
        for name, display_column in _DISPLAY_NAME_COLUMNS.items()
    )
    matched_df = checkpoint(matched_df)
    unmatched_df = distinct_ids.rows.join(
        matched_df.select("imdb_id").distinct(), "imdb_id", "left_anti"
    )
    return union_all([matched_df, unmatched_df])


def _hash_partition(num_partitions: int) -> Column:
    return pmod(xxhash64("imdb_id"), lit(num_partitions)).cast("string")


def _read_matching_partitions(
    tables: Tables, name: str, ids_df: DataFrame
) -> DataFrame:
    """Read the partitions the ids hash to, or the full table if there is no lookup copy."""
    lookup_table = EXTERNAL_ID_TABLES[name]
    if lookup_table not in tables:
        return tables[name]
    partitions = (
        ids_df.select(_hash_partition(tables.locations[lookup_table].buckets))
        .distinct()
        .collect()
    )
    return tables.sections(lookup_table, [partition for (partition,) in partitions])
