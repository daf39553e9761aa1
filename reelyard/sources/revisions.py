"""Merge-on-read for tables with appended revisions (upserts and deletes) not yet compacted.

A revision has the table's columns, a sequence `NUMBER` and a `REMOVED` tombstone flag. For each
key, the revision with the highest number replaces the base rows. Keys must not be null.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

NUMBER, REMOVED = "_revision", "_removed"


def revision_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with the revision metadata columns."""
    return StructType(list(table_schema)).add(REMOVED, "boolean").add(NUMBER, "long")


def group_partitions_by_write(partition_dirs: Iterable[str]) -> dict[str, list[str]]:
    """Group partition directories by their parent directory (one per write), oldest first."""
    partitions_by_write = {}
    for partition_dir in partition_dirs:
        partitions_by_write.setdefault(partition_dir.rsplit("/", 1)[0], []).append(
            partition_dir
        )
    return partitions_by_write


def latest(revisions_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the latest revision for each key."""
    latest_revision = max_by(struct(*revisions_df.columns), NUMBER).alias("_last")
    return revisions_df.groupBy(*key_columns).agg(latest_revision).select("_last.*")


def applied(
    base_df: DataFrame, revisions_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the base rows with the latest upsert or delete applied for each key."""
    unchanged_df = base_df.join(
        revisions_df.select(*key_columns), list(key_columns), "left_anti"
    ).select(*base_df.columns)
    return unchanged_df.union(
        latest(revisions_df, key_columns)
        .where(f"NOT {REMOVED}")
        .select(*base_df.columns)
    )


def apply_revisions_sql(
    columns: Sequence[str],
    partition_dirs: Sequence[str],
    revision_dirs: Sequence[str],
    key_columns: Sequence[str],
) -> str:
    """Build the SQL equivalent of `applied` over the given directories, for a persistent view."""

    def build_scan_sql(directories: Sequence[str], *extra_columns: str) -> str:
        select_list = ", ".join([*columns, *extra_columns])
        return " UNION ALL ".join(
            f"SELECT {select_list} FROM parquet.`{path}`"
            for path in group_partitions_by_write(directories)
        )

    select_list = ", ".join(columns)
    keys_sql = ", ".join(key_columns)
    revisions_sql = build_scan_sql(revision_dirs, REMOVED, NUMBER)
    return f"""
        SELECT {select_list} FROM ({build_scan_sql(partition_dirs)}) LEFT ANTI JOIN ({revisions_sql}) USING ({keys_sql})
        UNION ALL
        SELECT {select_list}
        FROM (SELECT *, max({NUMBER}) OVER (PARTITION BY {keys_sql}) AS _last FROM ({revisions_sql}))
        WHERE {NUMBER} = _last AND NOT {REMOVED}"""
