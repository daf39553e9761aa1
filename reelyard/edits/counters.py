"""The six auto-increment counters that assign ids to new rows."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from reelyard.operators.frames import union_all
from reelyard.schema import AUTO_INCREMENT_TABLES, TABLES
from reelyard.sources.store import Tables

_NUMBERED_TABLE_NAMES = tuple(table.name for table in AUTO_INCREMENT_TABLES)


def compute_next_ids(
    tables: Mapping[str, DataFrame],
    table_names: Collection[str] = _NUMBERED_TABLE_NAMES,
) -> DataFrame:
    """Compute the `next_id` at which each counter restarts after a bulk load."""
    return union_all(
        tables[name].selectExpr(
            f"'{TABLES[name].sequence}' AS sequence_name",
            f"'{name}' AS table_name",
            f"{TABLES[name].next_id} AS next_id",
        )
        for name in table_names
    )


def collect_next_ids(
    tables: Mapping[str, DataFrame],
    table_names: Collection[str] = _NUMBERED_TABLE_NAMES,
) -> dict[str, int]:
    """Collect each counter's `next_id` into a dict keyed by table name."""
    return dict(
        compute_next_ids(tables, table_names).select("table_name", "next_id").collect()
    )


def init_counters(tables: Tables, table_names: Collection[str]) -> dict[str, int]:
    """Return each table's next unused id, initializing missing counters past the highest id.

    Call this before deleting rows so that their ids are never reused.
    """
    if missing := [name for name in table_names if name not in tables.next_ids]:
        tables.next_ids.update(collect_next_ids(tables, missing))
    return {name: tables.next_ids[name] for name in table_names}
