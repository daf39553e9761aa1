"""Partitioning by calendar period and deduplication of redelivered rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import union_all
from reelyard.operators.lineage import Saved, save
from reelyard.sources.store import Draft, Tables

# SQL templates that truncate a timestamp or date to the first day of its period.
_PERIOD_START_SQL = {
    "day": "CAST({} AS DATE)",
    "week": "trunc(CAST({} AS DATE), 'week')",
    "month": "trunc(CAST({} AS DATE), 'month')",
}
_PERIOD_STATE_KEY = "period"


def set_partition_period(draft: Draft, period: str) -> None:
    """Set the store's partition granularity. It cannot be changed once set."""
    if period not in _PERIOD_START_SQL:
        raise ValueError(
            f"Unknown period {period!r}; choose from {', '.join(_PERIOD_START_SQL)}"
        )
    if draft.state.setdefault(_PERIOD_STATE_KEY, period) != period:
        raise ValueError(
            f"This store is already cut by {draft.state[_PERIOD_STATE_KEY]}, not by {period}"
        )


def _period_sql(tables: Tables, time_column: str) -> str:
    return f"CAST({_PERIOD_START_SQL[tables.state[_PERIOD_STATE_KEY]].format(time_column)} AS STRING)"


def period_partition_column(tables: Tables, time_column: str) -> Column:
    """Return the expression that maps a timestamp or date column to its period partition."""
    return expr(_period_sql(tables, time_column))


def collect_periods_sql(tables: Tables, time_column: str) -> str:
    """Return a SQL aggregate that collects the distinct period partitions of `time_column`."""
    return f"collect_set({_period_sql(tables, time_column)})"


def deduplicate_batch(
    batch_df: DataFrame,
    tables: Tables,
    history_tables: Collection[str],
    key_columns: Sequence[str],
    time_column: str,
    **metrics: str,
) -> Saved:
    """Return the distinct rows of a batch whose key is not in any of the `history_tables`.

    Redelivered rows are exact duplicates, so only the partitions covering the batch's
    `time_column` values are scanned. The result's metrics include the `periods` of its rows.
    """
    metrics = {"periods": collect_periods_sql(tables, time_column), **metrics}
    distinct_batch = save(batch_df.distinct(), **metrics)
    periods = distinct_batch.metrics["periods"]
    tables_to_scan = [
        name for name in history_tables if tables.folders_of(name, periods)
    ]
    if not tables_to_scan:
        return distinct_batch
    existing_keys_df = union_all(
        tables.sections(name, periods).select(*key_columns) for name in tables_to_scan
    )
    # The semi-join filters the existing keys during the scan, so only duplicates are shuffled.
    duplicate_keys_df = existing_keys_df.join(
        distinct_batch.only(*key_columns).lookup, list(key_columns), "left_semi"
    )
    return save(
        distinct_batch.rows.join(duplicate_keys_df, list(key_columns), "left_anti"),
        **metrics,
    )
