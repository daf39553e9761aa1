"""Fill in default values for columns missing from new rows."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelyard.functions.times import timestamp_ntz_literal
from reelyard.schema import NOW, TABLES, Table
from reelyard.sources.store import Store


def with_defaults(
    df: DataFrame, table: Table, now: datetime, keep: Iterable[str] = ()
) -> DataFrame:
    """Select the table's columns plus `keep`, filling missing table columns with defaults or null.

    Existing columns are never modified, so explicit nulls are preserved.
    """
    defaults = {
        field.name: (
            timestamp_ntz_literal(now) if field.default == NOW else lit(field.default)
        ).cast(field.type)
        for field in table.fields
        if field.name not in df.columns
    }
    return df.withColumns(defaults).select(*table.columns, *keep)


def prepare_new_rows(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Apply defaults, rejecting unknown columns so a misspelt one is not treated as omitted."""
    if unknown_columns := [
        column for column in df.columns if column not in table.columns
    ]:
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    return with_defaults(df, table, now)


def append_batches(
    store: Store, name: str, batches: Iterable[DataFrame], now: datetime
) -> list[int]:
    """Atomically append batches to a stored table and return the row count written per batch.

    Defaults are applied, but constraints are not validated.
    """
    draft = store.draft()
    row_counts = [
        draft.append(name, prepare_new_rows(batch, TABLES[name], now))
        for batch in batches
    ]
    draft.commit()
    return row_counts
