"""Expressions on `timestamp_ntz` values. All are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit

# Fixed default for the current time in jobs whose output must be the same on every run.
DEFAULT_NOW = datetime(2026, 1, 1)


def resolve_load_time(load_time: datetime | None = None) -> datetime:
    """Return `load_time`, defaulting to the current UTC time truncated to the second."""
    return load_time or datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_start(date_expr: str) -> str:
    """Return SQL that truncates a timestamp or date to the first day of its month."""
    return f"trunc(CAST({date_expr} AS DATE), 'month')"


def truncate_to_second(timestamp_expr: str) -> str:
    """Return SQL that drops the fractional seconds from a timestamp."""
    return f"({timestamp_expr} - make_dt_interval(0, 0, 0, extract(SECOND FROM {timestamp_expr}) % 1))"
