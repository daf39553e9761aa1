"""Join helpers for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

# A broadcast is collected again for every job that uses it, so DataFrames that are joined
# repeatedly are broadcast only up to this row count, regardless of the session's threshold.
REPEATED_BROADCAST_MAX_ROWS = 50_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split hot keys in `left`.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffles
    and no downstream operator relies on its partitioning. Joining to an aggregate on the same key,
    or grouping by that key afterwards, silently disables the optimization. Wrapping the key in an
    identity expression that is opaque to the optimizer avoids both cases. A small side is still
    broadcast.
    """
    keys = [on] if isinstance(on, str) else list(on)
    opaque_keys = {key: expr(f"greatest(`{key}`, `{key}`)") for key in keys}
    return left.join(right.withColumns(opaque_keys), keys, how).withColumns(opaque_keys)


def mark_matches(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column `flag_col` that is true for rows in `keys`, which must be distinct."""
    joined = skew_join(df, keys.withColumn(flag_col, lit(True)), keys.columns, "left")
    return joined.selectExpr(*df.columns, f"{flag_col} IS NOT NULL AS {flag_col}")


def join_aggregates(
    df: DataFrame, key: str, *aggregates: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left-join aggregates that each have at most one row per key.

    This is equivalent to one correlated subquery per column. Aggregating before joining prevents
    join fan-out and shrinks hot keys before the shuffle. Where an aggregate has no matching row,
    its columns are null, or 0 if they are listed in `zero`.
    """
    for aggregate in aggregates:
        df = df.join(aggregate, key, "left")
    return df.fillna(0, list(zero)) if zero else df
