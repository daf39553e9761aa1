"""Helpers that control how often, and in which order, Spark evaluates expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr


def evaluate_once(column: Column) -> Column:
    """Evaluate an expensive expression, such as splitting a line, only once per row.

    Predicate pushdown inlines a computed column's expression into the filter, once per reference.
    Spark cannot do that through a generator, so the value is exploded from a single-element
    array.
    """
    return explode(array(column))


def first_failed_check(checks: Mapping[str, str], otherwise: str) -> Column:
    """Return the name of the first SQL condition that is false or null, else `otherwise`."""
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{name}'"
        for name, condition in checks.items()
    )
    return expr(f"CASE {when_clauses} ELSE '{otherwise}' END")
