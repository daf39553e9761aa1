"""Column expressions shared by several operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for use in `body`.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def large_literal(value: list, data_type: str) -> Column:
    """Send a nested constant to Spark in one call. The optimizer constant-folds it to a literal."""
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)
