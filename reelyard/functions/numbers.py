"""Strict number parsing, and decimal ratios that avoid floating-point error."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# A sketch with 2^14 buckets gives a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_int(column_name: str) -> Column:
    """Parse a string column as a 32-bit integer, returning null for invalid values.

    Only a sign, ASCII digits and surrounding spaces are allowed; a plain cast would also accept
    tabs and control characters.
    """
    return when(
        col(column_name).rlike(_INTEGER_PATTERN), col(column_name).try_cast("int")
    )


def exact_ratio(numerator: str, denominator: str) -> Column:
    """Divide to 24 decimal places, enough to order any two ratios with denominators below 10^12."""
    return expr(f"CAST({numerator} AS DECIMAL(38, 24)) / {denominator}")


def two_decimal_mean(total: str, count: str) -> str:
    """Return SQL for `total / count` rounded to two decimal places, or null if `count` is 0.

    Halves round away from zero.
    """
    return f"double(round(CAST({total} AS DECIMAL(38, 18)) / nullif({count}, 0), 2))"
