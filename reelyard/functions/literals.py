"""Spark SQL expressions that serialise values to SQL dump literals and parse them back."""

import re

from pyspark.sql.types import DataType

from reelyard.schema import MOMENT, TEXT

# The text surrounding the date and time in a timestamp literal.
_TO_DATE_PREFIX = "TO_DATE('"
_TO_DATE_SUFFIX = "','YYYY-MM-DD HH24:MI:SS')"


def quoted(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


_QUOTE, _TWO_QUOTES = quoted("'"), quoted("''")


def to_literal(value_expr: str, data_type: DataType) -> str:
    """Return SQL that formats a value as `NULL`, an integer, a quoted string or a `TO_DATE` call.

    Timestamps are truncated to whole seconds.
    """
    text = f"string({value_expr})"
    if data_type == TEXT:
        text = f"{_QUOTE} || replace({text}, {_QUOTE}, {_TWO_QUOTES}) || {_QUOTE}"
    elif data_type == MOMENT:
        whole_seconds = f"substring_index({text}, '.', 1)"
        text = (
            f"{quoted(_TO_DATE_PREFIX)} || {whole_seconds} || {quoted(_TO_DATE_SUFFIX)}"
        )
    return f"coalesce({text}, 'NULL')"


def from_literal(literal: str, data_type: DataType) -> str:
    """Return SQL that parses a well-formed, non-`NULL` literal, giving null if the cast fails."""
    if data_type == TEXT:
        return f"replace(substr({literal}, 2, length({literal}) - 2), {_TWO_QUOTES}, {_QUOTE})"
    if data_type == MOMENT:
        literal = f"substring_index(substr({literal}, {len(_TO_DATE_PREFIX) + 1}), {_QUOTE}, 1)"
    return f"try_cast({literal} AS {data_type.simpleString()})"


def literal_pattern(data_type: DataType) -> str:
    """Return a regex, without capturing groups, that matches literals of the given type.

    The quantifiers are possessive, so text of any length is matched without backtracking.
    """
    if data_type == TEXT:
        non_null_pattern = "(?:'[^']*+')++"
    elif data_type == MOMENT:
        non_null_pattern = f"{re.escape(_TO_DATE_PREFIX)}[-+0-9]++ [0-9:]{{8}}{re.escape(_TO_DATE_SUFFIX)}"
    else:
        non_null_pattern = "-?[0-9]++"
    return f"(?:NULL|{non_null_pattern})"
