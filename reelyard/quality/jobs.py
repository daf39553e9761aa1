"""Jobs that check constraints on the tables at `source`."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.quality import report, violations
from reelyard.sources.store import open_tables


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """List the rows with a null in a required column."""
    return violations.find_null_violations(open_tables(spark, source))


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the primary keys that are duplicated or contain a null."""
    return violations.find_primary_key_violations(open_tables(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """List the rows with a duplicate value in a column declared unique."""
    return violations.find_unique_violations(open_tables(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the rows that reference a missing movie, user, person, genre or comment."""
    return violations.find_foreign_key_violations(open_tables(spark, source))


def check_values(spark: SparkSession, source: str) -> DataFrame:
    """List the rows with a value outside its allowed range or set, and friend requests to oneself."""
    return violations.find_check_violations(open_tables(spark, source))


def check_sizes(spark: SparkSession, source: str) -> DataFrame:
    """List the rows that exceed a column's maximum length or precision."""
    return violations.find_size_violations(open_tables(spark, source))


def check_reply_order(spark: SparkSession, source: str) -> DataFrame:
    """List the replies that would fail a restore in id order, or whose parent is on another movie."""
    return violations.find_invalid_replies(open_tables(spark, source)["movie_comments"])


def integrity_report(
    spark: SparkSession, source: str, strict: bool = False
) -> DataFrame:
    """Count the violations of every declared constraint.

    With `strict`, act as a pre-load check and raise an error naming any violated constraints.
    """
    tables = open_tables(spark, source)
    if strict:
        report.require_integrity(tables)
    return report.build_integrity_report(tables)
