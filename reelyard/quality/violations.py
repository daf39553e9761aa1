"""Find the rows that violate each kind of rule, identified by their primary key as a string."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import union_all
from reelyard.operators.joins import skew_join
from reelyard.quality import rules
from reelyard.quality.parents import mark_orphans, distinct_parent_ids
from reelyard.schema import TABLES, Table

_VIOLATION_COLUMNS = ("table_name", "rule_name", "row_key")


def _row_key_sql(table: Table) -> str:
    key_parts = (f"coalesce(CAST({column} AS STRING), 'NULL')" for column in table.key)
    return f"concat_ws('|', {', '.join(key_parts)}) AS row_key"


def _explode_violations(
    table: Table,
    df: DataFrame,
    conditions: Mapping[str, str],
    detail_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's `detail`, in one scan."""
    stack_args = ", ".join(
        f"'{rule}', {condition}, {detail_exprs.get(rule, 0)}"
        for rule, condition in conditions.items()
    )
    return (
        df.where(" OR ".join(conditions.values()))
        .selectExpr(
            f"'{table.name}' AS table_name",
            _row_key_sql(table),
            f"stack({len(conditions)}, {stack_args}) AS (rule_name, broken, detail)",
        )
        .where("broken")
    )


def _aggregate_row_violations(
    tables: Mapping[str, DataFrame], get_rules: Callable[[Table], dict[str, str]]
) -> DataFrame:
    def build_size_exprs(table: Table) -> dict[str, str]:
        return {
            rule: rules.column_size_sql(field)
            for rule, field in rules.size_limited_columns(table).items()
        }

    tables_with_rules = [table for table in TABLES.values() if get_rules(table)]
    violations_df = union_all(
        _explode_violations(t, tables[t.name], get_rules(t), build_size_exprs(t))
        for t in tables_with_rules
    )
    return violations_df.groupBy(*_VIOLATION_COLUMNS).agg(
        expr("count(*) AS row_count"), expr("max(detail) AS largest_size")
    )


def find_null_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows with a null in a required column."""
    return _aggregate_row_violations(tables, rules.not_null_rules).drop("largest_size")


def find_check_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that fail a range, allowed-values or cross-column check constraint."""
    return _aggregate_row_violations(tables, rules.value_rules).drop("largest_size")


def find_size_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that exceed a column's length or digit limit, with the largest size found."""
    return _aggregate_row_violations(tables, rules.size_rules)


def find_invalid_keys(table: Table, df: DataFrame) -> DataFrame:
    """Return a table's primary keys that are duplicated or contain a null, with their `count`."""
    return (
        df.groupBy(*table.key)
        .count()
        .where(f"count > 1 OR {rules.null_key_condition(table)}")
    )


def find_primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the primary keys that are duplicated or contain a null, across all tables."""
    return union_all(
        find_invalid_keys(table, tables[name]).selectExpr(
            f"'{name}' AS table_name",
            f"'{table.key_rule}' AS rule_name",
            _row_key_sql(table),
            f"IF({rules.null_key_condition(table)}, 'null_part', 'repeated') AS problem",
            "count AS row_count",
        )
        for name, table in TABLES.items()
    )


def unpivot_unique_columns(table: Table, df: DataFrame) -> DataFrame:
    """Unpivot a table's unique columns to one row per non-null value, with its rule and row id."""
    stack_args = ", ".join(
        f"'{rule}', {column}" for rule, column in table.unique.items()
    )
    return df.selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(table.unique)}, {stack_args}) AS (rule_name, value)",
        f"{table.id_column} AS row_id",
    ).where("value IS NOT NULL")


def find_unique_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows that violate a unique constraint. Values are omitted, as some are private."""
    values_df = union_all(
        unpivot_unique_columns(t, tables[t.name]) for t in TABLES.values() if t.unique
    )
    duplicates_df = (
        values_df.groupBy("rule_name", "value")
        .agg(expr("min(row_id) AS first_id"), expr("count(*) AS row_count"))
        .where("row_count > 1")
    )
    return skew_join(values_df, duplicates_df, ["rule_name", "value"]).select(
        "table_name", "rule_name", "row_id", "first_id", "row_count"
    )


def find_foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose foreign key references an id missing from the parent table."""
    parent_ids = distinct_parent_ids(
        tables, {fk.parent for t in TABLES.values() for fk in t.foreign_keys}
    )

    def find_orphans(table: Table) -> DataFrame:
        df = tables[table.name]
        for fk in table.foreign_keys:
            df = mark_orphans(df, fk, parent_ids)
        fk_columns = {fk.rule: fk.column for fk in table.foreign_keys}
        return _explode_violations(
            table, df, {rule: rule for rule in fk_columns}, fk_columns
        )

    return (
        union_all(
            find_orphans(table) for table in TABLES.values() if table.foreign_keys
        )
        .groupBy(*_VIOLATION_COLUMNS, expr("detail AS missing_id"))
        .agg(expr("count(*) AS row_count"))
    )


def find_invalid_replies(comments_df: DataFrame) -> DataFrame:
    """Return the replies whose parent is missing, has no lower id, or is on another movie."""
    parents_df = comments_df.selectExpr(
        "comment_id AS parent_comment_id", "movie_id AS parent_movie_id"
    )
    replies_df = comments_df.where("parent_comment_id IS NOT NULL")
    problems_expr = """IF(parent_movie_id IS NULL, array('parent_missing'), array(
                      IF(parent_comment_id >= comment_id, 'parent_not_earlier', NULL),
                      IF(parent_movie_id <> movie_id, 'other_movie', NULL)))"""
    return (
        skew_join(replies_df, parents_df, "parent_comment_id", "left")
        .selectExpr(
            "comment_id", "parent_comment_id", f"explode({problems_expr}) AS problem"
        )
        .where("problem IS NOT NULL")
    )
