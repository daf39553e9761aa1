"""Violation counts for all declared rules, and the integrity check for loads and edits."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.concurrency import map_concurrently
from reelyard.functions.literals import quoted
from reelyard.operators.joins import mark_matches
from reelyard.quality import rules
from reelyard.quality.parents import mark_orphans, distinct_parent_ids
from reelyard.schema import TABLES, Table

# Group roles, by what the rows are grouped on: their violated row-level rules, a primary key that
# other tables reference, a foreign key, or any other value that must be unique.
_ROWS, _ID, _REFERENCE, _VALUE = range(4)

_TABLE_INDEX = {name: index for index, name in enumerate(TABLES)}


class IntegrityError(Exception):
    """Raised when tables violate declared rules. `broken` maps each rule to its violation count."""

    def __init__(self, violation_counts: Mapping[str, int]):
        self.broken = dict(violation_counts)
        summary = ", ".join(
            f"{rule} ({count} rows)" for rule, count in sorted(violation_counts.items())
        )
        super().__init__(f"Broken rules: {summary}")


def build_integrity_report(
    tables: Mapping[str, DataFrame], table_names: Collection[str] = tuple(TABLES)
) -> DataFrame:
    """Return one row per rule of the given tables, with counts of checked and violating rows.

    Each table is scanned once. Grouping sets count its rows by primary key, by each unique column,
    by each foreign key, and by the set of row-level rules they violate. Only groups needed for row
    totals, violations or foreign key checks are retained. Foreign keys are aggregated before being
    matched to parent ids, so a hot key such as a popular movie causes no skew.
    """
    checked_tables = [TABLES[name] for name in table_names]
    parent_names = {fk.parent for table in checked_tables for fk in table.foreign_keys}
    spark = tables[checked_tables[0].name].sparkSession

    def aggregate_table(name: str) -> DataFrame:
        return _aggregate_rule_groups(
            TABLES[name], tables[name], name in table_names, name in parent_names
        )

    # Child tables are the largest, so start their scans first.
    scan_order = (
        name for name in reversed(TABLES) if name in table_names or name in parent_names
    )
    groups_df = reduce(
        DataFrame.union, map_concurrently(spark, aggregate_table, scan_order).values()
    )
    parent_exists = f"role = {_REFERENCE} AND bool_or(role = {_ID}) OVER (PARTITION BY parent_no, id)"
    resolved_df = groups_df.selectExpr(
        "table_no", "role", "count", f"IF({parent_exists}, 0, broken) AS broken"
    )

    # Empty tables produce no groups, so add placeholder rows to keep them in the report.
    table_indexes = ", ".join(str(_TABLE_INDEX[table.name]) for table in checked_tables)
    placeholder_df = spark.sql(
        f"SELECT explode(array({table_indexes})), {_ROWS}, 0L, 0"
    )
    rule_names = [rules.rule_names(table) for table in TABLES.values()]
    violation_exprs = (
        f"sum(count * getbit(broken, {i}))" for i in range(max(map(len, rule_names)))
    )
    rule_arrays_sql = ", ".join(
        f"array({', '.join(map(quoted, names))})" for names in rule_names
    )
    return (
        resolved_df.where(f"table_no IN ({table_indexes})")
        .union(placeholder_df)
        .groupBy("table_no")
        .agg(
            expr(f"sum(IF(role = {_ROWS}, count, 0)) AS rows_checked"),
            expr(f"array({', '.join(violation_exprs)}) AS counts"),
        )
        .selectExpr(
            "*",
            f"posexplode(array({rule_arrays_sql})[table_no]) AS (rule_no, rule_name)",
        )
        .selectExpr(
            "rule_name",
            f"array{tuple(TABLES)}[table_no] AS table_name",
            "left(rule_name, 2) AS rule_kind",
            "rows_checked",
            "counts[rule_no] AS violations",
            "counts[rule_no] = 0 AS passed",
        )
    )


def _aggregate_rule_groups(
    table: Table, df: DataFrame, is_checked: bool, is_parent: bool
) -> DataFrame:
    """Aggregate a table into the groups the report needs, each with its `role` and row `count`.

    `broken` is a bitmask of violated rules; a foreign key is flagged until its parent id is found.
    Parent id and foreign key groups carry their `parent_no` and `id`. Other groups use a hash as
    their `id`, to distribute them across partitions.
    """
    rule_bits = {rule: 1 << i for i, rule in enumerate(rules.rule_names(table))}
    pk_mask = f"IF(count > 1 OR {rules.null_key_condition(table)}, {rule_bits[table.key_rule]}, 0)"
    if is_parent:
        grouping_sets = {
            table.key: (_ID, _TABLE_INDEX[table.name], table.id_column, pk_mask)
        }
    else:
        grouping_sets = {
            table.key: (_VALUE, -1, f"xxhash64({', '.join(table.key)})", pk_mask)
        }
    if is_checked:
        row_masks = (
            f"IF({sql}, {rule_bits[rule]}, 0)"
            for rule, sql in rules.row_rules(table).items()
        )
        df = df.withColumn("faults", expr(" + ".join(row_masks) or "0"))
        grouping_sets["faults",] = (_ROWS, -1, "bigint(faults)", "faults")
        for rule, column in table.unique.items():
            unique_mask = (
                f"IF(count > 1 AND {column} IS NOT NULL, {rule_bits[rule]}, 0)"
            )
            grouping_sets[column,] = (_VALUE, -1, f"xxhash64({column})", unique_mask)
        for fk in table.foreign_keys:
            fk_mask = f"IF({fk.column} IS NULL, 0, {rule_bits[fk.rule]})"
            grouping_sets[fk.column,] = (
                _REFERENCE,
                _TABLE_INDEX[fk.parent],
                fk.column,
                fk_mask,
            )

    columns = list(dict.fromkeys(column for keys in grouping_sets for column in keys))
    set_ids = [
        sum(1 << i for i, c in enumerate(columns[::-1]) if c not in keys)
        for keys in grouping_sets
    ]
    case_exprs = [
        f"CASE set_id {' '.join(map('WHEN {} THEN {}'.format, set_ids, values))} END AS {name}"
        for name, *values in zip(
            ("role", "parent_no", "id", "broken"), *grouping_sets.values(), strict=True
        )
    ]
    return (
        df.groupingSets([list(keys) for keys in grouping_sets], *columns)
        .agg(expr("grouping_id() AS set_id"), expr("count(*) AS count"))
        .selectExpr(f"{_TABLE_INDEX[table.name]} AS table_no", *case_exprs, "count")
        .where(f"broken > 0 OR role IN ({_ROWS}, {_ID})")
    )


def count_violations_by_rule(
    tables: Mapping[str, DataFrame], table_names: Collection[str] = tuple(TABLES)
) -> dict[str, int]:
    """Return the number of violating rows for each failed rule."""
    failed_df = build_integrity_report(tables, table_names).where("NOT passed")
    return dict(failed_df.select("rule_name", "violations").collect())


def require_integrity(
    tables: Mapping[str, DataFrame], table_names: Collection[str] = tuple(TABLES)
) -> None:
    """Raise `IntegrityError` if the given tables violate any of their rules."""
    if violation_counts := count_violations_by_rule(tables, table_names):
        raise IntegrityError(violation_counts)


def find_violating_rows(
    tables: Mapping[str, DataFrame], name: str, rule_names: Collection[str]
) -> DataFrame:
    """Return the rows of a table that violate any of the given rules, each row once."""
    table, df = TABLES[name], tables[name]
    conditions = rules.row_rules(table)
    unique_keys = {table.key_rule: list(table.key)} | {
        rule: [c] for rule, c in table.unique.items()
    }
    for rule, columns in unique_keys.items():
        if rule in rule_names:
            duplicate_keys_df = (
                tables[name].groupBy(*columns).count().where("count > 1").drop("count")
            )
            df = mark_matches(df, duplicate_keys_df, rule)
            conditions[rule] = rule
    conditions[table.key_rule] = (
        f"{table.key_rule} OR {rules.null_key_condition(table)}"
    )
    for fk in table.foreign_keys:
        if fk.rule in rule_names:
            df = mark_orphans(df, fk, distinct_parent_ids(tables, [fk.parent]))
            conditions[fk.rule] = fk.rule
    selected_conditions = [
        condition for rule, condition in conditions.items() if rule in rule_names
    ]
    return df.where(" OR ".join(selected_conditions) or "false").select(*table.columns)
