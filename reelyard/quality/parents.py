"""Foreign key checks that avoid shuffling the child table."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.concurrency import map_concurrently
from reelyard.operators.frames import union_all
from reelyard.operators.joins import REPEATED_BROADCAST_MAX_ROWS, mark_matches
from reelyard.operators.lineage import Saved, save
from reelyard.schema import TABLES, ForeignKey, Table


def count_foreign_key_references(
    tables: Mapping[str, DataFrame], table_defs: Iterable[Table]
) -> DataFrame:
    """Return the `count` of rows referencing each `id`, per foreign key (`rule_name`, `parent`)."""

    def unpivot_foreign_keys(table: Table) -> DataFrame:
        stack_args = ", ".join(
            f"'{fk.rule}', '{fk.parent}', {fk.column}" for fk in table.foreign_keys
        )
        stack_expr = (
            f"stack({len(table.foreign_keys)}, {stack_args}) AS (rule_name, parent, id)"
        )
        return tables[table.name].selectExpr(stack_expr)

    references = union_all(
        unpivot_foreign_keys(table) for table in table_defs if table.foreign_keys
    )
    return references.where("id IS NOT NULL").groupBy(*references.columns).count()


def distinct_parent_ids(
    tables: Mapping[str, DataFrame], table_names: Iterable[str]
) -> dict[str, Saved]:
    """Return the distinct ids of one or more tables, keyed by table name."""
    id_dfs = {
        name: tables[name].select(TABLES[name].id_column).distinct()
        for name in table_names
    }
    spark = next(iter(id_dfs.values())).sparkSession
    return map_concurrently(spark, lambda name: save(id_dfs[name]), id_dfs)


def mark_orphans(
    df: DataFrame,
    foreign_key: ForeignKey,
    parents: Mapping[str, Saved],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean column, named after the rule, flagging non-null values missing from the parent.

    A small parent is broadcast. For a large parent, the column's distinct values are anti-joined
    against it to find the missing ids, which are usually few. If given, `source` supplies those
    values; it must contain all of them and should be cheaper to scan than `df`.
    """
    parent_ids = parents[foreign_key.parent]
    if parent_ids.is_small and parent_ids.count <= REPEATED_BROADCAST_MAX_ROWS:
        marked = mark_matches(
            df, parent_ids.lookup.toDF(foreign_key.column), foreign_key.rule
        )
        return marked.withColumn(
            foreign_key.rule,
            expr(f"{foreign_key.column} IS NOT NULL AND NOT {foreign_key.rule}"),
        )
    referenced_ids = (
        (df if source is None else source)
        .select(foreign_key.column)
        .dropna()
        .distinct()
    )
    missing_ids = save(
        referenced_ids.join(
            parent_ids.rows.toDF(foreign_key.column).hint("merge"),
            foreign_key.column,
            "left_anti",
        )
    )
    return mark_matches(df, missing_ids.lookup, foreign_key.rule)
