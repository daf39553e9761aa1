"""Row-level diff between two versions of the ten tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import empty_frame, row_surplus, union_all
from reelyard.schema import TABLES
from reelyard.sources.store import Store, Tables


def diff_table_name(name: str) -> str:
    """Return the name of the table that stores the diff between two versions of a table."""
    return f"differing_{name}"


def write_version_diff(old: Tables, new: Tables, output: Store) -> DataFrame:
    """Write each table's differing rows to `output`, and return summary counts.

    Each row has a `change` type (`added` or `removed`) and a count in `copies`. Comparison is
    null-safe, and a table missing from a version is treated as empty. An update appears as a
    removal plus an addition, and its key counts towards `keys_changed`. The diff skips tables that
    are backed by the same files in both versions.
    """
    draft = output.draft()
    draft.replace_all(
        {diff_table_name(name): _diff_table(old, new, name) for name in TABLES}
    )
    diff_tables = draft.commit()
    count_dfs = []
    for name, table in TABLES.items():
        table_name_sql = f"'{name}' AS table_name"
        change_exprs = (
            f"sum(IF(change = '{c}', copies, 0)) AS rows_{c}"
            for c in ("added", "removed")
        )
        changes_by_key = (
            diff_tables[diff_table_name(name)]
            .groupBy(*table.key)
            .agg(*map(expr, change_exprs))
        )
        count_dfs += [
            _rows(old, name).selectExpr(table_name_sql, "count(*) AS rows_before"),
            _rows(new, name).selectExpr(table_name_sql, "count(*) AS rows_after"),
        ]
        if draft.written[diff_table_name(name)]:
            count_dfs.append(
                changes_by_key.selectExpr(table_name_sql, "rows_added", "rows_removed")
            )
    metrics = ("rows_before", "rows_after", "rows_added", "rows_removed")
    empty_changes = empty_frame(old.spark, "rows_added bigint, rows_removed bigint")
    return (
        union_all([*count_dfs, empty_changes])
        .groupBy("table_name")
        .agg(
            *(expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics),
            expr("count_if(rows_added > 0 AND rows_removed > 0) AS keys_changed"),
        )
    )


def _rows(tables: Tables, name: str) -> DataFrame:
    return (
        tables[name]
        if name in tables
        else empty_frame(tables.spark, TABLES[name].struct)
    )


def _diff_table(old: Tables, new: Tables, name: str) -> DataFrame:
    diff_df = row_surplus(_rows(new, name), _rows(old, name)).where("surplus <> 0")
    folders = [
        snapshot.locations[name].all_folders
        for snapshot in (old, new)
        if name in snapshot
    ]
    if len(folders) == 2 and folders[0] == folders[1]:
        diff_df = diff_df.limit(0)
    change_exprs = (
        "IF(surplus > 0, 'added', 'removed') AS change",
        "abs(surplus) AS copies",
    )
    return diff_df.selectExpr(*TABLES[name].columns, *change_exprs)
