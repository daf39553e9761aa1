"""Create the ten tables and load them with validated rows."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.concurrency import map_concurrently
from reelyard.edits.result import REJECTED_STATEMENTS_TABLE
from reelyard.operators.frames import empty_frame, literal_frame, union_all
from reelyard.operators.lineage import Saved
from reelyard.quality.parents import distinct_parent_ids
from reelyard.quality.screening import REJECTION_REASONS, validate_rows
from reelyard.schema import TABLES
from reelyard.sources.store import Draft, Tables

_DATA_DICTIONARY_SCHEMA = (
    "table_name string, column_name string, column_no int, data_type string, max_size int,"
    " is_required boolean, default_value string, description string"
)


def quarantine_of(name: str) -> str:
    """Return the name of the quarantine table holding the rows rejected by a table's last load."""
    return f"rejected_{name}"


def is_loaded(tables: Tables) -> bool:
    """Return whether all ten tables exist."""
    return all(name in tables for name in TABLES)


def require_declared_columns(source_tables: Tables) -> None:
    """Raise `ValueError` if the files of any of the ten tables are missing a declared column.

    Reading with an explicit schema would silently fill a missing column with nulls.
    """

    def check_columns(name: str) -> None:
        actual_columns = source_tables.spark.read.parquet(
            *source_tables.locations[name].folders
        ).columns
        if missing := [
            column for column in TABLES[name].columns if column not in actual_columns
        ]:
            raise ValueError(
                f"{name} has the columns {actual_columns} and lacks {missing}"
            )

    map_concurrently(
        source_tables.spark, check_columns, filter(source_tables.has_files, TABLES)
    )


def drop_all_tables(draft: Draft) -> None:
    """Drop the ten tables, children first, along with their derived tables and state."""
    for name in (
        REJECTED_STATEMENTS_TABLE,
        *map(quarantine_of, TABLES),
        *reversed(TABLES),
    ):
        draft.drop(name)
    draft.applied_through.clear()
    draft.next_ids.clear()
    draft.batches.clear()


def create_tables(draft: Draft) -> None:
    """Drop and recreate the ten tables, empty, with column metadata and ids starting at 1."""
    drop_all_tables(draft)
    draft.replace_all(
        {name: empty_frame(draft.spark, table.struct) for name, table in TABLES.items()}
    )


def build_data_dictionary(tables: Tables) -> DataFrame:
    """Return one row per column of the ten tables, based on their stored schemas."""
    metadata_keys = ("max_size", "is_required", "default_value", "comment")
    column_rows = [
        (name, field.name, position, field.dataType.simpleString())
        + tuple(field.metadata.get(key) for key in metadata_keys)
        for name in TABLES
        for position, field in enumerate(tables.locations[name].schema, start=1)
    ]
    return literal_frame(tables.spark, column_rows, _DATA_DICTIONARY_SCHEMA)


def load_with_validation(draft: Draft, source_tables: Tables) -> None:
    """Check the source files for missing columns, then load them with `overwrite_with_valid_rows`."""
    require_declared_columns(source_tables)
    overwrite_with_valid_rows(draft, source_tables)


def overwrite_with_valid_rows(
    draft: Draft,
    source_tables: Mapping[str, DataFrame],
    annotate: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda rejected_df, flagged_df: rejected_df,
) -> None:
    """Overwrite the ten tables with the rows that satisfy all constraints, and quarantine the rest.

    `annotate` can enrich a table's rejected rows before they are written; see `validate_rows`.
    """

    def load_table(name: str, parents: Mapping[str, Saved]) -> None:
        valid_df, rejected_df = validate_rows(
            TABLES[name], source_tables[name], parents, annotate=annotate
        )
        draft.replace_all({name: valid_df, quarantine_of(name): rejected_df})

    drop_all_tables(draft)
    root_tables = [name for name, table in TABLES.items() if not table.foreign_keys]
    child_tables = [name for name in TABLES if name not in root_tables]
    map_concurrently(draft.spark, partial(load_table, parents={}), root_tables)
    map_concurrently(
        draft.spark,
        partial(load_table, parents=distinct_parent_ids(draft, root_tables)),
        child_tables,
    )


def build_load_report(
    source_tables: Mapping[str, DataFrame], target_tables: Tables
) -> DataFrame:
    """Return input, rejected and loaded row counts per table, reading the output counts from storage."""
    count_dfs = []
    for name in TABLES:
        table_name_expr = f"'{name}' AS table_name"
        count_dfs += [
            source_tables[name].selectExpr(
                table_name_expr, "'input' AS verdict", "count(*) AS copies"
            ),
            target_tables[name].selectExpr(
                table_name_expr, "'loaded' AS verdict", "count(*) AS copies"
            ),
            target_tables[quarantine_of(name)].selectExpr(
                table_name_expr, "verdict", "copies"
            ),
        ]
    totals = (
        expr(f"sum(IF(verdict = '{verdict}', copies, 0)) AS {verdict}_rows")
        for verdict in ("input", *REJECTION_REASONS, "loaded")
    )
    return union_all(count_dfs).groupBy("table_name").agg(*totals)
