"""Register the tables and views for read-only SQL access without copying data."""

import logging
import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelyard.catalogue.views import VIEWS, view, build_view_query
from reelyard.concurrency import run_concurrently
from reelyard.functions.literals import quoted
from reelyard.layout import arrangements, movies, profiles, statistics
from reelyard.layout.entries import Entry
from reelyard.operators.frames import union_all
from reelyard.schema import TABLES
from reelyard.session import clone_session
from reelyard.sources import revisions
from reelyard.sources.store import Draft, TableLocation, Tables

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3

# Read-only statements that are not queries.
_INSPECTION_PATTERN = re.compile(r"\s*(SHOW|DESC|DESCRIBE|EXPLAIN)\s", re.IGNORECASE)


class DisallowedStatementError(ValueError):
    """Raised when a statement is not a query, SHOW, DESCRIBE or EXPLAIN."""


def analyze_tables(draft: Draft) -> None:
    """Write the SQL layouts of the ten tables and collect statistics for those that changed.

    The optimizer reads the statistics from the catalog. The store keeps a copy, along with the
    number of files that contain each status and quality value.
    """
    arrangements.import_and_write_layouts(draft, arrangements.FOR_SQL)
    table_stats, file_counts = run_concurrently(
        draft.spark,
        lambda: gather_statistics(draft).coalesce(1),
        lambda: profiles.value_files(draft[movies.BY_CODES], movies.PARTITION_COLUMNS),
    )
    draft.replace_all(
        {statistics.STATISTICS_TABLE: table_stats, profiles.VALUE_FILES: file_counts}
    )


def gather_statistics(tables: Tables) -> DataFrame:
    """Analyze any of the store's ten tables that have no statistics in the catalog."""
    entries = {name: arrangements.get_catalog_entry(tables, name) for name in TABLES}
    return statistics.collect_statistics(tables.spark, entries)


def get_sql_session(tables: Tables, analyze_again: bool = False) -> SparkSession:
    """Return a session with the tables and views registered.

    This is the tables' own session or, for analyzed tables, a clone with cost-based optimization
    enabled. With `analyze_again`, statistics missing from the catalog are recomputed first.
    """
    if statistics.STATISTICS_TABLE in tables:
        if analyze_again:
            gather_statistics(tables)
        cbo_session = clone_session(tables.spark, statistics.CBO_CONF)
        tables = Tables(cbo_session, tables.locations, tables.state, tables.version)
    register_tables_and_views(tables)
    return tables.spark


def run_read_only(spark: SparkSession, statement: str) -> DataFrame:
    """Run a query, SHOW, DESCRIBE or EXPLAIN. Anything else raises `DisallowedStatementError`."""
    if _INSPECTION_PATTERN.match(statement):
        return spark.sql(statement)
    query = statement.rstrip("; \t\r\n")
    try:
        # In Spark's grammar, only a query can begin with a parenthesis.
        return spark.sql(f"({query}\n)")
    except ParseException as error:
        raise DisallowedStatementError(
            f"Only queries are run, and this is none:{error}"
        ) from error


def register_views(tables: Tables) -> list[str]:
    """Register the three views as temporary views and return their names."""
    for name in VIEWS:
        view(name, tables).createOrReplaceTempView(name)
    return list(VIEWS)


def register_tables_and_views(tables: Tables) -> None:
    """Register each table as a temporary view, plus the three views if all ten tables exist."""
    existing_tables = list(filter(tables.has_files, tables))
    for name in existing_tables:
        entry = _get_usable_catalog_entry(tables, name)
        df = tables.spark.table(entry.view) if entry else tables[name]
        # Add a projection: Spark allows INSERT into the files behind a view that is a bare scan.
        df.select(*df.columns).createOrReplaceTempView(name)
    if TABLES.keys() <= set(existing_tables):
        register_views(tables)


def publish_to_metastore(tables: Tables, database: str) -> list[str]:
    """Create or replace the ten tables and three views in `database`, and return the view names.

    The tables are views over this version's files, so republish after the store changes.
    """
    spark = tables.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, table in TABLES.items():
        entry = _get_usable_catalog_entry(tables, name)
        relation = (
            entry.view if entry else _build_file_relation_sql(tables.locations[name])
        )
        query = f"SELECT {', '.join(table.columns)} FROM {relation}"
        _create_view(
            spark, f"{database}.{name}", table.struct, query, table.description
        )
    for name in VIEWS:
        query = build_view_query(name, database)
        _create_view(spark, f"{database}.{name}", view(name, tables).schema, query)
    return [f"{database}.{name}" for name in VIEWS]


def list_views(spark: SparkSession, view_names: list[str]) -> DataFrame:
    """Return the columns and row count of each view, and log a preview of the first view."""
    log.info(
        "Preview of %s: %s",
        view_names[0],
        spark.table(view_names[0]).take(PREVIEW_ROWS),
    )
    return union_all(
        spark.table(name).selectExpr(
            f"'{name}' AS view_name",
            f"'{','.join(spark.table(name).columns)}' AS column_names",
            "count(*) AS row_count",
        )
        for name in view_names
    )


def _build_file_relation_sql(location: TableLocation) -> str:
    if not location.revisions:
        return f"parquet.`{location.folders[0]}`"
    query = revisions.apply_revisions_sql(
        location.schema.names, location.folders, location.revisions, location.key
    )
    return f"({query})"


def _get_usable_catalog_entry(tables: Tables, name: str) -> Entry | None:
    """Return a table's catalog entry, if it has a usable one.

    Returns None for a table with revisions, and for a single unbucketed, unpartitioned folder
    that has never been analyzed.
    """
    if name not in TABLES or not tables.version or tables.locations[name].revisions:
        return None
    entry = arrangements.get_catalog_entry(tables, name)
    is_plain_folder = len(entry.folders) == 1 and not (
        entry.bucketing or entry.partitions
    )
    return None if is_plain_folder and not entry.exists() else entry.declared()


def _create_view(
    spark: SparkSession,
    name: str,
    schema: StructType,
    query: str,
    description: str = "",
) -> None:
    columns = ", ".join(
        f"{c.name} COMMENT {quoted(c.metadata['comment'])}" for c in schema
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns}) COMMENT {quoted(description)} AS {query}"
    )
