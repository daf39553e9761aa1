"""Register a store's folders in the Spark catalog.

Spark reads bucketing, partition and statistics metadata only from its catalog. Store folders are
immutable, so each entry is named with a hash of its definition, including its folders, and never
goes stale: a changed table gets a new entry, while an unchanged one keeps its entry and statistics.
Entries are external tables, so they can be dropped once no published view depends on them.
"""

import hashlib
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from reelyard.functions.literals import quoted
from reelyard.schema import Table
from reelyard.sources.scratch import new_scratch_path

DATABASE = "reelyard_files"

_PARTITIONS_PER_STATEMENT = 1000
_DDL_LOCK = threading.Lock()


@dataclass(frozen=True)
class Partitions:
    """The string values of the partition `columns` for each folder.

    Partition columns may include columns of the table. `shown_as` maps each column with encoded
    partition values to the SQL expression that decodes them.
    """

    columns: Sequence[str]
    values: Mapping[str, Sequence[str | None]]
    shown_as: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Entry:
    """An external catalog table over a table's data folders, with a read-only view on top.

    `bucketing` is the SQL bucketing clause, if the folders are bucketed. `partitions` supplies their
    partition values and is called only when the entry is created. Without it, folders are numbered
    sequentially.
    """

    spark: SparkSession
    of: Table
    folders: tuple[str, ...]
    bucketing: str = ""
    partitions: Callable[[], Partitions] | None = None

    @property
    def view(self) -> str:
        """The qualified name of the view that SQL queries read."""
        definition = repr((self.of.ddl(), self.folders, self.bucketing))
        return f"{DATABASE}.{self.of.name}_{hashlib.sha256(definition.encode()).hexdigest()[:24]}"

    @property
    def table(self) -> str:
        """The qualified name of the external table that tracks the folders and their statistics."""
        return f"{self.view}_files"

    def exists(self) -> bool:
        """Return whether the entry is fully registered. Checks the view, which is created last."""
        return self.spark.catalog.tableExists(self.view)

    def declared(self) -> "Entry":
        """Register the entry in the catalog if it is missing, and return it."""
        with _DDL_LOCK:
            if not self.exists():
                self._create(self.partitions() if self.partitions else self._numbered())
        return self

    def _numbered(self) -> Partitions:
        return Partitions(
            ["part"], {folder: [str(n)] for n, folder in enumerate(self.folders)}
        )

    def _create(self, partitions: Partitions) -> None:
        sql = self.spark.sql
        column_defs = dict.fromkeys(partitions.columns, "string") | {
            col.name: f"{col.type.simpleString()} COMMENT {quoted(col.description)}"
            for col in self.of.fields
        }
        schema_ddl = ", ".join(
            f"{name} {type_ddl}" for name, type_ddl in column_defs.items()
        )
        # An explicit location makes the table external, so dropping it does not delete the files.
        location = (
            self.folders[0] if self.folders else new_scratch_path(self.spark, "empty")
        )
        if not self.spark.catalog.databaseExists(DATABASE):
            sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        sql(f"""CREATE TABLE IF NOT EXISTS {self.table} ({schema_ddl})
                USING parquet PARTITIONED BY ({", ".join(partitions.columns)}) {self.bucketing}
                LOCATION {quoted(location)}""")
        clauses = [
            f"PARTITION ({', '.join(map(_format_partition_spec, partitions.columns, values))})"
            f" LOCATION {quoted(folder)}"
            for folder, values in partitions.values.items()
        ]
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            batch = " ".join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
            sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS {batch}")
        select_list = ", ".join(
            f"{partitions.shown_as.get(c, c)} AS {c}" for c in self.of.columns
        )
        sql(
            f"CREATE VIEW IF NOT EXISTS {self.view} AS SELECT {select_list} FROM {self.table}"
        )


def _format_partition_spec(column: str, value: str | None) -> str:
    return f"{column} = {'NULL' if value is None else quoted(value)}"
