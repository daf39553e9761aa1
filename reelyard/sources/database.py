"""Bulk reads from and writes to a relational database over JDBC.

JDBC converts timestamps using the JVM's default time zone. Run the driver and executors in UTC
(`-Duser.timezone=UTC`) so that the database stores the same wall-clock times as the tables.
"""

import logging
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from reelyard.session import is_local
from reelyard.sources import files
from reelyard.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Prefix of the Spark config keys for the JDBC connection: `url`, `user`, `password` and so on.
SETTINGS_PREFIX = "spark.reelyard.jdbc."

ROWS_PER_BATCH = 5000
NUM_CONNECTIONS = 4
MAX_LOAD_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database that executors access directly, using at most `connections` per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = NUM_CONNECTIONS

    @classmethod
    def from_settings(
        cls,
        spark: SparkSession,
        connections: int = NUM_CONNECTIONS,
        url: str | None = None,
    ) -> "Database":
        """Build a `Database` from the Spark config, defaulting to embedded Derby in local mode."""
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        configured_url = settings.pop("url", None)
        return cls(
            spark,
            url or configured_url or _embedded_derby_url(spark),
            settings,
            connections,
        )

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Clear the tables in reverse order, reload them in order, and return their row counts.

        Pass parent tables first so that foreign key constraints hold throughout. Missing tables
        are created. The operation is not atomic; rerun it after a failure.
        """
        for name in reversed(list(tables)):
            self._append(name, tables[name].limit(0))
            self.execute(f"DELETE FROM {name}")
        return {name: self._load(name, df) for name, df in tables.items()}

    def read(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel ranges of an integer column, lowercasing the column names."""
        lower_bound, upper_bound = self._one_row(
            f"MIN({partition_column}) AS a, MAX({partition_column}) AS b FROM {table}"
        )
        options = {"fetchsize": str(ROWS_PER_BATCH), "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url,
            table,
            column=partition_column.upper(),
            lowerBound=int(lower_bound or 0),
            upperBound=int(upper_bound or 0),
            numPartitions=self.connections,
            properties={**options, **self.properties},
        )
        return df.toDF(*(column.lower() for column in df.columns))

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _load(self, table: str, df: DataFrame) -> int:
        """Load `df` into an empty table and return the row count.

        Each task commits independently, so losing an executor just after a commit causes duplicate
        inserts. The row count check detects this, and the load is retried from scratch.
        """
        expected_count = df.count()
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._append(table, df)
            actual_count = self._one_row(f"COUNT(*) AS n FROM {table}")[0]
            log.info(
                "Wrote %d rows to database table %s, which holds %d",
                expected_count,
                table,
                actual_count,
            )
            if actual_count == expected_count:
                return expected_count
            self.execute(f"DELETE FROM {table}")
        raise RuntimeError(
            f"Sent {expected_count} rows to {table}, but it held {actual_count}"
        )

    def _append(self, table: str, df: DataFrame) -> None:
        options = {
            "batchsize": str(ROWS_PER_BATCH),
            "numPartitions": str(self.connections),
        }
        # Spark quotes column names when creating a table. Uppercase names can be queried unquoted.
        uppercase_df = df.toDF(*(column.upper() for column in df.columns))
        uppercase_df.write.jdbc(
            self.url, table, "append", {**options, **self.properties}
        )

    def _one_row(self, select_sql: str) -> Row:
        query = f"(SELECT {select_sql}) answer"
        return self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()


def _embedded_derby_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-process database, using the Derby bundled with Spark."""
    database_dir = files.qualify_path(spark, new_scratch_path(spark, "database"))
    if not is_local(spark) or not database_dir.startswith("file:"):
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url: an embedded database needs local mode"
        )
    path = database_dir.removeprefix("file:")
    # Derby would otherwise write its log into the working directory.
    spark._jvm.java.io.File(path).mkdirs()
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    return f"jdbc:derby:{path}/tables;create=true"
