"""Materialize intermediate results to shared storage so that they survive executor loss."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from reelyard.operators.bloom import BloomFilter
from reelyard.session import broadcast_threshold
from reelyard.sources import files
from reelyard.sources.scratch import new_scratch_path, ensure_checkpoint_dir

_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampNTZType)
_BYTES_PER_VALUE = 8


@dataclass(frozen=True)
class Saved:
    """A DataFrame materialized on shared storage, with statistics collected during the write.

    `contents` maps each variable-width column to its total size in bytes.
    """

    rows: DataFrame
    count: int
    contents: Mapping[str, int]
    metrics: dict[str, Any]

    def only(self, *columns: str) -> "Saved":
        """Select columns. The projection may be broadcastable even if the full data is not."""
        column_bytes = {
            name: size for name, size in self.contents.items() if name in columns
        }
        return Saved(self.rows.select(*columns), self.count, column_bytes, self.metrics)

    def where(self, condition: str) -> "Saved":
        """Filter the rows, keeping the original statistics as upper bounds."""
        return replace(self, rows=self.rows.where(condition))

    @property
    def bytes(self) -> int:
        """The estimated in-memory size of the rows."""
        return _BYTES_PER_VALUE * self.count * len(self.rows.columns) + sum(
            self.contents.values()
        )

    @property
    def is_small(self) -> bool:
        """Whether the rows fit within the session's broadcast threshold."""
        return self.bytes <= broadcast_threshold(self.rows.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The rows as a join input: broadcast if they are small, and shuffled otherwise.

        Spark would make the same choice at runtime, but only after shuffling the other side.
        """
        return broadcast(self.rows) if self.is_small else self.rows

    def narrow_down(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Prefilter `df` before a join, dropping rows with no matching key without a shuffle.

        Drops all non-matching rows if the keys can be broadcast, almost all if a Bloom filter of
        them can be, and none otherwise.
        """
        keys = self.only(*key_cols)
        if keys.is_small:
            return df.join(keys.lookup, list(key_cols), "left_semi")
        bloom = BloomFilter.between(df, keys.rows, keys.count)
        return bloom.passing(df) if bloom else df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to truncate its lineage, preserving partitioning and row order."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet files that are removed at application exit, and read it back.

    This costs more than a checkpoint, but allows column pruning and gives the optimizer the true
    size. Iterative self-joins need that: a checkpoint keeps the size estimate of its plan, which
    would be squared in every iteration. `compression` defaults to the session's codec.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    files.remove_at_exit(rows.sparkSession, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save(rows: DataFrame, *, as_table: bool = False, **metrics: str) -> Saved:
    """Materialize a DataFrame, collecting size statistics and SQL `metrics` in the same pass."""
    var_width_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    size_exprs = {
        f"_size_{name}": f"sum(octet_length(CAST(`{name}` AS STRING)))"
        for name in var_width_cols
    }
    metric_exprs = {"_count": "count(*)", **size_exprs, **metrics}
    observation = Observation()
    observed = rows.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in metric_exprs.items())
    )
    materialized = (
        materialize_to_parquet(observed) if as_table else checkpoint(observed)
    )
    stats = observation.get
    column_bytes = {name: stats[f"_size_{name}"] or 0 for name in var_width_cols}
    return Saved(
        materialized,
        stats["_count"],
        column_bytes,
        {name: stats[name] for name in metrics},
    )
