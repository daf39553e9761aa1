"""Structured Streaming file sources for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.schema import RAW_INPUTS, TABLES
from reelyard.sources import files

# Cap the micro-batch size so that little work is lost if the query stops during a large backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def read_stream(
    spark: SparkSession, source: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream `<source>/<name>.parquet`, either a single file or a directory (oldest file first)."""
    if not files.exists(spark, f"{source}/{name}.parquet"):
        raise FileNotFoundError(f"{source}/{name}.parquet")
    reader = spark.readStream.schema(
        TABLES[name].struct if name in TABLES else RAW_INPUTS[name]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    # Spark treats a plain path as a directory, whereas a glob pattern can also match a file.
    return reader.parquet(f"{source}/{{{name}.parquet}}")
