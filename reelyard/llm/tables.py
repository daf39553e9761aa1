"""Helpers for locating the input tables and vocabulary files of corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `source_dir`, on any file system that Spark supports."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def get_vocabulary_path(name: str) -> str:
    """Return the path to `name` in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder of {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
