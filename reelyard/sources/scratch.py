"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import SparkSession

from reelyard.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the `spark.checkpoint.dir` directory, setting it up for `DataFrame.checkpoint`.

    Local sessions fall back to a temporary directory. On a cluster the setting is required,
    because a temporary directory would not be shared between nodes.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="reelyard-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory, without creating it."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{ensure_checkpoint_dir(spark)}/reelyard-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
