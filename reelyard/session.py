"""SparkSession helpers and default configuration for the jobs. No setting affects job results."""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Splitting skewed join partitions is worth the extra shuffle it can cause.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Broadcast threshold for join sides whose size is measured at runtime.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write row counts arrive as listener events, which Spark drops when this queue is full.
    "spark.scheduler.listenerbus.eventqueue.capacity": "100000",
    # Jobs over all ten tables compile more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression slows plan building fivefold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("reelyard").config(
        map={**SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` with the same catalog and config plus `overrides`, leaving it unchanged."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None)
    threshold = threshold or spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
