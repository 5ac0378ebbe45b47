"""Thresholds and session settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Thresholds:
    """Cut-offs of the student cohorts and of passing a course.

    high: overall score at or above it is high-performing.
    low: overall score below it is low-performing (and a risk).
    attendance: overall attendance below it is a risk.
    fail: an enrollment average below it is a failed course.
    """

    high: float = 85.0
    low: float = 60.0
    attendance: float = 65.0
    fail: float = 40.0
    # Failed enrollments at which repeated failure becomes a risk.
    multiple_failures: int = 2
    # Size of the top and bottom lists.
    top_k: int = 10


DEFAULT_THRESHOLDS = Thresholds()

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only sides it has measured to be small) and
# splits skewed shuffle partitions, e.g. the partition of one very popular course.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Constraint inference would add NOT NULL checks on derived join keys and push
    # them into the scan filter, where each check parses the raw text again; the
    # cleaners already drop NULL keys explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
    # The streaming summaries remember every distinct delivery so that late
    # repeats are recognised; RocksDB keeps that state on local disk per
    # partition instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime SQL settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, taken from the session's settings.

    Jobs that cut lineage (dense numbering, scale-up) write checkpoints there.
    Where none is set, a folder in the session's warehouse is, which executors
    share as well.
    """
    root = checkpoint_root(spark)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()
