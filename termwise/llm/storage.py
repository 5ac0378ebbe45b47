"""Intermediate results in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import checkpoint_root


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; one under the warehouse where none is set."""
    root = checkpoint_root(spark)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = checkpoint_root(spark)
    return root


def durable(df: DataFrame) -> DataFrame:
    """Compute df once and keep its rows in shared storage.

    Later steps read the stored rows, so a lost executor costs no more than
    the tasks it was running, and row numbers given before stay as they are.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def row_place(docs: DataFrame) -> Column:
    """The place of each row in docs, the same whenever the files behind docs are read.

    Spark cuts files by the number of cores that it has at that moment, so an
    executor lost or gained between two reads would number the rows anew. The
    session therefore keeps today's number, unless it already has one set.
    """
    spark = docs.sparkSession
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set("spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism)
    return F.monotonically_increasing_id()
