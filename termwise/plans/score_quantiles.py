"""Score percentiles per subject, kept up to date without rereading old records.

Each delivery of assessments is reduced to one small KLL sketch per subject and
stored. Sketches can be merged, so percentiles over all deliveries come from the
stored sketches alone. A delivery that is added again replaces itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.config import require_checkpoint_dir
from termwise.operators.cleaning import valid_grade_rows
from termwise.sources.raw import read_raw_tables

PERCENTILES = (10, 25, 50, 75, 90)
# Size of a sketch; its ranks are off by about a third of a percentage point.
SKETCH_SIZE = 1000


def add_deliveries(scores: DataFrame, store_dir: str) -> None:
    """Store a sketch for each delivery and course_id of scores (columns delivery, course_id and score)."""
    sketches = scores.groupBy("delivery", "course_id").agg(
        F.count("score").alias("score_count"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))
    sketches.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery").parquet(store_dir)


def read_score_quantiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """Number of scores and their approximate percentiles for each course_id, over all stored deliveries."""
    merged = spark.read.parquet(store_dir).groupBy("course_id").agg(
        F.sum("score_count").alias("score_count"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("course_id", "score_count",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in PERCENTILES])


def subject_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of all valid scores of a dataset, where each month of arrival (UTC) is a delivery."""
    store = f"{require_checkpoint_dir(spark)}/score-sketches-{uuid.uuid4().hex}"
    month = F.date_format(F.to_utc_timestamp("RecordedAt", F.current_timezone()), "yyyy-MM").alias("delivery")
    add_deliveries(valid_grade_rows(read_raw_tables(spark, data_dir).grades, month), store)
    return read_score_quantiles(spark, store)
