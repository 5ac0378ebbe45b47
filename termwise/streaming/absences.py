"""Alerts for students who miss several class days of a course in a row, raised while records arrive.

The state holds the distinct class days of each student, course and term with
whether each was attended: at most two entries for a day of the term, whatever
number of records arrives. A set doesn't depend on the order of arrival, and
repeated records leave it as it is.

Each micro-batch writes the alerts of the terms that it touched to a log of
changes, as the summaries do (see ``termwise.streaming.summaries``). A term whose
alerts a late record disproved is written with the alerts that remain, so
readers of the newest rows see the correction. ``read_alert_changes`` lists what
was raised and withdrawn, for those who notify advisers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.operators.cleaning import valid_attendance_rows
from termwise.schemas import TERM_KEY
from termwise.streaming.summaries import read_summary_table, run_change_log

ALERT_COLUMNS = TERM_KEY + ["alerts"]
ALERT_KEY = ["student_id", "course_id", "year", "term_name"]
MISSED_DAYS = 3


def class_days(stream: DataFrame) -> DataFrame:
    """The distinct class days per term key of raw attendance records, each with whether it was attended."""
    return valid_attendance_rows(stream).groupBy(*TERM_KEY).agg(
        F.collect_set(F.struct("event_date", "attended_flag")).alias("days"))


def _alerts(missed: Column, limit: int) -> Column:
    """Start and alert date of each run of at least limit missed days.

    missed: the missed days in order, each with the number of attended days before it, which a run's days share.
    """
    def run_from(day: Column, place: Column) -> Column:
        alert = F.get(missed, place + (limit - 1))
        starts = ~F.get(missed, place - 1)["attended_before"].eqNullSafe(day["attended_before"])
        reached = alert["attended_before"].eqNullSafe(day["attended_before"])
        return F.when(starts & reached, F.struct(day["date"].alias("run_start"), alert["date"].alias("alert_date")))

    return F.filter(F.transform(missed, run_from), lambda run: run.isNotNull())


def with_alerts(terms: DataFrame, limit: int = MISSED_DAYS) -> DataFrame:
    """Adds column alerts to rows with the column days of ``class_days``.

    A class day is missed if none of its sessions was attended. Days without a
    class don't end a run.
    """
    def dates(flag: int) -> Column:
        return F.transform(F.filter("days", lambda day: day["attended_flag"] == flag), lambda day: day["event_date"])

    split = terms.withColumns({"attended": dates(1), "absent": dates(0)})
    missed = F.transform(F.array_sort(F.array_except("absent", "attended")), lambda date: F.struct(
        F.size(F.filter("attended", lambda other: other < date)).alias("attended_before"), date.alias("date")))
    return split.withColumn("missed", missed).withColumn("alerts", _alerts(F.col("missed"), limit)).drop("attended", "absent", "missed")


def start_absence_alert_stream(spark: SparkSession, landing_dir: str, schema: T.StructType, table_dir: str,
                               checkpoint_dir: str, available_now: bool = True, files_per_batch: int = 1,
                               limit: int = MISSED_DAYS):
    """Start maintaining the alerts from raw session files. A stream restarted from its checkpoint carries on."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)
    return run_change_log(spark, class_days(stream), table_dir, checkpoint_dir, ALERT_COLUMNS,
                          lambda batch: with_alerts(batch, limit), available_now)


def read_absence_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The alerts that hold by the records so far, one row for each run of missed days."""
    return read_summary_table(spark, table_dir, ALERT_COLUMNS).select(*ALERT_KEY, F.inline("alerts"))


def read_alert_changes(spark: SparkSession, table_dir: str, after_batch: int = -1) -> DataFrame:
    """Alerts raised and withdrawn by each micro-batch after after_batch, with columns batch and change.

    An alert whose run now starts or ends its third day elsewhere is withdrawn and raised anew.
    """
    log = spark.read.parquet(table_dir).withColumn("batch", F.col("batch").cast("bigint"))
    before = F.lag("alerts").over(Window.partitionBy(*TERM_KEY).orderBy("batch"))
    changes = log.withColumn("before", F.coalesce(before, F.slice("alerts", 1, 0))).where(F.col("batch") > after_batch)

    def listed(change: str, present: str, absent: str) -> DataFrame:
        return changes.select("batch", F.lit(change).alias("change"), *ALERT_KEY, F.inline(F.array_except(present, absent)))

    return listed("raised", "alerts", "before").unionByName(listed("withdrawn", "before", "alerts"))
