"""Reports that tell advisers which students need attention while a term still runs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.config import DEFAULT_THRESHOLDS, Thresholds
from termwise.functions.calendar import term_of_date
from termwise.operators.cleaning import clean_attendance, clean_grades
from termwise.operators.model import attendance_summary, grade_summary
from termwise.operators.reports import RISK_REASONS
from termwise.schemas import TERM_KEY


def consecutive_absences(attendance: DataFrame) -> DataFrame:
    """The longest run of missed class days per student, course and term, from clean attendance.

    A class day is missed if none of its sessions was attended. Days without a
    class don't end a run, the end of the term does. Of equally long runs, the
    earliest counts. Terms without a missed day are left out.
    """
    key = ["student_id", "course_id", "year", "term_name"]
    days = attendance.groupBy(*key, "event_date").agg(F.max("attended_flag").alias("attended"))
    # Every attended day opens a group, which the missed days after it share.
    so_far = F.sum("attended").over(Window.partitionBy(*key).orderBy("event_date"))
    missed_day = F.when(F.col("attended") == 0, F.col("event_date"))
    runs = days.withColumn("attended_so_far", so_far).groupBy(*key, "attended_so_far").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(missed_day).alias("missed"),
        F.min(missed_day).alias("start"),
        F.max(missed_day).alias("end"),
    )
    longest = F.max(F.struct("missed", (-F.unix_date("start")).alias("earliness"), "start", "end"))
    return runs.groupBy(*key).agg(F.sum("days").alias("class_days"), longest.alias("run")).where("run.missed > 0").select(
        *key, "class_days", F.col("run.missed").alias("longest_run"), F.col("run.start").alias("run_start"),
        F.col("run.end").alias("run_end"))


def student_credit_progress(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Credits that each student registered for and earned. A course counts once,
    and stays earned once it was passed."""
    courses = master.groupBy("student_id", "course_id").agg(
        F.max("credits").alias("credits"), F.max(F.col("average_score") >= F.lit(thresholds.fail)).alias("passed"))
    return courses.groupBy("student_id").agg(
        F.sum("credits").alias("registered_credits"),
        F.sum(F.when(F.col("passed"), F.col("credits")).otherwise(0)).alias("earned_credits"))


def term_early_warnings(enrollments: DataFrame, raw_grades: DataFrame, raw_attendance: DataFrame, at: datetime,
                        thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Enrollments of the term running at ``at`` that are below the score or
    attendance line, judged by the events recorded before then.

    ``at`` has a time zone. A measure without events is null and no reason for a warning.
    """
    day = F.lit(at.astimezone(timezone.utc).date())
    running = (F.col("year") == F.year(day)) & (F.col("term_name") == term_of_date(day))
    known = F.col("RecordedAt") < F.lit(at)
    scores = grade_summary(clean_grades(raw_grades.where(known)).where(running))
    presence = attendance_summary(clean_attendance(raw_attendance.where(known)).where(running))
    low = (F.col("average_score") < F.lit(thresholds.low), F.col("attendance_percentage") < F.lit(thresholds.attendance))
    reasons = F.concat_ws("; ", *[F.when(is_low, F.lit(reason)) for is_low, reason in zip(low, RISK_REASONS)])
    return enrollments.where(running).join(scores, TERM_KEY, "left").join(presence, TERM_KEY, "left").where(low[0] | low[1]).select(
        "student_id", "course_id", "average_score", "assessment_count", "attendance_percentage", "class_count",
        reasons.alias("warning_reasons"))
