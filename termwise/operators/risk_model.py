"""Predicts which students will be at academic risk in a coming semester.

Every earlier semester serves as an example: what was known about a student
before it, and whether they were at risk in it. A logistic regression learns
from those and is applied to the target semester.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termwise.config import DEFAULT_THRESHOLDS, Thresholds, require_checkpoint_dir
from termwise.functions.rounding import half_up_avg

# Stands for a mean that a student has no graded or attended course for.
UNKNOWN_MEAN = 70.0
FEATURES = ["gpa", "past_score", "past_attendance", "past_risk", "past_failures", "last_score", "last_attendance", "course_load"]


def _student_semesters(master: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Per student and semester: the outcome, and what was known before it began."""
    score, presence = F.col("average_score"), F.col("attendance_percentage")
    outcomes = master.groupBy("student_id", "year", "semester").agg(
        F.any_value("gpa").alias("gpa"), F.count(F.lit(1)).cast("double").alias("course_load"),
        half_up_avg(score).alias("score"), half_up_avg(presence).alias("attendance"),
        F.count_if(score < F.lit(thresholds.fail)).alias("failures"))
    at_risk = F.coalesce(F.col("score") < F.lit(thresholds.low), F.lit(False)) | F.coalesce(
        F.col("attendance") < F.lit(thresholds.attendance), F.lit(False)) | (F.col("failures") >= F.lit(thresholds.multiple_failures))
    # A student has a few semesters a year, so these windows stay small.
    by_time = Window.partitionBy("student_id").orderBy("year", "semester")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    known = {
        "past_semesters": F.count(F.lit(1)).over(before),
        "past_score": F.avg("score").over(before), "past_attendance": F.avg("attendance").over(before),
        "last_score": F.lag("score").over(by_time), "last_attendance": F.lag("attendance").over(by_time),
        "past_risk": F.avg(F.col("at_risk").cast("double")).over(before),
        "past_failures": F.avg("failures").over(before),
    }
    rows = outcomes.withColumn("at_risk", at_risk).withColumns(known).where("past_semesters > 0")
    return rows.fillna(UNKNOWN_MEAN, ["past_score", "past_attendance", "last_score", "last_attendance"])


def next_semester_risk(master: DataFrame, year: int, semester: int, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Probability of being at risk in the given semester, beside whether it came true.

    Covers students who are registered then and were before. Nothing that
    happened in that semester or later has a part in the probability. Without
    any earlier example, it is one half.
    """
    require_checkpoint_dir(master.sparkSession)
    rows = _student_semesters(master, thresholds).checkpoint()  # learning reads them several times
    time, target = F.struct("year", "semester"), F.struct(F.lit(year).alias("year"), F.lit(semester).alias("semester"))
    wanted = rows.where(time == target)
    examples = rows.where(time < target).withColumn("label", F.col("at_risk").cast("double"))
    if examples.isEmpty():
        return wanted.select("student_id", F.lit(0.5).alias("risk_probability"), F.col("at_risk").alias("was_at_risk"))
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.01)]).fit(examples)
    return model.transform(wanted).select("student_id", vector_to_array("probability")[1].alias("risk_probability"),
                                          F.col("at_risk").alias("was_at_risk"))
