"""Least-squares fits of the relations the scale-up models assume.

Each fit is one aggregation pass: Spark's ``covar_pop`` and ``var_pop`` merge
partial moments across partitions with numerically stable updates, and the
line follows from them. A fit needs at least two distinct x values, checked as
``min(x) < max(x)`` so no distinct-count shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _line(points: DataFrame, with_residual: bool) -> DataFrame:
    moments = points.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
    )
    varies = F.col("_lo") < F.col("_hi")
    slope = F.when(varies, F.col("_cxy") / F.col("_vx"))
    cols = [slope.alias("slope"), F.when(varies, F.col("_my") - slope * F.col("_mx")).alias("intercept")]
    if with_residual:
        # Mean squared residual of the least-squares line: var(y) - cov(x, y)^2 / var(x).
        msr = F.greatest(F.col("_vy") - F.col("_cxy") * F.col("_cxy") / F.col("_vx"), F.lit(0.0))
        cols.append(F.when(varies, F.sqrt(msr)).alias("residual_sd"))
    return moments.select(*cols, "n_rows")


def score_gpa_fit(master: DataFrame) -> DataFrame:
    """Line of enrollment average score on student GPA over graded enrollments."""
    points = master.filter(F.col("average_score").isNotNull()).select(
        F.col("gpa").alias("x"), F.col("average_score").alias("y"))
    return _line(points, with_residual=True)


def attendance_gpa_fit(master: DataFrame) -> DataFrame:
    """Line of attendance rate (0-1) on student GPA over enrollments with attendance."""
    points = master.filter(F.col("attendance_percentage").isNotNull()).select(
        F.col("gpa").alias("x"), (F.col("attendance_percentage") / F.lit(100.0)).alias("y"))
    return _line(points, with_residual=False)
