"""Analytics reports over the enrollment master.

"Graded" rows are master rows with an enrollment average score. Every mean is
exact and rounded half up to two decimals (see ``termwise.functions.rounding``).
Each report returns a DataFrame already sorted in its published order; sorts
end with the entity's id so equal keys come out in a fixed order. Top-k lists
use ``orderBy().limit(k)``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termwise.config import DEFAULT_THRESHOLDS, Thresholds
from termwise.functions.rounding import half_up_avg, hundredths, mean_of_hundredths, percentage_of_count
from termwise.schemas import STUDENT_REPORT_COLUMNS

SUBJECT_KEY = ["course_id", "course_name", "department"]
RISK_REASONS = ("Low average score", "Low attendance", "Multiple failed courses")
PROFILE_COLUMNS = ["student_id", "full_name", "major", "overall_average_score", "overall_attendance_percentage",
                   "failed_courses"]


def graded(master: DataFrame) -> DataFrame:
    return master.filter(F.col("average_score").isNotNull())


def average_marks_by_subject(master: DataFrame) -> DataFrame:
    """Mean mark, distinct students and graded enrollments per subject, best first."""
    return graded(master).groupBy(*SUBJECT_KEY).agg(
        half_up_avg(F.col("average_score")).alias("average_mark"),
        F.countDistinct("student_id").alias("student_count"),
        F.count(F.lit(1)).alias("record_count"),
    ).orderBy(F.desc("average_mark"), F.asc("course_id"))


def approx_subject_student_counts(master: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Subject averages with sketched distinct-student counts.

    An exact distinct count needs a second shuffle keyed by (subject,
    student); a HyperLogLog sketch merges partial sketches in the single
    aggregation shuffle instead. The DataSketches HLL keeps a plain list of
    hashed coupons until it grows large, so small counts come out exact, and
    with ``lg_config_k`` 16 (relative standard error about 0.4%) large counts
    stay well within 3%.
    """
    return graded(master).groupBy(*SUBJECT_KEY).agg(
        half_up_avg(F.col("average_score")).alias("average_mark"),
        F.hll_sketch_agg("student_id", lg_config_k).alias("_sketch"),
        F.count(F.lit(1)).alias("record_count"),
    ).select(*SUBJECT_KEY, "average_mark", F.hll_sketch_estimate("_sketch").alias("approx_student_count"),
             "record_count")


def average_marks_by_semester(master: DataFrame) -> DataFrame:
    """Mean mark, distinct students and graded enrollments per year and semester, in time order."""
    return graded(master).groupBy("year", "semester").agg(
        half_up_avg(F.col("average_score")).alias("average_mark"),
        F.countDistinct("student_id").alias("student_count"),
        F.count(F.lit(1)).alias("record_count"),
    ).orderBy("year", "semester")


def _overall(thresholds: Thresholds) -> list[Column]:
    """A student's measures over all of their master rows."""
    return [half_up_avg(F.col("average_score")).alias("overall_average_score"),
            half_up_avg(F.col("attendance_percentage")).alias("overall_attendance_percentage"),
            F.count_if(F.col("average_score") < F.lit(thresholds.fail)).alias("failed_courses")]


def student_summary(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per student over all master rows: overall score and attendance, distinct
    courses and failed enrollments (a course failed twice counts twice)."""
    return master.groupBy("student_id").agg(
        F.any_value("first_name").alias("first_name"),
        F.any_value("last_name").alias("last_name"),
        F.any_value("gender").alias("gender"),
        F.any_value("major").alias("major"),
        F.countDistinct("course_id").alias("course_count"),
        *_overall(thresholds),
    ).select(
        "student_id",
        F.concat_ws(" ", "first_name", "last_name").alias("full_name"),
        *STUDENT_REPORT_COLUMNS[2:],
    )


def high_performers(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Students whose overall score reaches the high threshold, best first."""
    return summary.filter(F.col("overall_average_score") >= F.lit(thresholds.high)).orderBy(
        F.desc("overall_average_score"), F.desc_nulls_last("overall_attendance_percentage"), F.asc("student_id")
    )


def low_performers(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Students whose overall score is below the low threshold, worst first."""
    return summary.filter(F.col("overall_average_score") < F.lit(thresholds.low)).orderBy(
        F.asc("overall_average_score"), F.asc_nulls_first("overall_attendance_percentage"), F.asc("student_id")
    )


def _risk_order():
    return [F.asc_nulls_first("overall_average_score"), F.asc_nulls_first("overall_attendance_percentage"),
            F.desc("failed_courses"), F.asc("student_id")]


def at_risk_students(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Students at risk through low score, low attendance or repeated failures, with reasons."""
    flags = summary.withColumns({
        "risk_low_score": F.col("overall_average_score") < F.lit(thresholds.low),
        "risk_low_attendance": F.col("overall_attendance_percentage") < F.lit(thresholds.attendance),
        "risk_failed_courses": F.col("failed_courses") >= F.lit(thresholds.multiple_failures),
    })
    reasons = F.concat_ws(
        "; ",
        *[F.when(F.col(flag), F.lit(text)) for flag, text in
          zip(("risk_low_score", "risk_low_attendance", "risk_failed_courses"), RISK_REASONS)],
    )
    return flags.withColumn("risk_reasons", reasons).filter(
        F.col("risk_low_score") | F.col("risk_low_attendance") | F.col("risk_failed_courses")
    ).orderBy(*_risk_order())


def top_students(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The k students with the highest overall score."""
    return summary.filter(F.col("overall_average_score").isNotNull()).orderBy(
        F.desc("overall_average_score"), F.desc_nulls_last("overall_attendance_percentage"), F.asc("student_id")
    ).limit(thresholds.top_k)


def bottom_students(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The k students with the lowest overall score, below a threshold or not."""
    return summary.filter(F.col("overall_average_score").isNotNull()).orderBy(
        F.asc("overall_average_score"), F.asc_nulls_first("overall_attendance_percentage"), F.asc("student_id")
    ).limit(thresholds.top_k)


def subject_pass_fail(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Pass and fail counts and rates per subject, highest fail rate first."""
    counts = graded(master).groupBy(*SUBJECT_KEY).agg(
        F.count(F.lit(1)).alias("total_student_course_records"),
        F.count_if(F.col("average_score") >= F.lit(thresholds.fail)).alias("pass_count"),
        F.count_if(F.col("average_score") < F.lit(thresholds.fail)).alias("fail_count"),
    )
    total = F.col("total_student_course_records")
    return counts.withColumns({
        "pass_rate_percentage": percentage_of_count(F.col("pass_count"), total),
        "fail_rate_percentage": percentage_of_count(F.col("fail_count"), total),
    }).orderBy(F.desc("fail_rate_percentage"), F.asc("course_id"))


def department_performance(master: DataFrame) -> DataFrame:
    """Mean score, mean attendance and distinct students per course department, over graded rows."""
    return graded(master).groupBy("department").agg(
        half_up_avg(F.col("average_score")).alias("department_average_score"),
        half_up_avg(F.col("attendance_percentage")).alias("department_average_attendance"),
        F.countDistinct("student_id").alias("student_count"),
    ).orderBy(F.desc("department_average_score"), F.asc_nulls_last("department"))


def performance_by_every_group(master: DataFrame) -> DataFrame:
    """Mean score and attendance over graded rows by department, gender, year and
    semester, with every subtotal and the grand total.

    grouped_by names the columns that a row is grouped by; the others are null.
    Rows are added up per student first, so only those sums are repeated for
    the 16 groupings.
    """
    columns = ["department", "gender", "year", "semester"]
    score, presence = hundredths(F.col("average_score")), hundredths(F.col("attendance_percentage"))
    by_student = graded(master).groupBy(*columns, "student_id").agg(
        F.sum(score).alias("scores"), F.count(F.lit(1)).alias("rows"), F.sum(presence).alias("presence"), F.count(presence).alias("attended"))
    grouped_by = F.concat_ws(", ", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    return by_student.cube(*columns).agg(
        grouped_by.alias("grouped_by"),
        mean_of_hundredths(F.sum("scores"), F.sum("rows")).alias("average_mark"),
        mean_of_hundredths(F.sum("presence"), F.sum("attended")).alias("average_attendance"),
        F.countDistinct("student_id").alias("student_count"),
        F.sum("rows").alias("record_count"),
    ).select("grouped_by", *columns, "average_mark", "average_attendance", "student_count", "record_count")


def _counted(df: DataFrame, counts: dict[str, Column], name_column: str, value_column: str) -> DataFrame:
    """One row per count (an aggregate), all computed in one pass over df."""
    entries = [F.struct(F.lit(name).alias(name_column), F.col(name).alias(value_column)) for name in counts]
    return df.agg(*[count.alias(name) for name, count in counts.items()]).select(F.inline(F.array(*entries)))


def _in_order(counted: list[DataFrame], names: list[str], name_column: str) -> DataFrame:
    place = F.array_position(F.array(*map(F.lit, names)), F.col(name_column))
    return reduce(DataFrame.unionByName, counted).orderBy(place)


def _cohorts(thresholds: Thresholds) -> dict[str, Column]:
    """Number of students in each cohort, over the student summary."""
    low_score = F.col("overall_average_score") < F.lit(thresholds.low)
    return {
        "high_performing_students": F.count_if(F.col("overall_average_score") >= F.lit(thresholds.high)),
        "low_performing_students": F.count_if(low_score),
        "at_risk_students": F.count_if(low_score | (F.col("overall_attendance_percentage") < F.lit(thresholds.attendance))
                                       | (F.col("failed_courses") >= F.lit(thresholds.multiple_failures))),
    }


def cohort_sizes(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Metric and value of the three cohorts, counted in one pass over the student summary."""
    return _counted(summary, _cohorts(thresholds), "metric", "value")


def row_counts(tables: dict[str, DataFrame], name_column: str, measured: tuple[DataFrame, dict[str, Column]] | None = None,
               order: list[str] | None = None) -> DataFrame:
    """Rows of each table, in the order of the tables or the one given.

    measured: a table, and further counts that are aggregates over it.
    """
    counted = [_counted(df, {name: F.count(F.lit(1))}, name_column, "row_count") for name, df in tables.items()]
    if measured is not None:
        counted.append(_counted(*measured, name_column, "row_count"))
    return _in_order(counted, order or list(tables), name_column)


def analytics_overview(students: DataFrame, courses: DataFrame, master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Eight headline counts: table sizes and the three (overlapping) cohort sizes.

    The master has one row per valid enrollment, with a count wherever a
    summary has a row, so one pass over it gives all but the first two.
    """
    sizes = {"total_enrollments": F.count(F.lit(1)), "total_grade_summary_records": F.count("assessment_count"),
             "total_attendance_summary_records": F.count("class_count")}
    by_student = master.groupBy("student_id").agg(*_overall(thresholds), *[size.alias(name) for name, size in sizes.items()])
    summed = {name: F.coalesce(F.sum(name), F.lit(0)) for name in sizes} | _cohorts(thresholds)
    counted = [_counted(df, {name: F.count(F.lit(1))}, "metric", "value") for name, df in (("total_students", students), ("total_courses", courses))]
    return _in_order([*counted, _counted(by_student, summed, "metric", "value")],
                     ["total_students", "total_courses", *summed], "metric")


def top_subjects(subjects: DataFrame, k: int = 10) -> DataFrame:
    """The k subjects with the highest mark, labelled '<course_id> - <course_name>'."""
    return subjects.orderBy(F.desc("average_mark"), F.asc("course_id")).limit(k).select(
        "course_id", "course_name", "department", "average_mark", "student_count",
        F.concat_ws(" - ", "course_id", "course_name").alias("subject_label"),
    )


def semester_trend(semesters: DataFrame) -> DataFrame:
    """Semester averages in time order with a period label such as 2023-S2."""
    return semesters.select(
        "year", "semester", "average_mark", "student_count", "record_count",
        F.format_string("%d-S%d", "year", "semester").alias("period"),
    ).orderBy("year", "semester")


def classification_counts(summary: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Sizes of the three overlapping cohorts, labelled for display."""
    return classification_counts_from_overview(cohort_sizes(summary, thresholds))


def classification_counts_from_overview(overview: DataFrame) -> DataFrame:
    """The cohort sizes read from a published overview."""
    labels = {"high_performing_students": (0, "High-performing students"),
              "low_performing_students": (1, "Low-performing students"),
              "at_risk_students": (2, "At-risk students")}
    pos = F.when(F.lit(False), F.lit(None))
    label = F.when(F.lit(False), F.lit(None))
    for metric, (p, text) in labels.items():
        pos = pos.when(F.col("metric") == metric, F.lit(p))
        label = label.when(F.col("metric") == metric, F.lit(text))
    return overview.select(pos.alias("_pos"), label.alias("classification"),
                           F.col("value").cast("bigint").alias("count")).filter(
        F.col("_pos").isNotNull()).orderBy("_pos").select("classification", "count")


def risk_factor_counts(at_risk: DataFrame) -> DataFrame:
    """How many at-risk students carry each risk reason, most common first."""
    parts = at_risk.select("student_id", F.explode(F.split(F.col("risk_reasons"), ";")).alias("part"))
    factors = parts.select(F.trim(F.col("part")).alias("risk_factor")).filter(F.col("risk_factor") != "")
    return factors.groupBy("risk_factor").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.desc("count"), F.asc("risk_factor"))


def _profiles(ranked: DataFrame, order, k: int, extra: list[str] | None = None) -> DataFrame:
    return ranked.orderBy(*order).limit(k).select(*PROFILE_COLUMNS, *(extra or []))


def high_performer_profiles(high: DataFrame, k: int = 10) -> DataFrame:
    """The k best of the high performers, ranked by score alone."""
    return _profiles(high, [F.desc("overall_average_score"), F.asc("student_id")], k)


def low_performer_profiles(low: DataFrame, k: int = 10) -> DataFrame:
    """The k weakest of the low performers, ranked by score alone; empty when there are none."""
    return _profiles(low, [F.asc("overall_average_score"), F.asc("student_id")], k)


def at_risk_profiles(at_risk: DataFrame, k: int = 10) -> DataFrame:
    """The first k at-risk students in risk order, with their reasons."""
    return _profiles(at_risk, _risk_order(), k, ["risk_reasons"])


def student_term_trend(master: DataFrame) -> DataFrame:
    """Each student's average score per year and semester, with the change from
    their previous graded semester.

    The previous semester comes from a window partitioned by student and
    ordered by time; a student has a handful of semesters, so each window
    partition stays small however many students there are.
    """
    terms = graded(master).groupBy("student_id", "year", "semester").agg(
        half_up_avg(F.col("average_score")).alias("term_average_score"),
        F.count(F.lit(1)).alias("graded_courses"),
    )
    from pyspark.sql import Window

    previous = F.lag("term_average_score").over(Window.partitionBy("student_id").orderBy("year", "semester"))
    change = F.round(F.col("term_average_score") - previous, 2)
    return terms.select("student_id", "year", "semester", "term_average_score", "graded_courses",
                        change.alias("change_from_previous"))


def department_term_failures(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Graded and failed enrollments and the failure rate per course department, year and semester."""
    counts = graded(master).groupBy("department", "year", "semester").agg(
        F.count(F.lit(1)).alias("graded_enrollments"),
        F.count_if(F.col("average_score") < F.lit(thresholds.fail)).alias("failed_enrollments"),
    )
    return counts.withColumn(
        "failure_rate_percentage", percentage_of_count(F.col("failed_enrollments"), F.col("graded_enrollments"))
    ).orderBy(F.asc_nulls_last("department"), "year", "semester")


def subject_attendance_gap(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Per course, the average score of enrollments below the attendance-risk line and of the others.

    Only enrollments with both measures count. The gap is the others' average
    minus that of low attenders, null if either side is empty.
    """
    low, score = F.col("attendance_percentage") < F.lit(thresholds.attendance), F.col("average_score")
    both = master.filter(score.isNotNull() & F.col("attendance_percentage").isNotNull())
    sides = both.groupBy("course_id", "course_name", "department").agg(
        F.count_if(low).alias("low_attendance_count"),
        F.count_if(~low).alias("regular_attendance_count"),
        half_up_avg(F.when(low, score)).alias("low_attendance_average"),
        half_up_avg(F.when(~low, score)).alias("regular_attendance_average"),
    )
    return sides.withColumn("score_gap", F.round(F.col("regular_attendance_average") - F.col("low_attendance_average"), 2))


def course_load_outcomes(master: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Average term score and failure rate by the number of courses a student takes in a term.

    Ungraded courses count towards the load only; each student term weighs the same in the average.
    """
    score = F.col("average_score")
    terms = master.groupBy("student_id", "year", "term_name").agg(
        F.count(F.lit(1)).alias("course_load"),
        F.count(score).alias("graded"),
        F.count_if(score < F.lit(thresholds.fail)).alias("failed"),
        half_up_avg(score).alias("term_score"),
    )
    return terms.groupBy("course_load").agg(
        F.count(F.lit(1)).alias("student_terms"),
        F.sum("graded").alias("graded_enrollments"),
        half_up_avg(F.col("term_score")).alias("average_term_score"),
        percentage_of_count(F.sum("failed"), F.sum("graded")).alias("failure_rate_percentage"),
    )
