"""One registry of column types for every table the jobs write.

CSV loses types, so a reloaded table gets each column's type back by name
from here. The same registry fixes the column order of the cleaned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termwise.functions.parse import decimal_number, strict_date, whole_number

# Type of every column name used by the clean tables and reports.
COLUMN_TYPES: dict[str, T.DataType] = {
    # identifiers and counts
    "student_id": T.LongType(),
    "enrollment_id": T.LongType(),
    "assessment_count": T.LongType(),
    "class_count": T.LongType(),
    "student_count": T.LongType(),
    "record_count": T.LongType(),
    "course_count": T.LongType(),
    "failed_courses": T.LongType(),
    "total_student_course_records": T.LongType(),
    "pass_count": T.LongType(),
    "fail_count": T.LongType(),
    "value": T.LongType(),
    "row_count": T.LongType(),
    # small integers
    "year": T.IntegerType(),
    "semester": T.IntegerType(),
    "credits": T.IntegerType(),
    "attended_flag": T.IntegerType(),
    # measures
    "gpa": T.DoubleType(),
    "score": T.DoubleType(),
    "average_score": T.DoubleType(),
    "attendance_percentage": T.DoubleType(),
    "average_mark": T.DoubleType(),
    "overall_average_score": T.DoubleType(),
    "overall_attendance_percentage": T.DoubleType(),
    "pass_rate_percentage": T.DoubleType(),
    "fail_rate_percentage": T.DoubleType(),
    "department_average_score": T.DoubleType(),
    "department_average_attendance": T.DoubleType(),
    # dates
    "date_of_birth": T.DateType(),
    "event_date": T.DateType(),
    # flags
    "risk_low_score": T.BooleanType(),
    "risk_low_attendance": T.BooleanType(),
    "risk_failed_courses": T.BooleanType(),
}

TERM_KEY = ["student_id", "course_id", "year", "semester", "term_name"]

CLEAN_COLUMNS = {
    "students": ["student_id", "first_name", "last_name", "gender", "date_of_birth", "major", "gpa"],
    "courses": ["course_id", "course_name", "department", "credits", "instructor"],
    "enrollments": [
        "enrollment_id", "student_id", "course_id", "term_name", "semester", "year", "enrollment_grade", "source",
    ],
    "grades": ["student_id", "course_id", "assignment_type", "score", "event_date", "year", "term_name", "semester"],
    "attendance": [
        "student_id", "course_id", "attendance_status", "event_date", "year", "term_name", "semester",
        "attended_flag",
    ],
    "grade_summary": TERM_KEY + ["average_score", "assessment_count"],
    "attendance_summary": TERM_KEY + ["attendance_percentage", "class_count"],
    "master": [
        "course_id", "student_id", "year", "semester", "term_name", "enrollment_id", "enrollment_grade", "source",
        "average_score", "assessment_count", "attendance_percentage", "class_count",
        "first_name", "last_name", "gender", "date_of_birth", "major", "gpa",
        "course_name", "department", "credits", "instructor",
    ],
}

STUDENT_REPORT_COLUMNS = [
    "student_id", "full_name", "gender", "major", "overall_average_score", "overall_attendance_percentage",
    "course_count", "failed_courses",
]


def restore_types(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Give each column its registered type; unknown columns stay text.

    Listed columns absent from ``df`` are skipped. Text that does not parse as
    its type becomes NULL, and empty text becomes NULL for every column.
    """
    wanted = columns if columns is not None else df.columns
    out = []
    for name in wanted:
        if name not in df.columns:
            continue
        c = F.col(f"`{name}`")
        field_type = df.schema[name].dataType
        dtype = COLUMN_TYPES.get(name, T.StringType())
        if isinstance(field_type, T.StringType):
            c = F.when(c != "", c)
        if field_type == dtype:
            expr = c
        elif isinstance(dtype, (T.LongType, T.IntegerType)):
            expr = whole_number(c, field_type, dtype.simpleString())
        elif isinstance(dtype, T.DoubleType):
            expr = decimal_number(c, field_type)
        elif isinstance(dtype, T.DateType):
            expr = strict_date(c) if isinstance(field_type, T.StringType) else c.cast("date")
        elif isinstance(dtype, T.BooleanType):
            expr = c.try_cast("boolean")
        else:
            expr = c.cast(dtype)
        out.append(expr.alias(name))
    return df.select(*out)
