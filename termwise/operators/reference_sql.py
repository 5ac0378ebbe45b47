"""Reference statements of the cleaning and reporting rules in DuckDB SQL.

They restate, independently of Spark, what each job returns over the five raw
tables registered as views named ``students``, ``courses``, ``enrollments``,
``grades`` and ``attendance``. The tests run them with DuckDB and compare the
results with the Spark jobs. Each constant is a complete statement: the shared
cleaning steps are common table expressions prefixed to it.
"""

from __future__ import annotations


def _trim(x: str) -> str:
    return f"trim({x}, ' ')"


def _capitalized(x: str) -> str:
    """Trim spaces, lower-case, upper-case the first letter of each space-separated word."""
    return (f"array_to_string(list_transform(string_split(lower({_trim(x)}), ' '), "
            f"lambda w: upper(w[1:1]) || w[2:]), ' ')")


def _key(x: str) -> str:
    return f"upper({_trim(x)})"


def _whole(x: str, target: str) -> str:
    digits = f"regexp_extract({x}, '^[ \\t]*([+-]?[0-9]+)([.][0-9]*)?[ \\t]*$', 1)"
    return f"try_cast(nullif({digits}, '') AS {target})"


def _number(x: str) -> str:
    pattern = "^[ \\t]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \\t]*$"
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN try_cast(trim({x}, ' \\t') AS DOUBLE) END"


def _in_range(x: str, lo: float, hi: float) -> str:
    return f"CASE WHEN {x} BETWEEN {lo} AND {hi} THEN {x} END"


def _tolerant_date(x: str) -> str:
    found = f"regexp_extract(replace({_trim(x)}, '/', '-'), '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
    return f"CAST(try_strptime(nullif({found}, ''), '%Y-%m-%d') AS DATE)"


def _strict_date(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _term_of(d: str) -> str:
    return (f"CASE WHEN month({d}) <= 4 THEN 'Spring' WHEN month({d}) <= 6 THEN 'Summer' "
            f"WHEN {d} IS NOT NULL THEN 'Fall' END")


def _semester_of(t: str) -> str:
    return f"CASE WHEN {t} IN ('Spring', 'Summer') THEN 1 WHEN {t} = 'Fall' THEN 2 END"


def _half_up_hundredths(total: str, n: str) -> str:
    """Half-up mean in two decimals of n values summing to ``total`` hundredths."""
    return f"CASE WHEN {n} > 0 THEN CAST((2 * {total} + {n}) // (2 * {n}) AS DOUBLE) / 100 END"


def _avg2(x: str) -> str:
    return _half_up_hundredths(f"sum(CAST(round({x} * 100) AS HUGEINT))", f"count({x})")


def _first(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


_TERM = (f"CASE WHEN {_capitalized('Semester')} IN ('1', 'Semester 1') THEN 'Spring' "
         f"WHEN {_capitalized('Semester')} IN ('2', 'Semester 2') THEN 'Fall' "
         f"WHEN {_capitalized('Semester')} IN ('Spring', 'Summer', 'Fall') THEN {_capitalized('Semester')} END")

CLEAN_MODEL_CTES = f"""
s_dedup AS (
  SELECT * FROM (
    SELECT StudentID AS student_id, FirstName, LastName, Gender, DateOfBirth, Major, GPA,
      row_number() OVER (PARTITION BY StudentID ORDER BY {_first(['FirstName', 'LastName', 'Gender', 'DateOfBirth', 'Major', 'GPA'])}) AS rn
    FROM students WHERE StudentID IS NOT NULL) WHERE rn = 1),
s_shaped AS (
  SELECT student_id,
    {_capitalized('FirstName')} AS first_name,
    {_capitalized('LastName')} AS last_name,
    CASE lower({_trim('Gender')}) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS gender,
    {_strict_date('DateOfBirth')} AS date_of_birth,
    {_capitalized('Major')} AS major,
    {_in_range(_number('GPA'), 0.0, 4.0)} AS gpa
  FROM s_dedup),
clean_students AS (
  SELECT student_id, first_name, last_name, gender, date_of_birth, major,
    coalesce(gpa, (SELECT CAST(sum(CAST(gpa AS DECIMAL(18, 15))) AS DOUBLE) / count(gpa) FROM s_shaped), 2.75) AS gpa
  FROM s_shaped),
c_dedup AS (
  SELECT * FROM (
    SELECT {_key('CourseID')} AS course_id, CourseName, Department, Credits, Instructor,
      row_number() OVER (PARTITION BY {_key('CourseID')} ORDER BY {_first(['CourseName', 'Department', 'Credits', 'Instructor'])}) AS rn
    FROM courses WHERE CourseID IS NOT NULL) WHERE rn = 1),
clean_courses AS (
  SELECT course_id,
    {_capitalized('CourseName')} AS course_name,
    {_capitalized('Department')} AS department,
    coalesce({_in_range(_whole('Credits', 'INTEGER'), 1, 6)}, 3) AS credits,
    coalesce({_capitalized('Instructor')}, 'Unknown') AS instructor
  FROM c_dedup),
e_shaped AS (
  SELECT EnrollmentID AS enrollment_id, StudentID AS student_id, {_key('CourseID')} AS course_id,
    {_TERM} AS term_name, {_semester_of(_TERM)} AS semester, Year AS year,
    CASE WHEN upper({_trim('Grade')}) IN ('A', 'B', 'C', 'D', 'F') THEN upper({_trim('Grade')}) END AS enrollment_grade,
    CASE WHEN length({_trim('Source')}) > 0 THEN {_capitalized('Source')} ELSE 'Unknown' END AS source
  FROM enrollments),
e_valid AS (
  SELECT * FROM e_shaped
  WHERE enrollment_id IS NOT NULL AND student_id IS NOT NULL AND course_id IS NOT NULL
    AND term_name IS NOT NULL AND year IS NOT NULL AND year BETWEEN 2000 AND 2100),
e_by_id AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY enrollment_id ORDER BY {_first(['student_id', 'course_id', 'term_name', 'semester', 'year', 'enrollment_grade', 'source'])}) AS rn
    FROM e_valid) WHERE rn = 1),
clean_enrollments AS (
  SELECT enrollment_id, student_id, course_id, term_name, semester, year, enrollment_grade, source FROM (
    SELECT *, row_number() OVER (PARTITION BY student_id, course_id, year, term_name ORDER BY {_first(['enrollment_id', 'semester', 'enrollment_grade', 'source'])}) AS rn
    FROM e_by_id) WHERE rn = 1),
valid_enrollments AS (
  SELECT * FROM clean_enrollments
  WHERE student_id IN (SELECT student_id FROM clean_students) AND course_id IN (SELECT course_id FROM clean_courses)),
g_distinct AS (
  SELECT DISTINCT StudentID AS student_id, {_key('CourseID')} AS course_id, AssignmentType, Score, Date FROM grades),
clean_grades AS (
  SELECT student_id, course_id, assignment_type, score, event_date, year(event_date) AS year,
    {_term_of('event_date')} AS term_name, {_semester_of(_term_of('event_date'))} AS semester
  FROM (SELECT student_id, course_id, {_capitalized('AssignmentType')} AS assignment_type,
          {_in_range(_number('Score'), 0.0, 100.0)} AS score, {_tolerant_date('Date')} AS event_date FROM g_distinct)
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score IS NOT NULL AND event_date IS NOT NULL),
a_distinct AS (
  SELECT DISTINCT StudentID AS student_id, {_key('CourseID')} AS course_id, AttendanceStatus, Date FROM attendance),
clean_attendance AS (
  SELECT student_id, course_id, attendance_status, event_date, year(event_date) AS year,
    {_term_of('event_date')} AS term_name, {_semester_of(_term_of('event_date'))} AS semester,
    CASE WHEN attendance_status = 'Present' THEN 1 ELSE 0 END AS attended_flag
  FROM (SELECT student_id, course_id,
          CASE lower({_trim('AttendanceStatus')}) WHEN 'present' THEN 'Present' WHEN 'absent' THEN 'Absent' END
            AS attendance_status,
          {_tolerant_date('Date')} AS event_date FROM a_distinct)
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND attendance_status IS NOT NULL
    AND event_date IS NOT NULL),
grade_summary AS (
  SELECT student_id, course_id, year, semester, term_name,
    CAST((sum(CAST(round(score * 100000000) AS HUGEINT)) * 200 + count(*) * 100000000)
         // (2 * count(*) * 100000000) AS DOUBLE) / 100 AS average_score,
    count(*) AS assessment_count
  FROM clean_grades GROUP BY ALL),
attendance_summary AS (
  SELECT student_id, course_id, year, semester, term_name,
    CAST((sum(attended_flag) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS attendance_percentage,
    count(*) AS class_count
  FROM clean_attendance GROUP BY ALL),
aligned_grade_summary AS (
  SELECT * FROM grade_summary g WHERE EXISTS (
    SELECT 1 FROM valid_enrollments e WHERE e.student_id = g.student_id AND e.course_id = g.course_id
      AND e.year = g.year AND e.semester = g.semester AND e.term_name = g.term_name)),
aligned_attendance_summary AS (
  SELECT * FROM attendance_summary a WHERE EXISTS (
    SELECT 1 FROM valid_enrollments e WHERE e.student_id = a.student_id AND e.course_id = a.course_id
      AND e.year = a.year AND e.semester = a.semester AND e.term_name = a.term_name)),
master AS (
  SELECT e.course_id, e.student_id, e.year, e.semester, e.term_name, e.enrollment_id, e.enrollment_grade, e.source,
    g.average_score, g.assessment_count, a.attendance_percentage, a.class_count,
    s.first_name, s.last_name, s.gender, s.date_of_birth, s.major, s.gpa,
    c.course_name, c.department, c.credits, c.instructor
  FROM valid_enrollments e
  LEFT JOIN grade_summary g USING (student_id, course_id, year, semester, term_name)
  LEFT JOIN attendance_summary a USING (student_id, course_id, year, semester, term_name)
  LEFT JOIN clean_students s USING (student_id)
  LEFT JOIN clean_courses c USING (course_id)),
student_summary AS (
  SELECT student_id, concat_ws(' ', any_value(first_name), any_value(last_name)) AS full_name,
    any_value(gender) AS gender, any_value(major) AS major,
    {_avg2('average_score')} AS overall_average_score,
    {_avg2('attendance_percentage')} AS overall_attendance_percentage,
    count(DISTINCT course_id) AS course_count,
    count(*) FILTER (WHERE average_score < 40) AS failed_courses
  FROM master GROUP BY student_id),
high_performers AS (SELECT * FROM student_summary WHERE overall_average_score >= 85),
low_performers AS (SELECT * FROM student_summary WHERE overall_average_score < 60),
at_risk_students AS (
  SELECT *, concat_ws('; ',
      CASE WHEN risk_low_score THEN 'Low average score' END,
      CASE WHEN risk_low_attendance THEN 'Low attendance' END,
      CASE WHEN risk_failed_courses THEN 'Multiple failed courses' END) AS risk_reasons
  FROM (SELECT *, overall_average_score < 60 AS risk_low_score,
          overall_attendance_percentage < 65 AS risk_low_attendance,
          failed_courses >= 2 AS risk_failed_courses FROM student_summary)
  WHERE risk_low_score OR risk_low_attendance OR risk_failed_courses),
subjects AS (
  SELECT course_id, course_name, department, {_avg2('average_score')} AS average_mark,
    count(DISTINCT student_id) AS student_count, count(*) AS record_count
  FROM master WHERE average_score IS NOT NULL GROUP BY course_id, course_name, department),
semesters AS (
  SELECT year, semester, {_avg2('average_score')} AS average_mark,
    count(DISTINCT student_id) AS student_count, count(*) AS record_count
  FROM master WHERE average_score IS NOT NULL GROUP BY year, semester)
"""


def _with(select: str) -> str:
    return f"WITH {CLEAN_MODEL_CTES}\n{select}"


CLEAN_STUDENTS_SQL = _with("SELECT * FROM clean_students")
CLEAN_COURSES_SQL = _with("SELECT * FROM clean_courses")
CLEAN_ENROLLMENTS_SQL = _with("SELECT * FROM clean_enrollments")
CLEAN_GRADES_SQL = _with("SELECT * FROM clean_grades")
CLEAN_ATTENDANCE_SQL = _with("SELECT * FROM clean_attendance")
ENFORCE_REFERENCES_SQL = _with("SELECT * FROM valid_enrollments")
GRADE_SUMMARY_SQL = _with("SELECT * FROM grade_summary")
ATTENDANCE_SUMMARY_SQL = _with("SELECT * FROM attendance_summary")
ALIGNED_GRADE_SUMMARY_SQL = _with("SELECT * FROM aligned_grade_summary")
ALIGNED_ATTENDANCE_SUMMARY_SQL = _with("SELECT * FROM aligned_attendance_summary")
PERFORMANCE_MASTER_SQL = _with("SELECT * FROM master")
STUDENT_SUMMARY_SQL = _with("SELECT * FROM student_summary")
HIGH_PERFORMERS_SQL = _with(
    "SELECT * FROM high_performers ORDER BY overall_average_score DESC, "
    "overall_attendance_percentage DESC NULLS LAST, student_id")
LOW_PERFORMERS_SQL = _with(
    "SELECT * FROM low_performers ORDER BY overall_average_score, "
    "overall_attendance_percentage NULLS FIRST, student_id")
AT_RISK_STUDENTS_SQL = _with(
    "SELECT * FROM at_risk_students ORDER BY overall_average_score NULLS FIRST, "
    "overall_attendance_percentage NULLS FIRST, failed_courses DESC, student_id")
AVERAGE_MARKS_BY_SUBJECT_SQL = _with("SELECT * FROM subjects ORDER BY average_mark DESC, course_id")
AVERAGE_MARKS_BY_SEMESTER_SQL = _with("SELECT * FROM semesters ORDER BY year, semester")
SUBJECT_PASS_FAIL_SQL = _with("""
SELECT course_id, course_name, department, total_student_course_records, pass_count, fail_count,
  CAST((pass_count * 20000 + total_student_course_records) // (2 * total_student_course_records) AS DOUBLE) / 100
    AS pass_rate_percentage,
  CAST((fail_count * 20000 + total_student_course_records) // (2 * total_student_course_records) AS DOUBLE) / 100
    AS fail_rate_percentage
FROM (SELECT course_id, course_name, department, count(*) AS total_student_course_records,
        count(*) FILTER (WHERE average_score >= 40) AS pass_count,
        count(*) FILTER (WHERE average_score < 40) AS fail_count
      FROM master WHERE average_score IS NOT NULL GROUP BY course_id, course_name, department)
ORDER BY fail_rate_percentage DESC, course_id""")
DEPARTMENT_PERFORMANCE_SQL = _with(f"""
SELECT department, {_avg2('average_score')} AS department_average_score,
  {_avg2('attendance_percentage')} AS department_average_attendance,
  count(DISTINCT student_id) AS student_count
FROM master WHERE average_score IS NOT NULL GROUP BY department
ORDER BY department_average_score DESC, department NULLS LAST""")
ANALYTICS_OVERVIEW_SQL = _with("""
SELECT metric, value FROM (
  SELECT 0 AS pos, 'total_students' AS metric, (SELECT count(*) FROM clean_students) AS value
  UNION ALL SELECT 1, 'total_courses', (SELECT count(*) FROM clean_courses)
  UNION ALL SELECT 2, 'total_enrollments', (SELECT count(*) FROM valid_enrollments)
  UNION ALL SELECT 3, 'total_grade_summary_records', (SELECT count(*) FROM aligned_grade_summary)
  UNION ALL SELECT 4, 'total_attendance_summary_records', (SELECT count(*) FROM aligned_attendance_summary)
  UNION ALL SELECT 5, 'high_performing_students', (SELECT count(*) FROM high_performers)
  UNION ALL SELECT 6, 'low_performing_students', (SELECT count(*) FROM low_performers)
  UNION ALL SELECT 7, 'at_risk_students', (SELECT count(*) FROM at_risk_students)) ORDER BY pos""")
SEMESTER_TREND_SQL = _with(
    "SELECT *, printf('%d-S%d', year, semester) AS period FROM semesters ORDER BY year, semester")
CLASSIFICATION_COUNTS_SQL = _with("""
SELECT classification, count FROM (
  SELECT 0 AS pos, 'High-performing students' AS classification, (SELECT count(*) FROM high_performers) AS count
  UNION ALL SELECT 1, 'Low-performing students', (SELECT count(*) FROM low_performers)
  UNION ALL SELECT 2, 'At-risk students', (SELECT count(*) FROM at_risk_students)) ORDER BY pos""")
RISK_FACTOR_COUNTS_SQL = _with("""
SELECT risk_factor, count(*) AS count FROM (
  SELECT trim(unnest(string_split(risk_reasons, ';')), ' ') AS risk_factor FROM at_risk_students)
WHERE risk_factor <> '' GROUP BY risk_factor ORDER BY count DESC, risk_factor""")
UNALIGNED_SUMMARIES_SQL = _with("""
SELECT 'grades' AS source_table, student_id, course_id, year, semester, term_name, assessment_count AS event_rows
FROM grade_summary EXCEPT ALL SELECT 'grades', student_id, course_id, year, semester, term_name, assessment_count
FROM aligned_grade_summary
UNION ALL
SELECT 'attendance', student_id, course_id, year, semester, term_name, class_count FROM attendance_summary
EXCEPT ALL SELECT 'attendance', student_id, course_id, year, semester, term_name, class_count
FROM aligned_attendance_summary""")
ATTACH_GPA_SQL = _with("""
SELECT e.enrollment_id, e.student_id, least(greatest(coalesce(s.gpa, 2.8), 1.5), 4.0) AS gpa
FROM clean_enrollments e LEFT JOIN clean_students s USING (student_id)""")
PREFERRED_COURSES_SQL = _with("""
SELECT s.student_id, c.course_id, c.department FROM clean_students s JOIN clean_courses c ON s.major = c.department""")
TERM_LOAD_SQL = _with("""
SELECT student_id, year, term_name, count(*) AS enrollment_count FROM clean_enrollments
GROUP BY student_id, year, term_name""")
NULL_PROFILE_SQL = """
SELECT 'missing_grade_scores' AS metric, (SELECT count(*) FROM grades WHERE Score IS NULL OR Score = '') AS value
UNION ALL SELECT 'missing_attendance_statuses',
  (SELECT count(*) FROM attendance WHERE AttendanceStatus IS NULL OR AttendanceStatus = '')"""
YEAR_COVERAGE_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'enrollments' AS table_name, Year AS year FROM enrollments WHERE Year IS NOT NULL
  UNION ALL SELECT 'grades', year({_tolerant_date('Date')}) FROM grades
  UNION ALL SELECT 'attendance', year({_tolerant_date('Date')}) FROM attendance) WHERE year IS NOT NULL
ORDER BY table_name, year"""
BASELINE_PRESENT_RATE_SQL = """
SELECT CASE WHEN count(AttendanceStatus) = 0 THEN 0.68 ELSE least(greatest(
  count(*) FILTER (WHERE lower(trim(AttendanceStatus, ' \t\n\r')) = 'present') / count(AttendanceStatus), 0.6), 0.85)
  END AS present_rate
FROM attendance"""
TOP_STUDENTS_SQL = _with("""
SELECT * FROM student_summary WHERE overall_average_score IS NOT NULL
ORDER BY overall_average_score DESC, overall_attendance_percentage DESC NULLS LAST, student_id LIMIT 10""")
BOTTOM_STUDENTS_SQL = _with("""
SELECT * FROM student_summary WHERE overall_average_score IS NOT NULL
ORDER BY overall_average_score, overall_attendance_percentage NULLS FIRST, student_id LIMIT 10""")
TOP_SUBJECTS_SQL = _with("""
SELECT course_id, course_name, department, average_mark, student_count,
  concat_ws(' - ', course_id, course_name) AS subject_label
FROM subjects ORDER BY average_mark DESC, course_id LIMIT 10""")


_GRADE_PARSED = f"""
  SELECT GradeID AS record_id, StudentID AS student_id, {_key('CourseID')} AS course_id, AssignmentType, Score, Date,
    RecordedAt, {_in_range(_number('Score'), 0.0, 100.0)} AS score_value, {_tolerant_date('Date')} AS event_day
  FROM grades"""
_ATTENDANCE_PARSED = f"""
  SELECT AttendanceID AS record_id, StudentID AS student_id, {_key('CourseID')} AS course_id, AttendanceStatus, Date,
    RecordedAt,
    CASE lower({_trim('AttendanceStatus')}) WHEN 'present' THEN 'Present' WHEN 'absent' THEN 'Absent' END
      AS attendance_status,
    {_tolerant_date('Date')} AS event_day
  FROM attendance"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
WITH g AS ({_GRADE_PARSED}),
a AS ({_ATTENDANCE_PARSED}),
gq AS (
  SELECT 'grades' AS source_table, record_id,
    CASE WHEN record_id <> min(record_id) OVER (PARTITION BY student_id, course_id, AssignmentType, Score, Date)
           THEN 'repeat'
         WHEN student_id IS NULL OR course_id IS NULL THEN 'bad_key'
         WHEN score_value IS NULL THEN 'bad_score' WHEN event_day IS NULL THEN 'bad_date' END AS reason
  FROM g),
aq AS (
  SELECT 'attendance' AS source_table, record_id,
    CASE WHEN record_id <> min(record_id) OVER (PARTITION BY student_id, course_id, AttendanceStatus, Date)
           THEN 'repeat'
         WHEN student_id IS NULL OR course_id IS NULL THEN 'bad_key'
         WHEN attendance_status IS NULL THEN 'bad_status' WHEN event_day IS NULL THEN 'bad_date' END AS reason
  FROM a)
SELECT * FROM gq WHERE reason IS NOT NULL UNION ALL SELECT * FROM aq WHERE reason IS NOT NULL"""

BACKFILL_LETTER_GRADES_SQL = f"""WITH {CLEAN_MODEL_CTES},
scored_grades AS (
  SELECT student_id, course_id, year(event_day) AS year, {_term_of('event_day')} AS term_name,
    CAST(round(score_value * 100000000) AS HUGEINT) AS units
  FROM ({_GRADE_PARSED})
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score_value IS NOT NULL AND event_day IS NOT NULL),
derived AS (
  SELECT student_id, course_id, year, term_name,
    CASE WHEN sum(units) >= 8500000000 * count(*) THEN 'A' WHEN sum(units) >= 7000000000 * count(*) THEN 'B'
         WHEN sum(units) >= 5500000000 * count(*) THEN 'C' WHEN sum(units) >= 4000000000 * count(*) THEN 'D'
         ELSE 'F' END AS letter
  FROM scored_grades GROUP BY ALL)
SELECT e.enrollment_id, e.student_id, e.course_id, e.term_name, e.semester, e.year,
  coalesce(d.letter, e.enrollment_grade) AS enrollment_grade, e.source
FROM clean_enrollments e LEFT JOIN derived d USING (student_id, course_id, year, term_name)"""

LATE_ARRIVALS_BY_TERM_SQL = f"""
WITH rows AS (
  SELECT 'grades' AS source_table, course_id, event_day, RecordedAt FROM ({_GRADE_PARSED})
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND score_value IS NOT NULL AND event_day IS NOT NULL
  UNION ALL
  SELECT 'attendance', course_id, event_day, RecordedAt FROM ({_ATTENDANCE_PARSED})
  WHERE student_id IS NOT NULL AND course_id IS NOT NULL AND attendance_status IS NOT NULL
    AND event_day IS NOT NULL),
timed AS (
  SELECT source_table, course_id, year(event_day) AS year, {_term_of('event_day')} AS term_name,
    date_diff('day', last_day(make_date(year(event_day),
      CASE WHEN month(event_day) <= 4 THEN 4 WHEN month(event_day) <= 6 THEN 6 ELSE 12 END, 1)),
      CAST(RecordedAt AS DATE)) AS delay
  FROM rows)
SELECT source_table, course_id, year, term_name, count(*) AS total_rows,
  count(*) FILTER (WHERE delay > 30) AS late_rows, CAST(max(delay) AS INTEGER) AS max_delay_days
FROM timed GROUP BY source_table, course_id, year, term_name"""

ASSIGNMENT_TYPES_SQL = f"""
WITH seen AS (
  SELECT DISTINCT array_to_string(list_transform(string_split(lower(trim(AssignmentType, ' \t\n\r\f\v')), ' '),
      lambda w: upper(w[1:1]) || w[2:]), ' ') AS assignment_type
  FROM grades WHERE AssignmentType IS NOT NULL),
kept AS (SELECT * FROM seen WHERE assignment_type <> '')
SELECT assignment_type FROM kept WHERE (SELECT count(*) FROM kept) >= 2
UNION ALL
SELECT * FROM (VALUES ('Quiz'), ('Assignment'), ('Midterm'), ('Final')) t(assignment_type)
WHERE (SELECT count(*) FROM kept) < 2"""

STUDENT_TERM_TREND_SQL = _with(f"""
SELECT student_id, year, semester, term_average_score, graded_courses,
  round(term_average_score - lag(term_average_score) OVER (PARTITION BY student_id ORDER BY year, semester), 2)
    AS change_from_previous
FROM (SELECT student_id, year, semester, {_avg2('average_score')} AS term_average_score,
        count(*) AS graded_courses
      FROM master WHERE average_score IS NOT NULL GROUP BY student_id, year, semester)""")
DEPARTMENT_TERM_FAILURES_SQL = _with("""
SELECT department, year, semester, graded_enrollments, failed_enrollments,
  CAST((failed_enrollments * 20000 + graded_enrollments) // (2 * graded_enrollments) AS DOUBLE) / 100
    AS failure_rate_percentage
FROM (SELECT department, year, semester, count(*) AS graded_enrollments,
        count(*) FILTER (WHERE average_score < 40) AS failed_enrollments
      FROM master WHERE average_score IS NOT NULL GROUP BY department, year, semester)
ORDER BY department NULLS LAST, year, semester""")


CONSECUTIVE_ABSENCES_SQL = _with("""
, days AS (
  SELECT student_id, course_id, year, term_name, event_date, max(attended_flag) AS attended
  FROM clean_attendance GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, course_id, year, term_name ORDER BY event_date)
    - row_number() OVER (PARTITION BY student_id, course_id, year, term_name, attended ORDER BY event_date) AS island,
    count(*) OVER (PARTITION BY student_id, course_id, year, term_name) AS class_days
  FROM days),
runs AS (
  SELECT student_id, course_id, year, term_name, class_days, count(*) AS longest_run,
    min(event_date) AS run_start, max(event_date) AS run_end
  FROM placed WHERE attended = 0 GROUP BY student_id, course_id, year, term_name, class_days, island)
SELECT * FROM runs
QUALIFY row_number() OVER (PARTITION BY student_id, course_id, year, term_name ORDER BY longest_run DESC, run_start) = 1""")
STUDENT_CREDIT_PROGRESS_SQL = _with("""
SELECT student_id, CAST(sum(credits) AS BIGINT) AS registered_credits,
  CAST(coalesce(sum(credits) FILTER (WHERE best >= 40), 0) AS BIGINT) AS earned_credits
FROM (SELECT student_id, course_id, credits, max(average_score) AS best FROM master GROUP BY ALL) GROUP BY student_id""")
# The events that were recorded before the day of the warnings stand in for all events.
TERM_EARLY_WARNINGS_SQL = _with("""
SELECT student_id, course_id, average_score, assessment_count, attendance_percentage, class_count,
  concat_ws('; ', CASE WHEN average_score < 60 THEN 'Low average score' END,
    CASE WHEN attendance_percentage < 65 THEN 'Low attendance' END) AS warning_reasons
FROM master WHERE year = 2025 AND term_name = 'Fall' AND (average_score < 60 OR attendance_percentage < 65)""").replace(
    "FROM grades)", "FROM grades WHERE RecordedAt < '2025-10-15 00:00:00+00'::TIMESTAMPTZ)").replace(
    "FROM attendance)", "FROM attendance WHERE RecordedAt < '2025-10-15 00:00:00+00'::TIMESTAMPTZ)")
LETTER_GRADE_CHANGES_SQL = f"""
SELECT e.enrollment_grade AS recorded_grade, b.enrollment_grade AS derived_grade, count(*) AS enrollment_count
FROM ({_with("SELECT * FROM clean_enrollments")}) e JOIN ({BACKFILL_LETTER_GRADES_SQL}) b USING (enrollment_id)
GROUP BY ALL"""


def _quality(table: str, column: str, accepted: str) -> str:
    missing = f"coalesce({_trim(f'CAST({column} AS VARCHAR)')} = '', true)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {missing}) AS missing_count, "
            f"count(*) FILTER (WHERE NOT {missing} AND ({accepted}) IS NULL) AS invalid_count FROM {table}")


RAW_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _quality("students", "Gender", f"CASE WHEN lower({_trim('Gender')}) IN ('male', 'female') THEN 1 END"),
    _quality("students", "DateOfBirth", _strict_date("DateOfBirth")),
    _quality("students", "GPA", _in_range(_number("GPA"), 0.0, 4.0)),
    _quality("courses", "Credits", _in_range(_whole("Credits", "INTEGER"), 1, 6)),
    _quality("enrollments", "Semester", _TERM),
    _quality("enrollments", "Year", _in_range("Year", 2000, 2100)),
    _quality("enrollments", "Grade", f"CASE WHEN upper({_trim('Grade')}) IN ('A', 'B', 'C', 'D', 'F') THEN 1 END"),
    _quality("grades", "Score", _in_range(_number("Score"), 0.0, 100.0)),
    _quality("grades", "Date", _tolerant_date("Date")),
    _quality("attendance", "AttendanceStatus", f"CASE WHEN lower({_trim('AttendanceStatus')}) IN ('present', 'absent') THEN 1 END"),
    _quality("attendance", "Date", _tolerant_date("Date")),
])

RECOVERED_TERM_EVENTS_SQL = _with("""
, events AS (
  SELECT row_number() OVER () AS n, * FROM (
    SELECT 'grades' AS source_table, student_id, course_id, event_date, assignment_type, score, NULL AS attendance_status, year, term_name FROM clean_grades
    UNION ALL SELECT 'attendance', student_id, course_id, event_date, NULL, NULL, attendance_status, year, term_name FROM clean_attendance)),
lost AS (SELECT * FROM events ANTI JOIN valid_enrollments USING (student_id, course_id, year, term_name)),
terms AS (
  SELECT student_id, course_id, year AS y, term_name AS t,
    make_date(year, CASE term_name WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 5 ELSE 7 END, 1) AS first_day,
    last_day(make_date(year, CASE term_name WHEN 'Spring' THEN 4 WHEN 'Summer' THEN 6 ELSE 12 END, 1)) AS last_day FROM valid_enrollments),
near AS (
  SELECT n, y, t, greatest(first_day - event_date, event_date - last_day) AS days FROM lost JOIN terms USING (student_id, course_id)
  WHERE greatest(first_day - event_date, event_date - last_day) <= 61
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY days, first_day) = 1)
SELECT source_table, student_id, course_id, event_date, assignment_type, score, attendance_status,
  y AS enrolled_year, t AS enrolled_term, CAST(days AS INTEGER) AS days_apart
FROM lost LEFT JOIN near USING (n)""")
PERFORMANCE_BY_EVERY_GROUP_SQL = _with(f"""
SELECT concat_ws(', ', CASE WHEN grouping(department) = 0 THEN 'department' END, CASE WHEN grouping(gender) = 0 THEN 'gender' END,
    CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(semester) = 0 THEN 'semester' END) AS grouped_by,
  department, gender, year, semester, {_avg2('average_score')} AS average_mark, {_avg2('attendance_percentage')} AS average_attendance,
  count(DISTINCT student_id) AS student_count, count(*) AS record_count
FROM master WHERE average_score IS NOT NULL GROUP BY CUBE (department, gender, year, semester)""")
