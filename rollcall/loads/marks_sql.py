"""DuckDB SQL for the attendance mark tables."""

from rollcall.functions.forms_sql import (
    ENTRY_ID,
    WEEKS,
    filled,
    flag,
    integer,
    number,
    sound,
    text,
    us_date,
)
from rollcall.schemas import report_columns


def range_replace_sql(accepted_sql: str) -> str:
    """Build a query that excludes accepted rows within the date range of a later batch from the same school."""
    return f"""
WITH accepted AS ({accepted_sql}),
spans AS (SELECT school_id, entry_id, min(date) AS first_date, max(date) AS last_date FROM accepted GROUP BY ALL)
SELECT * FROM accepted a
WHERE NOT EXISTS (
    SELECT 1 FROM spans s
    WHERE s.school_id = a.school_id AND s.entry_id > a.entry_id AND a.date BETWEEN s.first_date AND s.last_date)
"""


ACCEPTED_MARKS_SQL = f"""
SELECT school_id, {ENTRY_ID} AS entry_id, {text("student_name")} AS name, id, date, {text("mark_code")} AS code,
       {text("class_code")} AS course, {text("class_title")} AS class, {text("class_period")} AS period,
       'SY' || (year(date) % 100 + CASE WHEN month(date) > 7 THEN 1 ELSE 0 END) AS sy,
       CASE WHEN month(date) > 7 THEN 'S1' WHEN month(date) <= 7 THEN 'S2' END AS semester
FROM (SELECT *, {integer("student_id")} AS id, {us_date("mark_date")} AS date FROM attendance_marks)
WHERE {filled(report_columns("attendance_marks"))} AND {sound("id", "student_id")} AND {sound("date", "mark_date")}
"""

ACCEPTED_HALF_DAYS_SQL = f"""
SELECT school_id, {ENTRY_ID} AS entry_id, week, date, {text("student_name")} AS name, id,
       CAST(CASE grade WHEN 9 THEN 2029 WHEN 10 THEN 2028 WHEN 11 THEN 2027 WHEN 12 THEN 2026 END AS BIGINT) AS yog,
       {text("mark_code")} AS code, excused, percent_abs
FROM (SELECT *, {integer("student_id")} AS id, {us_date("mark_date")} AS date, {number("pcnt_abs")} AS percent_abs,
             {flag("excused_flag")} AS excused, {integer("grade_level")} AS grade
      FROM half_day_marks) LEFT JOIN {WEEKS} USING (file_id)
WHERE id IS NOT NULL AND {sound("date", "mark_date")} AND {sound("percent_abs", "pcnt_abs")}
  AND {sound("excused", "excused_flag")}
"""

ATTENDANCE_DETAIL_SQL = range_replace_sql(ACCEPTED_MARKS_SQL)

HALF_DAY_SQL = range_replace_sql(ACCEPTED_HALF_DAYS_SQL)
