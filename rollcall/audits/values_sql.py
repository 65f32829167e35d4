"""DuckDB reference queries for the value-level audits."""

from rollcall.audits.values import PROFILED_TABLES, STUDENT_TABLES
from rollcall.functions.forms_sql import (
    blank,
    clock_time,
    flag,
    integer,
    number,
    sound,
    us_date,
)
from rollcall.schemas import report_columns

STANDARD_TIMES_SQL = f"""
SELECT *, NOT {sound("standard_time", "mark_time")} AS unreadable
FROM (SELECT file_id, student_id, mark_time, {clock_time("mark_time")} AS standard_time FROM half_day_marks)
"""

_COLUMN_PARSERS = {
    "attendance_marks": {"student_id": integer, "mark_date": us_date},
    "half_day_marks": {
        "student_id": integer,
        "mark_date": us_date,
        "pcnt_abs": number,
        "excused_flag": flag,
    },
    "roster_rows": {"student_id": integer, "yog": integer},
    "transcript_rows": {
        "student_id": integer,
        "grade_taken": integer,
        "credits_earned": number,
        "credits_possible": number,
    },
}

REJECTED_VALUES_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS source_table, school_id, file_id, '{column}' AS column_name, {column} AS raw_value,
       count(*) AS row_count
FROM {table} WHERE NOT {sound(parse(column), column)} GROUP BY ALL
""" for table, parsers in _COLUMN_PARSERS.items() for column, parse in parsers.items())

_STUDENT_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT school_id, {integer('student_id')} AS id, run_date, '{table}' AS source FROM {table}"
    for table in STUDENT_TABLES
)

UNKNOWN_STUDENTS_SQL = f"""
SELECT school_id, id, count(*) AS row_count, list(DISTINCT source ORDER BY source) AS sources,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM ({_STUDENT_REFERENCES_SQL}) ANTI JOIN (SELECT school_id, {integer("student_id")} AS id FROM roster_rows) USING (school_id, id)
WHERE id IS NOT NULL GROUP BY ALL
"""

EXACT_COLUMN_PROFILE_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS source_table, CAST(date_trunc('month', run_date) AS DATE) AS run_month, '{column}' AS column_name,
       count(*) AS row_count, count(*) FILTER ({blank(column)}) AS blank_count,
       CAST(max(length({column})) AS INTEGER) AS max_length, count(DISTINCT {column}) AS distinct_values
FROM {table} GROUP BY ALL
""" for table in PROFILED_TABLES for column in report_columns(table))
