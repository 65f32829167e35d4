"""DuckDB reference queries for the academic tables."""

from rollcall.functions.forms_sql import (
    ENTRY_ID,
    WEEKS,
    blank,
    cell,
    filled,
    integer,
    latest,
    lines_of,
    number,
    pieces,
    sound,
    text,
)
from rollcall.loads.academics import GRADE_COUNT_COLUMNS
from rollcall.schemas import SCHEMAS, report_columns


def build_schedules_sql(schedule_rows: str) -> str:
    """Build the query that derives the schedules table from the given raw rows."""
    return f"""
SELECT school_id, {ENTRY_ID} AS entry_id, id, {text("class_code")} AS class_code, {text("class_title")} AS class,
       {text("teacher_name")} AS teacher, {text("class_schedule")} AS period,
       CASE WHEN length(class_code) < 7 THEN NULL WHEN class_code[7] = 'N' THEN 'Other'
            WHEN class_code[6] IN ('1', '2') THEN 'S' || class_code[6] END AS semester,
       'SY26' AS sy
FROM (SELECT *, {integer("student_id")} AS id FROM {latest(schedule_rows)})
WHERE {filled(report_columns("schedule_rows"))} AND {sound("id", "student_id")}
"""


SCHEDULES_SQL = build_schedules_sql("schedule_rows")

GRADES_SQL = f"""
WITH split AS (
    SELECT *, {integer(cell(4))} AS id,
           {pieces(f"CASE WHEN {blank(cell(9))} THEN {cell(10)} ELSE {cell(9)} END")} AS parts
    FROM {lines_of("grades")})
SELECT school_id, file_id, line_no, {ENTRY_ID} AS entry_id, week, CAST(NULL AS DATE) AS date, id,
       {text(cell(1))} AS name, {integer(cell(0))} AS yog, {text(cell(5))} AS course, {text(cell(7))} AS teacher,
       grade_percent, parts[2] AS letter_grade, 'SY26' AS sy
FROM (SELECT *, {number("parts[1]")} AS grade_percent FROM split) LEFT JOIN {WEEKS} USING (file_id)
WHERE id IS NOT NULL AND len(parts) <= 2 AND {sound("grade_percent", "parts[1]")}
"""

ASSIGNMENT_COUNTS_SQL = f"""
WITH compact AS (
    SELECT * REPLACE (list_filter(cells, lambda value: value <> '') AS cells)
    FROM {lines_of("assignments")} WHERE line_no >= 3),
typed AS (
    SELECT school_id, file_id, line_no, {ENTRY_ID} AS entry_id, '-' AS term, {cell(0)} AS teacher, {cell(1)} AS class,
           CASE WHEN regexp_full_match({cell(2)}, '0[1-8]') THEN {cell(2)} || '(Reg)'
                WHEN {cell(2)} = 'Lu' THEN 'Lunch/Adv(Reg)' WHEN {cell(2)} = 'Ad' THEN 'Adv/Lunch(Reg)'
                ELSE {cell(2)} END AS period,
           {cell(3)} AS assignment,
           {", ".join(f"{integer(cell(i))} AS {name}" for i, name in enumerate(GRADE_COUNT_COLUMNS, start=4))}
    FROM compact)
SELECT * FROM typed
WHERE teacher NOT ILIKE '%totals%' AND {" AND ".join(f"{name} IS NOT NULL" for name in GRADE_COUNT_COLUMNS)}
"""

_CATALOG_COLUMNS_SQL = ", ".join(
    f"CASE WHEN one.title <> '' THEN one.{name} ELSE two.{name} END AS {name}"
    for name in SCHEMAS["course_catalog"].names
)

TRANSCRIPTS_SQL = f"""
WITH typed AS (
    SELECT *, {integer("student_id")} AS id, {integer("grade_taken")} AS grade,
           {number("credits_possible")} AS possible, {number("credits_earned")} AS earned
    FROM {latest("transcript_rows")} WHERE final_grade NOT IN ('', '/', 'F')),
courses AS (
    SELECT school_id, {text("student_name")} AS name, id, grade AS grade_taken, {text("course_code")} AS course_code,
           {text("course_name")} AS course_name, possible AS credits_possible, final_grade,
           {text("teacher_name")} AS teacher, earned AS credits_earned, {text("school_name")} AS school,
           {text("course_section")} AS course_section,
           CASE course_name[3] WHEN '1' THEN 'S1' WHEN '2' THEN 'S2' ELSE '' END AS term
    FROM typed
    WHERE {sound("id", "student_id")} AND {sound("grade", "typed.grade_taken")}
      AND {sound("possible", "typed.credits_possible")} AND {sound("earned", "typed.credits_earned")})
SELECT courses.*, {_CATALOG_COLUMNS_SQL}
FROM courses
LEFT JOIN course_catalog one ON one.s1_course_number = course_code
LEFT JOIN course_catalog two ON two.s2_course_number = course_code
"""
