"""DuckDB SQL queries for the student tables."""

from rollcall.functions.forms_sql import (
    ENTRY_ID,
    cell,
    filled,
    integer,
    latest,
    lines_of,
    sound,
    text,
    us_date,
)
from rollcall.schemas import report_columns

VALIDATED_ROSTER_SQL = f"""
SELECT *, {sound("id", "student_id")} AND {sound("graduation_year", "yog")} AS accepted
FROM (SELECT *, {integer("student_id")} AS id, {integer("yog")} AS graduation_year FROM roster_rows)
WHERE {filled(report_columns("roster_rows"))}
"""

ROSTER_SQL = f"""
SELECT school_id, {ENTRY_ID} * 10 + 1 AS entry_id, id, {text("student_name")} AS name, graduation_year AS yog,
       {text("homeroom")} AS homeroom
FROM ({VALIDATED_ROSTER_SQL}) WHERE accepted
"""

ALL_STUDENTS_SQL = f"""
SELECT school_id, file_id, line_no, {text(cell(0))} AS name, id, dob, {text(cell(11))} AS enrollment, yog,
       graduation_date
FROM (SELECT *, {integer(cell(1))} AS id, {us_date(cell(5))} AS dob, {integer(cell(12))} AS yog,
             {us_date(cell(15))} AS graduation_date
      FROM {latest(lines_of("all_students"))})
WHERE line_no > 1 AND id IS NOT NULL AND yog IS NOT NULL
  AND {sound("dob", cell(5))} AND {sound("graduation_date", cell(15))}
"""

STUDENT_ACCOUNTS_SQL = f"""
SELECT *, {text("last_name")} || ', ' || {text("first_name")} AS name FROM mail_accounts
WHERE account_status = 'Active' AND starts_with(org_unit, '/Students/Class of')
"""

STUDENT_EMAILS_SQL = f"""
SELECT school_id, {ENTRY_ID} AS entry_id, id, {text("email_address")} AS email_address
FROM ({STUDENT_ACCOUNTS_SQL}) LEFT JOIN ({ROSTER_SQL}) USING (school_id, name)
"""

MEDICAL_COMPLIANCE_SQL = f"""
WITH found AS (
    SELECT *, regexp_extract(notes, 'Student # ([0-9]+)', 1) AS digits,
           string_split(CASE WHEN ends_with(notes, chr(10)) THEN notes[:-2] ELSE notes END, chr(10))[-1] AS last_line
    FROM {latest("medical_notes")})
SELECT school_id, {ENTRY_ID} AS entry_id, CAST(digits AS BIGINT) AS id, {text("student_name")} AS name,
       {text("regexp_extract(last_line, 'compliant for (.*)', 1)")} AS reason
FROM found WHERE length(digits) BETWEEN 1 AND 18
"""
