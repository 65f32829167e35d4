"""DuckDB reference queries for the course reports."""

from rollcall.functions.forms_sql import integer
from rollcall.loads.academics_sql import SCHEDULES_SQL, TRANSCRIPTS_SQL

COURSES_IN_USE_SQL = """
WITH used AS (SELECT course_code FROM transcript_rows WHERE course_code <> '' AND final_grade NOT IN ('', '/', 'F'))
SELECT * FROM course_catalog WHERE s1_course_number IN (FROM used) OR s2_course_number IN (FROM used)
"""


def _most_frequent_sql(column: str) -> str:
    return f"""(
SELECT school_id, class_code, {column} FROM seats WHERE {column} IS NOT NULL GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY school_id, class_code ORDER BY count(*) DESC, {column}) = 1)"""


CLASSES_OFFERED_SQL = f"""
WITH seats AS (SELECT * FROM ({SCHEDULES_SQL}) WHERE class_code IS NOT NULL),
sections AS (SELECT school_id, class_code, semester, count(DISTINCT id) AS students FROM seats GROUP BY ALL)
SELECT school_id, class_code, semester, class, teacher, period, students,
       coalesce(class_code[:7] IN (SELECT unnest([s1_course_number, s2_course_number]) FROM course_catalog), false)
           AS in_catalog
FROM sections
LEFT JOIN {_most_frequent_sql("class")} USING (school_id, class_code)
LEFT JOIN {_most_frequent_sql("teacher")} USING (school_id, class_code)
LEFT JOIN {_most_frequent_sql("period")} USING (school_id, class_code)
"""

TRANSCRIPT_CREDITS_SQL = f"""
WITH courses AS (
    SELECT school_id, id, coalesce(max(credits_earned), 0) AS credit,
           coalesce(min(nullif(credit_earned_1, '')), 'Unmatched') AS area
    FROM ({TRANSCRIPTS_SQL}) WHERE id IS NOT NULL GROUP BY school_id, id, course_code, grade_taken, term)
SELECT school_id, id, area, count(*) AS courses, sum(credit) AS credits,
       sum(sum(credit)) OVER (PARTITION BY school_id, id) AS total_credits
FROM courses GROUP BY school_id, id, area
"""

COURSE_FAMILIES_SQL = f"""
WITH RECURSIVE codes AS (
    SELECT * FROM (SELECT unnest([s1_course_number, s2_course_number]) AS code FROM course_catalog
                   UNION SELECT course_code FROM transcript_rows)
    WHERE code <> ''),
links AS (
    SELECT unnest([s1_course_number, s2_course_number]) AS code, unnest([s2_course_number, s1_course_number]) AS other
    FROM course_catalog WHERE s1_course_number <> '' AND s2_course_number <> ''),
reachable AS (
    SELECT code, code AS other FROM codes
    UNION
    SELECT reachable.code, links.other FROM reachable JOIN links ON links.code = reachable.other),
taken AS (SELECT DISTINCT course_code AS other, {integer("student_id")} AS id FROM transcript_rows)
SELECT code, min(other) AS family, count(DISTINCT other) AS family_size, count(DISTINCT id) AS family_students
FROM reachable LEFT JOIN taken USING (other) GROUP BY code
"""
