"""DuckDB SQL for grouping the student ids that belong to the same person."""

from rollcall.functions.forms_sql import folded
from rollcall.loads.students_sql import ALL_STUDENTS_SQL

IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE students AS (SELECT school_id, id, dob, {folded("name")} AS name FROM ({ALL_STUDENTS_SQL})),
links AS (SELECT DISTINCT a.id, b.id AS other FROM students a JOIN students b USING (dob, name) WHERE name <> ''),
reachable AS (
    SELECT id, id AS other FROM students
    UNION
    SELECT reachable.id, links.other FROM reachable JOIN links ON links.id = reachable.other)
SELECT reachable.id, min(other) AS person_id, count(DISTINCT other) AS group_size, count(DISTINCT school_id) AS schools
FROM reachable JOIN students ON students.id = other GROUP BY ALL
"""
