"""DuckDB reference queries for the class-level attendance reports."""

from rollcall.functions.forms_sql import folded, integer, trimmed, us_date
from rollcall.loads.academics_sql import SCHEDULES_SQL
from rollcall.loads.marks_sql import ATTENDANCE_DETAIL_SQL, HALF_DAY_SQL

DATED_MARKS_SQL = f"SELECT *, {folded('code')} AS kind FROM ({ATTENDANCE_DETAIL_SQL}) WHERE date IS NOT NULL"

ABSENCE_STREAKS_SQL = f"""
WITH marks AS (SELECT *, dense_rank() OVER (PARTITION BY school_id ORDER BY date) AS day_no FROM ({DATED_MARKS_SQL})),
absent AS (
    SELECT school_id, id, date, day_no, bool_or(kind = 'a') AS unexcused
    FROM marks WHERE id IS NOT NULL AND kind IN ('a', 'ae') GROUP BY ALL)
SELECT school_id, id, min(date) AS first_date, max(date) AS last_date, count(*) AS school_days,
       count(*) FILTER (unexcused) AS unexcused_days
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY school_id, id ORDER BY date) AS streak FROM absent)
GROUP BY school_id, id, streak HAVING count(*) >= 3
"""

CLASS_WEEKLY_MARKS_SQL = f"""
WITH marks AS (
    SELECT DISTINCT school_id, id, date, course, upper({trimmed("code")}) AS code
    FROM ({DATED_MARKS_SQL}) WHERE id IS NOT NULL AND course IS NOT NULL),
sizes AS (SELECT school_id, class_code AS course, count(DISTINCT id) AS size FROM ({SCHEDULES_SQL}) GROUP BY ALL)
SELECT school_id, course, CAST(date_trunc('week', date) AS DATE) AS week_start,
       count(*) FILTER (code = 'A') AS absent, count(*) FILTER (code = 'AE') AS absent_excused,
       count(*) FILTER (code = 'T') AS tardy, count(*) FILTER (code = 'TE') AS tardy_excused,
       count(*) FILTER (coalesce(code, '') NOT IN ('A', 'AE', 'T', 'TE')) AS other_marks,
       count(DISTINCT id) AS students, coalesce(any_value(size), 0) AS scheduled
FROM marks LEFT JOIN sizes USING (school_id, course) GROUP BY 1, 2, 3
"""

CLASS_CUTS_SQL = f"""
WITH timetables AS (
    SELECT school_id, id, semester, list(DISTINCT class_code) AS classes FROM ({SCHEDULES_SQL}) GROUP BY ALL),
days AS (
    SELECT school_id, id, date, len(classes) AS scheduled, count(DISTINCT course) AS missed,
           count(DISTINCT course) FILTER (kind = 'a') AS unexcused
    FROM ({DATED_MARKS_SQL}) JOIN timetables USING (school_id, id, semester)
    WHERE kind IN ('a', 'ae') AND list_contains(classes, course) GROUP BY ALL)
SELECT * FROM days ANTI JOIN ({HALF_DAY_SQL}) USING (school_id, id, date) WHERE unexcused > 0 AND missed < scheduled
"""

EXACT_STUDENTS_MARKED_SQL = f"""
WITH marks AS (
    SELECT school_id, {integer("student_id")} AS id, CAST(date_trunc('month', {us_date("mark_date")}) AS DATE) AS month
    FROM attendance_marks)
SELECT CASE WHEN school_id IS NULL THEN if(month IS NULL, 'all', 'month')
            ELSE if(month IS NULL, 'school', 'school_month') END AS level, *
FROM (SELECT school_id, month, count(*) AS marks, count(DISTINCT id) AS students
      FROM marks WHERE id IS NOT NULL AND month IS NOT NULL GROUP BY CUBE (school_id, month))
WHERE marks > 0
"""
