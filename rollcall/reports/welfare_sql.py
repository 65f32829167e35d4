"""DuckDB SQL for the behavior, health and student profile reports."""

from rollcall.functions.forms_sql import folded, latest
from rollcall.loads.academics_sql import GRADES_SQL
from rollcall.loads.balances_sql import STATEMENT_BALANCES_SQL
from rollcall.loads.behavior_sql import BEHAVIOR_EVENTS_SQL, BEHAVIOR_REFERRALS_SQL
from rollcall.loads.current_roster_sql import CURRENT_ROSTER_SQL
from rollcall.loads.students_sql import MEDICAL_COMPLIANCE_SQL
from rollcall.reports.absences_sql import DATED_MARKS_SQL

BEHAVIOR_MONTHLY_SQL = f"""
WITH notes AS (
    SELECT school_id, date, grade, id, if({folded("event_group")} = 'positive', 'positive', 'other') AS kind
    FROM (SELECT DISTINCT * FROM ({BEHAVIOR_EVENTS_SQL}))
    UNION ALL
    SELECT school_id, date, grade, id, if({folded("is_resolved")} = 'yes', 'resolved', 'open')
    FROM (SELECT DISTINCT * FROM ({BEHAVIOR_REFERRALS_SQL})))
SELECT school_id, CAST(date_trunc('month', date) AS DATE) AS month, grade,
       count(*) FILTER (kind = 'positive') AS positive_events, count(*) FILTER (kind = 'other') AS other_events,
       count(*) FILTER (kind IN ('resolved', 'open')) AS referrals, count(*) FILTER (kind = 'open') AS open_referrals,
       count(DISTINCT id) AS students
FROM notes WHERE date IS NOT NULL GROUP BY ALL
"""

STUDENT_PROFILE_SQL = f"""
WITH days AS (
    SELECT school_id, id, count(DISTINCT date) FILTER (kind IN ('a', 'ae')) AS absent,
           count(DISTINCT date) FILTER (kind IN ('t', 'te')) AS tardy
    FROM ({DATED_MARKS_SQL}) GROUP BY ALL),
failures AS (
    SELECT school_id, id, count(DISTINCT course) AS failing
    FROM {latest(f"({GRADES_SQL})", "entry_id")} WHERE letter_grade = 'F' GROUP BY ALL),
office AS (
    SELECT school_id, id, count(*) AS visits FROM (SELECT DISTINCT * FROM ({BEHAVIOR_REFERRALS_SQL})) GROUP BY ALL),
health AS (SELECT school_id, id, count(DISTINCT reason) AS reasons FROM ({MEDICAL_COMPLIANCE_SQL}) GROUP BY ALL),
balances AS (SELECT school_id, id, max(balance) AS balance FROM ({STATEMENT_BALANCES_SQL}) GROUP BY ALL)
SELECT school_id, id, name, yog, homeroom, coalesce(absent, 0) AS absent_days, coalesce(tardy, 0) AS tardy_days,
       coalesce(failing, 0) AS failing_courses, coalesce(visits, 0) AS referrals,
       coalesce(reasons, 0) AS health_reasons, balance
FROM ({CURRENT_ROSTER_SQL})
LEFT JOIN days USING (school_id, id) LEFT JOIN failures USING (school_id, id) LEFT JOIN office USING (school_id, id)
LEFT JOIN health USING (school_id, id) LEFT JOIN balances USING (school_id, id)
WHERE active
"""
