"""DuckDB SQL for the tardiness reports."""

from rollcall.functions.forms_sql import folded
from rollcall.loads.swipes_sql import SWIPE_LOG_SQL
from rollcall.reports.absences_sql import DATED_MARKS_SQL

_TARDY_SWIPES_SQL = f"(SELECT * FROM ({SWIPE_LOG_SQL}) WHERE date IS NOT NULL AND {folded('status')} = 'tardy')"

TARDY_LEADERS_SQL = f"""
WITH months AS (
    SELECT school_id, id, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT date) AS tardy_days
    FROM {_TARDY_SWIPES_SQL} GROUP BY ALL)
SELECT school_id, month,
       CAST(row_number() OVER (PARTITION BY school_id, month ORDER BY tardy_days DESC, id) AS INTEGER) AS place,
       id, tardy_days, CAST(sum(tardy_days) OVER (PARTITION BY school_id, id ORDER BY month) AS BIGINT) AS days_so_far
FROM months QUALIFY place <= 5
"""

SWIPE_MARK_RECONCILIATION_SQL = f"""
WITH swiped AS (SELECT school_id, id, date, count(*) AS swipes FROM {_TARDY_SWIPES_SQL} GROUP BY ALL),
marked AS (
    SELECT school_id, id, date, count(*) FILTER (kind IN ('t', 'te')) AS tardy_marks,
           bool_or(kind IN ('a', 'ae')) AS absent
    FROM ({DATED_MARKS_SQL}) WHERE id IS NOT NULL GROUP BY ALL),
periods AS (SELECT school_id, min(date) AS first_date, max(date) AS last_date FROM swiped GROUP BY ALL)
SELECT school_id, id, date, CASE WHEN absent THEN 'swiped_but_absent' ELSE 'swipe_without_mark' END AS finding,
       swipes, 0 AS tardy_marks
FROM swiped LEFT JOIN marked USING (school_id, id, date) WHERE coalesce(marked.tardy_marks, 0) = 0
UNION ALL
SELECT school_id, id, date, 'mark_without_swipe', 0, tardy_marks
FROM marked JOIN periods USING (school_id) ANTI JOIN swiped USING (school_id, id, date)
WHERE tardy_marks > 0 AND date BETWEEN first_date AND last_date
"""
