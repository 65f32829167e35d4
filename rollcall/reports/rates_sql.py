"""DuckDB SQL for the attendance rate reports."""

from rollcall.functions.forms_sql import latest
from rollcall.loads.current_roster_sql import CURRENT_ROSTER_SQL
from rollcall.loads.day_counts_sql import TOTAL_ATTENDANCE_SQL, WEEKLY_ATTENDANCE_SQL


def _deduplicated_rates_sql(day_counts: str) -> str:
    return f"""(
SELECT * FROM {day_counts} WHERE days_enrolled > 0 AND days_present IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id, entry_id, id ORDER BY file_id DESC, line_no DESC) = 1)"""


_YEAR_TO_DATE_SQL = _deduplicated_rates_sql(
    latest(f"({TOTAL_ATTENDANCE_SQL})", "entry_id")
)

ATTENDANCE_RATES_SQL = f"""
WITH totals AS (
    SELECT CASE grouping(school_id, yog) WHEN 0 THEN 'cohort' WHEN 1 THEN 'school' ELSE 'all' END AS level,
           school_id, yog, count(*) AS students, sum(days_enrolled) AS days_enrolled,
           sum(days_present) AS days_present, sum(coalesce(days_excused, 0)) AS days_excused
    FROM {_YEAR_TO_DATE_SQL} LEFT JOIN ({CURRENT_ROSTER_SQL}) USING (school_id, id)
    GROUP BY ROLLUP (school_id, yog))
SELECT *, 100 * days_present / days_enrolled AS att_percentage,
       100 * (days_present + days_excused) / days_enrolled AS excused_percentage
FROM totals WHERE students > 0
"""

CHRONIC_ABSENCE_SQL = f"""
SELECT *, days_missed / days_enrolled AS missed_share,
       rank() OVER (PARTITION BY school_id ORDER BY days_missed / days_enrolled DESC) AS school_rank
FROM (SELECT school_id, id, name, days_enrolled, days_enrolled - days_present AS days_missed FROM {_YEAR_TO_DATE_SQL})
WHERE 10 * days_missed >= days_enrolled
"""

MOST_IMPROVED_SQL = f"""
WITH rates AS (
    SELECT *, 100 * days_present / days_enrolled AS rate,
           dense_rank() OVER (PARTITION BY school_id ORDER BY entry_id) AS load_no
    FROM {_deduplicated_rates_sql(f"({WEEKLY_ATTENDANCE_SQL})")}),
gains AS (
    SELECT later.school_id, later.entry_id, later.id, later.rate AS att_percentage,
           earlier.rate AS previous_percentage, round(later.rate - earlier.rate, 4) AS gain
    FROM rates later JOIN rates earlier
      ON earlier.school_id = later.school_id AND earlier.id = later.id AND earlier.load_no = later.load_no - 1)
SELECT school_id, entry_id,
       CAST(row_number() OVER (PARTITION BY school_id, entry_id ORDER BY gain DESC, id) AS INTEGER) AS place,
       id, att_percentage, previous_percentage, gain
FROM gains WHERE gain > 0 QUALIFY place <= 10
"""
