"""DuckDB SQL for the expected results of the recovery drills."""

from rollcall.loads.academics_sql import SCHEDULES_SQL, build_schedules_sql
from rollcall.loads.students_sql import VALIDATED_ROSTER_SQL

ROSTER_BATCH_COUNTS_SQL = f"""
SELECT school_id, run_date, files, count(*) FILTER (accepted) AS table_rows,
       count(*) FILTER (NOT accepted) AS rejected_rows
FROM (SELECT school_id, run_date, count(DISTINCT file_id) AS files FROM roster_rows GROUP BY ALL)
LEFT JOIN ({VALIDATED_ROSTER_SQL}) USING (school_id, run_date) GROUP BY ALL
"""

SCHEDULES_BY_STAGE_SQL = f"""
WITH stages AS (
    SELECT 'stopped' AS stage, * FROM ({build_schedules_sql("(FROM schedule_rows WHERE run_date <= DATE '2025-12-31')")})
    UNION ALL
    SELECT 'restarted', * FROM ({SCHEDULES_SQL}))
SELECT stage, school_id, entry_id, count(*) AS table_rows,
       count(DISTINCT id) AS students FROM stages GROUP BY ALL
"""
