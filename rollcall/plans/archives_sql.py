"""DuckDB SQL for the expected archive contents."""

from rollcall.functions.forms_sql import ENTRY_ID, text
from rollcall.loads.marks_sql import (
    ACCEPTED_HALF_DAYS_SQL,
    ACCEPTED_MARKS_SQL,
    range_replace_sql,
)
from rollcall.plans.archives import REFERRAL_EXPORT_COLUMNS

ARCHIVE_SNAPSHOTS_SQL = f"""
WITH batches AS (
    SELECT school_id, run_date, {ENTRY_ID} AS entry_id,
           coalesce(make_timestamp(max(epoch_us(arrived_at))), CAST(run_date AS TIMESTAMP)) AS stamp
    FROM half_day_marks LEFT JOIN (SELECT file_id, arrived_at FROM drop_files) USING (file_id)
    GROUP BY school_id, run_date)
SELECT school_id, run_date, 'half-day-report-' || strftime(stamp, '%Y-%m-%d_%H-%M-%S') AS archive_name,
       count(*) AS archived_rows, min(date) AS first_date, max(date) AS last_date
FROM batches JOIN ({ACCEPTED_HALF_DAYS_SQL}) USING (school_id, entry_id) GROUP BY ALL
"""

ATTENDANCE_AT_MIDYEAR_SQL = range_replace_sql(
    f"SELECT * FROM ({ACCEPTED_MARKS_SQL}) WHERE entry_id <= 20260131"
)

EXPORTED_REFERRALS_SQL = f"""
SELECT file_id, school_id, run_date, {", ".join(f"{text(name)} AS {name}" for name in REFERRAL_EXPORT_COLUMNS)}
FROM behavior_referrals
"""
