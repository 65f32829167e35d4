"""DuckDB reference queries for the reconciliation audits."""

from rollcall.functions.forms_sql import ENTRY_ID, latest
from rollcall.loads.balances_sql import SIGNED_BALANCES_SQL, STATEMENT_BALANCES_SQL
from rollcall.loads.marks_sql import ACCEPTED_MARKS_SQL
from rollcall.loads.scorecards_sql import SCORECARD_FILES_SQL, SCORECARD_MEASURES_SQL

RANGE_REPLACE_AUDIT_SQL = f"""
WITH days AS (SELECT school_id, entry_id, date, count(*) AS marks FROM ({ACCEPTED_MARKS_SQL}) GROUP BY ALL),
batches AS (
    SELECT school_id, run_date, entry_id, min(date) AS first_date, max(date) AS last_date,
           CAST(coalesce(sum(marks), 0) AS BIGINT) AS added_rows, list(date) FILTER (date IS NOT NULL) AS dates
    FROM (SELECT DISTINCT school_id, run_date, {ENTRY_ID} AS entry_id FROM attendance_marks)
    LEFT JOIN days USING (school_id, entry_id) GROUP BY ALL),
removed AS (
    SELECT school_id, date, marks,
           (SELECT min(b.entry_id) FROM batches b
            WHERE b.school_id = d.school_id AND b.entry_id > d.entry_id
              AND d.date BETWEEN b.first_date AND b.last_date) AS entry_id
    FROM days d),
changes AS (
    SELECT school_id, run_date, first_date, last_date, added_rows,
           CAST(coalesce(sum(marks), 0) AS BIGINT) AS removed_rows,
           count(DISTINCT date) FILTER (NOT list_contains(dates, date)) AS lost_dates
    FROM batches LEFT JOIN removed USING (school_id, entry_id) GROUP BY ALL)
SELECT *, CAST(sum(added_rows - removed_rows) OVER (PARTITION BY school_id ORDER BY run_date) AS BIGINT) AS table_rows
FROM changes
"""

DATA_QUALITY_RECOUNT_SQL = f"""
WITH counted AS (
    SELECT file_id, count(*) AS lines, sum(error_count) AS errors FROM ({SCORECARD_MEASURES_SQL}) GROUP BY ALL)
SELECT file_id, school_id, coalesce(lines, 0) AS measures, CAST(coalesce(errors, 0) AS BIGINT) AS counted_errors,
       typed_totals.error_count AS typed_errors, typed_errors - counted_errors AS difference, difference = 0 AS agrees
FROM ({SCORECARD_FILES_SQL}) LEFT JOIN counted USING (file_id)
"""


def _first_balance_cents_sql(balances_sql: str, output_col: str) -> str:
    return f"""(
SELECT school_id, id, CAST(round(balance * 100) AS BIGINT) AS {output_col}
FROM {balances_sql} WHERE id IS NOT NULL AND balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id, id ORDER BY file_id, line_no) = 1)"""


BALANCE_RECONCILIATION_SQL = f"""
SELECT school_id, id, statement_cents, list_cents,
       CASE WHEN list_cents IS NULL THEN 'statement_only' WHEN statement_cents IS NULL THEN 'list_only'
            WHEN statement_cents = list_cents THEN 'equal' ELSE 'differs' END AS status
FROM {_first_balance_cents_sql(f"({STATEMENT_BALANCES_SQL})", "statement_cents")}
FULL JOIN {_first_balance_cents_sql(latest(f"({SIGNED_BALANCES_SQL})"), "list_cents")} USING (school_id, id)
"""
