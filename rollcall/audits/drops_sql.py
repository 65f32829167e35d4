"""DuckDB reference queries for the file-level audits."""

from rollcall.audits.drops import EXPECTED_HEADERS
from rollcall.functions.forms_sql import lines_where

_EXPECTED_HEADER_VALUES_SQL = ", ".join(
    f"('{report}', {header.line_no}, {list(header.names)})"
    for report, header in EXPECTED_HEADERS.items()
)

HEADER_CHECK_SQL = f"""
WITH expected(report_type, line_no, wanted) AS (VALUES {_EXPECTED_HEADER_VALUES_SQL}),
headers AS (
    SELECT file_id, school_id, report_type, wanted, coalesce(cells, []) AS found
    FROM (SELECT DISTINCT file_id, school_id, report_type FROM report_lines) JOIN expected USING (report_type)
    LEFT JOIN (SELECT file_id, line_no, cells FROM {lines_where("line_no <= 4")}) USING (file_id, line_no))
SELECT file_id, school_id, report_type, list_filter(wanted, lambda name: NOT list_contains(found, name)) AS missing,
       list_filter(found, lambda name: name <> '' AND NOT list_contains(wanted, name)) AS unexpected,
       list_has_all(found, wanted) AS accepted
FROM headers
"""

DUPLICATE_FILES_SQL = """
WITH files AS (
    SELECT file_id, school_id, report_type, run_date, list(line_text ORDER BY line_no) AS content
    FROM report_lines GROUP BY ALL)
SELECT file_id, school_id, report_type, run_date,
       first_value(file_id) OVER (PARTITION BY school_id, report_type, content ORDER BY run_date, file_id)
           AS original_file_id,
       len(content) AS line_count
FROM files QUALIFY file_id <> original_file_id
"""

DROP_FRESHNESS_SQL = """
WITH gaps AS (
    SELECT *, run_date - lag(run_date) OVER (PARTITION BY school_id, report_type ORDER BY run_date) AS gap,
           epoch(arrived_at) >= epoch(run_date + 1) AS late
    FROM drop_files),
reports AS (SELECT report_type, max(run_date) AS newest FROM drop_files GROUP BY ALL),
pairs AS (
    SELECT school_id, unnest((SELECT list(report_type) FROM reports)) AS report_type
    FROM (SELECT DISTINCT school_id FROM drop_files))
SELECT school_id, report_type, count(file_id) AS files, count(DISTINCT run_date) AS batches,
       count(*) FILTER (late) AS late_files, max(run_date) AS last_run_date,
       CAST(max(newest) - max(run_date) AS INTEGER) AS days_behind,
       CAST(nullif(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM pairs JOIN reports USING (report_type) LEFT JOIN gaps USING (school_id, report_type) GROUP BY 1, 2
"""
