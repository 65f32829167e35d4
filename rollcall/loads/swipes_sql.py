"""DuckDB SQL queries for the card swipe tables."""

from rollcall.functions.forms_sql import (
    ENTRY_ID,
    clock_time,
    integer,
    latest,
    lines_of,
    sound,
    text,
    trimmed,
    us_date,
)
from rollcall.loads.swipes import SWIPE_HEADER
from rollcall.operators.headers_sql import (
    accepted_files_sql,
    cell_by_header,
    data_lines_sql,
)


def _latest_lines_sql(report_type: str, table: str = "report_lines") -> str:
    lines_sql = lines_of(report_type, table=table)
    return data_lines_sql(
        latest(accepted_files_sql(SWIPE_HEADER, lines_sql)), lines_sql
    )


_STUDENT_COLUMNS_SQL = f"""
    {integer(cell_by_header("Student_ID"))} AS id, {text(cell_by_header("Student_Name"))} AS name, {text(cell_by_header("Status"))} AS status,
    {text(cell_by_header("Period_Cause"))} AS period, {trimmed(cell_by_header("Swipe_Time"))} AS stamp"""


def _swipe_log_sql(lines_sql: str) -> str:
    return f"""
WITH swipes AS (SELECT *, {_STUDENT_COLUMNS_SQL} FROM {lines_sql}),
timed AS (
    SELECT *, CASE WHEN contains(stamp, '0000') THEN NULL
                   WHEN regexp_full_match(stamp, '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9] [0-9][0-9]:[0-9][0-9]:[0-9][0-9]')
                   THEN try_strptime(stamp, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(stamp, '[0-9]+/[0-9]+/[0-9]{{4}} [0-9]+:[0-9][0-9]:[0-9][0-9] [AP]M')
                   THEN try_strptime(stamp, '%m/%d/%Y %I:%M:%S %p') END AS moment
    FROM swipes)
SELECT school_id, file_id, line_no, {ENTRY_ID} AS entry_id, id, name, status, period,
       CAST(moment AS DATE) AS date, strftime(moment, '%H:%M:%S') AS time
FROM timed WHERE id IS NOT NULL
"""


SWIPE_LOG_SQL = _swipe_log_sql(_latest_lines_sql("swipes"))
HALL_SWEEPS_SQL = _swipe_log_sql(
    _latest_lines_sql(
        "hall_sweeps", "(FROM report_lines UNION ALL BY NAME FROM export_lines)"
    )
)

TARDY_SWIPES_SQL = f"""
WITH swipes AS (SELECT *, {_STUDENT_COLUMNS_SQL} FROM {_latest_lines_sql("tardy_swipes")}),
split AS (SELECT *, split_part(stamp, ' ', 1) AS date_text, split_part(stamp, ' ', 2) AS time_text FROM swipes),
typed AS (
    SELECT *, {integer(cell_by_header("Row_Number"))} AS row_number, {integer(cell_by_header("Textbox6"))} AS student_tardy_count,
           {us_date("date_text")} AS date, {clock_time("time_text")} AS time
    FROM split)
SELECT school_id, file_id, line_no, id, name, status, period, row_number, student_tardy_count, date, time
FROM typed
WHERE id IS NOT NULL AND row_number IS NOT NULL AND student_tardy_count IS NOT NULL
  AND {sound("date", "date_text")} AND {sound("time", "time_text")}
"""
