"""DuckDB SQL for the pivoted daily totals."""

from rollcall.functions.forms_sql import integer, lines_of, text
from rollcall.loads.daily_totals import TOTALS_HEADER
from rollcall.operators.headers_sql import (
    accepted_files_sql,
    cell_by_header,
    data_lines_sql,
)

_LINES_SQL = lines_of("daily_totals")

DAILY_TOTALS_PIVOT_SQL = f"""
WITH totals AS (
    SELECT school_id, file_id, {text(cell_by_header("YOG 2024"))} AS cohort, {cell_by_header("Code")} AS code,
           {integer(cell_by_header("Excused"))} AS excused, {integer(cell_by_header("Unexcused"))} AS unexcused
    FROM {data_lines_sql(accepted_files_sql(TOTALS_HEADER, _LINES_SQL), _LINES_SQL)}),
single AS (SELECT * FROM totals WHERE code <> '' QUALIFY count(*) OVER (PARTITION BY file_id, cohort, code) = 1)
SELECT school_id, file_id, cohort,
       max(excused) FILTER (code = 'A') AS a_excused, max(excused) FILTER (code = 'H') AS h_excused,
       max(excused) FILTER (code = 'T') AS t_excused, max(unexcused) FILTER (code = 'A') AS a_unexcused,
       max(unexcused) FILTER (code = 'H') AS h_unexcused, max(unexcused) FILTER (code = 'T') AS t_unexcused
FROM single GROUP BY school_id, file_id, cohort
"""
