"""DuckDB reference queries for the audit views of individual layout repairs."""

from rollcall.functions.forms_sql import (
    blank,
    cell,
    lines_of,
    lines_where,
    text,
    trimmed,
)
from rollcall.loads.day_counts_sql import sectioned_lines

DROP_EMPTY_COLUMNS_SQL = f"""
WITH split AS {lines_where("report_type <> 'nested_export'")},
kept AS (
    SELECT file_id, list(DISTINCT CAST(place AS INTEGER) ORDER BY CAST(place AS INTEGER)) AS positions
    FROM (SELECT file_id, unnest(cells) AS value, unnest(range(len(cells))) AS place FROM split)
    WHERE value <> '' GROUP BY ALL)
SELECT file_id, line_no, positions, list_transform(positions, lambda place: coalesce(cells[place + 1], '')) AS cells
FROM split JOIN kept USING (file_id) WHERE array_to_string(split.cells, '') <> ''
"""

COMPACT_CELLS_SQL = f"""
WITH cleared AS (
    SELECT file_id, line_no,
           list_transform(cells, lambda value, place:
               CASE WHEN place - 1 IN (1, 2, 3, 5, 6, 7, 8, 9, 11, 14) THEN '' ELSE {trimmed("value")} END) AS kept
    FROM {lines_of("total_attendance", "weekly_attendance")} WHERE line_no >= 6)
SELECT file_id, line_no, list_filter(kept, lambda value: value <> '') AS cells
FROM cleared WHERE array_to_string(kept, '') <> ''
"""

ATTENDANCE_SECTIONS_SQL = f"""
WITH named AS (
    SELECT *, bool_and({cell(6)} <> '') OVER (PARTITION BY file_id, header_line ORDER BY line_no) AS unbroken
    FROM {sectioned_lines("total_attendance", "weekly_attendance")} WHERE header_line IS NOT NULL)
SELECT file_id, header_line, enrolled_at, not_enrolled_at, present_at, excused_at, not_excused_at,
       count(*) - 1 AS section_lines, count(*) FILTER (unbroken) - 1 AS name_lines
FROM named GROUP BY ALL
"""

FIRST_RUN_SHIFT_SQL = f"""
WITH grades AS (SELECT *, NOT {blank(cell(10))} AS overflows FROM {lines_of("grades")}),
started AS (SELECT *, min(line_no) FILTER (overflows) OVER (PARTITION BY file_id) AS run_start FROM grades),
ended AS (
    SELECT *, min(line_no) FILTER (NOT overflows AND line_no > run_start) OVER (PARTITION BY file_id) AS run_end
    FROM started)
SELECT file_id, line_no, coalesce(line_no >= run_start, false) AND coalesce(line_no < run_end, true) AS shifted,
       {text(f"if(shifted, {cell(10)}, {cell(9)})")} AS grade_text,
       {text(f"if(shifted, '', {cell(10)})")} AS overflow_text
FROM ended
"""
