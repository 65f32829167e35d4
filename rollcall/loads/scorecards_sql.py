"""DuckDB SQL for the scorecard table."""

from rollcall.functions.forms_sql import (
    WEEKS,
    cell,
    integer,
    lines_of,
    number,
    sound,
    text,
    trimmed,
)

SCORECARD_MEASURES_SQL = f"""
WITH bare AS (
    SELECT *, rtrim({trimmed(cell(2))}, '%') AS weight_text, rtrim({trimmed(cell(4))}, '%') AS percent_text
    FROM {lines_of("data_quality")} WHERE line_no > 1 AND array_to_string(cells, '') <> '')
SELECT school_id, file_id, {text(cell(0))} AS quality_area, {text(cell(1))} AS measure, weight, error_count,
       percent_error, {text(cell(5))} AS grade
FROM (SELECT *, {number("weight_text")} AS weight, {integer(cell(3))} AS error_count,
             {number("percent_text")} AS percent_error FROM bare)
WHERE {sound("weight", "weight_text")} AND {sound("error_count", cell(3))} AND {sound("percent_error", "percent_text")}
"""

SCORECARD_FILES_SQL = """
SELECT DISTINCT l.school_id, l.file_id, d.typed_totals
FROM report_lines l LEFT JOIN drop_files d ON d.file_id = l.file_id WHERE l.report_type = 'data_quality'
"""

DATA_QUALITY_SQL = f"""
WITH files AS ({SCORECARD_FILES_SQL}),
scores AS (
    SELECT * FROM ({SCORECARD_MEASURES_SQL})
    UNION ALL
    SELECT school_id, file_id, 'total', unnest(['totalErrors', 'totalPercentErrors']), NULL,
           typed_totals.error_count, typed_totals.percent_error, typed_totals.grade FROM files
    UNION ALL
    SELECT school_id, file_id, 'total', 'dataQualityGrade', NULL, NULL, NULL, typed_totals.grade FROM files)
SELECT * FROM scores LEFT JOIN {WEEKS} USING (file_id)
"""
