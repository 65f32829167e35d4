"""DuckDB reference queries for the grade reports."""

from rollcall.functions.forms_sql import latest
from rollcall.loads.academics_sql import ASSIGNMENT_COUNTS_SQL, GRADES_SQL

GRADE_CHANGES_SQL = f"""
WITH grades AS (
    SELECT * FROM ({GRADES_SQL}) WHERE course IS NOT NULL AND grade_percent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id, id, course, entry_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT later.school_id, later.id, later.course, later.entry_id, earlier.entry_id AS previous_entry_id,
       later.grade_percent, earlier.grade_percent AS previous_percent,
       later.grade_percent - earlier.grade_percent AS change,
       coalesce(later.letter_grade, '') = 'F' AND coalesce(earlier.letter_grade, '') <> 'F' AS newly_failing
FROM grades later ASOF JOIN grades earlier
  ON later.school_id = earlier.school_id AND later.id = earlier.id AND later.course = earlier.course
 AND later.entry_id > earlier.entry_id
"""

_SUM_COLUMNS = ("num_a", "num_b", "num_c", "num_d", "num_f", "num_blank", "num_grades")

TEACHER_GRADE_DISTRIBUTION_SQL = f"""
WITH assignments AS (
    SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM {latest(f"({ASSIGNMENT_COUNTS_SQL})", "entry_id")}),
sums AS (
    SELECT school_id, teacher, class, period, count(DISTINCT assignment) AS assignments,
           {", ".join(f"CAST(sum({name}) AS BIGINT) AS {name}" for name in _SUM_COLUMNS)}
    FROM assignments GROUP BY ALL)
SELECT *, coalesce(num_f / nullif(num_grades, 0), 0) AS failing_share,
       coalesce(num_blank / nullif(num_grades, 0), 0) AS blank_share
FROM sums
"""
