"""DuckDB reference query for the expected coverage of the published tables."""

from rollcall.loads.academics_sql import SCHEDULES_SQL
from rollcall.loads.marks_sql import ATTENDANCE_DETAIL_SQL
from rollcall.loads.students_sql import ALL_STUDENTS_SQL, ROSTER_SQL

_RAW_TABLES = ("attendance_marks", "roster_rows", "schedule_rows", "report_lines")
_TABLES = {
    "attendance.at_report": ATTENDANCE_DETAIL_SQL,
    "student_info.roster": ROSTER_SQL,
    "schedules.student_schedules": SCHEDULES_SQL,
    "student_info.all_students": ALL_STUDENTS_SQL,
}


def _coverage_sql(run_no: int, batch_filter: str) -> str:
    raw_ctes = ", ".join(
        f"{name} AS (FROM main.{name} WHERE {batch_filter})" for name in _RAW_TABLES
    )
    table_queries = [
        f"SELECT '{name}' AS table_name, school_id, id FROM ({sql})"
        for name, sql in _TABLES.items()
    ]
    return f"""(
WITH {raw_ctes}, published AS ({" UNION ALL ".join(table_queries)}),
marked AS (
    SELECT *, bool_or(table_name = 'student_info.roster') OVER (PARTITION BY school_id, id) AS listed FROM published)
SELECT {run_no} AS run_no, table_name, school_id, count(*) AS table_rows, count(DISTINCT id) AS students,
       count(DISTINCT id) FILTER (listed) AS on_roster
FROM marked GROUP BY ALL)"""


PUBLISHED_COVERAGE_SQL = (
    _coverage_sql(1, "run_date <= DATE '2025-12-31'")
    + " UNION ALL "
    + _coverage_sql(2, "true")
)
