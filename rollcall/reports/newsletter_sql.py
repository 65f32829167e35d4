"""DuckDB SQL for the newsletter's weekly metrics."""

from rollcall.loads.current_roster_sql import CURRENT_ROSTER_SQL
from rollcall.loads.marks_sql import HALF_DAY_SQL
from rollcall.loads.swipes_sql import HALL_SWEEPS_SQL, TARDY_SWIPES_SQL
from rollcall.reports.absences_sql import DATED_MARKS_SQL

_SOURCES = {
    "absent_days": f"FROM ({DATED_MARKS_SQL}) WHERE kind IN ('a', 'ae')",
    "half_days": HALF_DAY_SQL,
    "tardy_days": TARDY_SWIPES_SQL,
    "sweep_days": HALL_SWEEPS_SQL,
}
_DAYS_SQL = " UNION ".join(
    f"SELECT school_id, id, date, '{name}' AS figure FROM ({sql})"
    for name, sql in _SOURCES.items()
)

WEEKLY_FIGURES_SQL = f"""
SELECT school_id, yog, CAST(date_trunc('week', date) AS DATE) AS week_start,
       {", ".join(f"count(*) FILTER (figure = '{name}') AS {name}" for name in _SOURCES)},
       count(DISTINCT id) AS students
FROM ({_DAYS_SQL}) LEFT JOIN ({CURRENT_ROSTER_SQL}) USING (school_id, id)
WHERE id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
"""
