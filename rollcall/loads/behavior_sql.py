"""DuckDB SQL for the behavior tables."""

from rollcall.functions.forms_sql import filled, integer, iso_date, latest, sound, text
from rollcall.schemas import report_columns


def _behavior_sql(table: str, date_column: str, extra_columns: dict[str, str]) -> str:
    return f"""
SELECT school_id, date, id, {text("student_name")} AS name, grade, {text("race")} AS race,
       {text("ethnicity")} AS ethnicity, {text("gender")} AS gender,
       {", ".join(f"{text(source)} AS {name}" for name, source in extra_columns.items())},
       CAST(CASE grade WHEN 9 THEN 2027 WHEN 10 THEN 2026 WHEN 11 THEN 2025 WHEN 12 THEN 2024 END AS BIGINT) AS yog
FROM (SELECT *, {iso_date(date_column)} AS date, {integer("student_id")} AS id, {integer("grade_level")} AS grade
      FROM {latest(table)})
WHERE {filled(report_columns(table))}
  AND {sound("date", date_column)} AND {sound("id", "student_id")} AND {sound("grade", "grade_level")}
"""


BEHAVIOR_EVENTS_SQL = _behavior_sql(
    "behavior_events",
    "event_date",
    {
        "event_group": "event_group",
        "event_type": "event_type",
        "class": "class_title",
        "teacher": "teacher_name",
        "is_resolved": "is_resolved",
    },
)

BEHAVIOR_REFERRALS_SQL = _behavior_sql(
    "behavior_referrals",
    "referral_date",
    {
        "type": "referral_name",
        "teacher": "teacher_that_created",
        "is_resolved": "is_resolved",
        "resolved_by": "teacher_that_resolved",
    },
)
