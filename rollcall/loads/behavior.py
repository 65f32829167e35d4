"""Load behavior events and office referrals. Free-text comments are never copied to the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.school import graduation_year
from rollcall.loads.base import Load
from rollcall.operators.fields import (
    INTEGER,
    ISO_DATE,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import OverwriteSchool
from rollcall.workspace import Workspace

_SHARED_TEXT_COLUMNS = {
    "name": "student_name",
    "race": "race",
    "ethnicity": "ethnicity",
    "gender": "gender",
    "is_resolved": "is_resolved",
}
EVENT_TEXT_COLUMNS = {
    **_SHARED_TEXT_COLUMNS,
    "event_group": "event_group",
    "event_type": "event_type",
    "class": "class_title",
    "teacher": "teacher_name",
}
REFERRAL_TEXT_COLUMNS = {
    **_SHARED_TEXT_COLUMNS,
    "type": "referral_name",
    "teacher": "teacher_that_created",
    "resolved_by": "teacher_that_resolved",
}


def clean_events(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse the positive and negative behavior events recorded by teachers."""
    return copy_text_columns(
        _parse_student_and_date(rows, "event_date", work.settings), EVENT_TEXT_COLUMNS
    )


def clean_referrals(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse office referrals into typed columns."""
    return copy_text_columns(
        _parse_student_and_date(rows, "referral_date", work.settings),
        REFERRAL_TEXT_COLUMNS,
    )


def _parse_student_and_date(
    rows: DataFrame, date_column: str, settings: Settings
) -> DataFrame:
    parsed_df = parse_fields(
        rows,
        date=Field(date_column, ISO_DATE),
        id=Field("student_id", INTEGER),
        grade=Field("grade_level", INTEGER),
    )
    return parsed_df.withColumn(
        "yog", graduation_year(F.col("grade"), settings.behavior_senior_year)
    )


_STUDENT_DDL = "school_id bigint, date date, id bigint, name string, grade bigint, race string, ethnicity string, gender string"

BEHAVIOR_EVENTS = Load(
    name="behavior_events",
    reports=("behavior_events",),
    schema=parse_schema(
        f"{_STUDENT_DDL}, event_group string, event_type string, class string, teacher string, "
        "is_resolved string, yog bigint"
    ),
    clean=clean_events,
    mode=OverwriteSchool(),
    columns=("event_date", "student_id", "grade_level", *EVENT_TEXT_COLUMNS.values()),
)

BEHAVIOR_REFERRALS = Load(
    name="behavior_referrals",
    reports=("behavior_referrals",),
    schema=parse_schema(
        f"{_STUDENT_DDL}, type string, teacher string, is_resolved string, resolved_by string, yog bigint"
    ),
    clean=clean_referrals,
    mode=OverwriteSchool(),
    columns=(
        "referral_date",
        "student_id",
        "grade_level",
        *REFERRAL_TEXT_COLUMNS.values(),
    ),
)


def behavior_events_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's behavior events with its latest export, excluding points and comments."""
    return BEHAVIOR_EVENTS.run(Workspace(spark, exports_dir, settings))


def behavior_referrals_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's office referrals with its latest export, excluding comments and outcomes."""
    return BEHAVIOR_REFERRALS.run(Workspace(spark, exports_dir, settings))
