"""Load absence and tardy marks. Exports overlap, so each one overwrites the date range it covers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import to_integer
from rollcall.functions.school import (
    entry_id,
    graduation_year,
    school_year,
    semester_of_date,
)
from rollcall.loads.base import Load
from rollcall.operators.fields import (
    FLAG,
    INTEGER,
    NUMBER,
    US_DATE,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import OverwriteDateRange
from rollcall.workspace import Workspace

MARK_FIELDS = {"id": Field("student_id", INTEGER), "date": Field("mark_date", US_DATE)}
MARK_TEXT_COLUMNS = {
    "name": "student_name",
    "code": "mark_code",
    "course": "class_code",
    "class": "class_title",
    "period": "class_period",
}

HALF_DAY_FIELDS = {
    "id": Field("student_id", INTEGER, required=True),
    "date": Field("mark_date", US_DATE),
    "percent_abs": Field("pcnt_abs", NUMBER),
    "excused": Field("excused_flag", FLAG),
}
HALF_DAY_TEXT_COLUMNS = {"name": "student_name", "code": "mark_code"}


def clean_marks(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse per-class attendance marks and add the entry ID, school year and semester."""
    marks_df = copy_text_columns(parse_fields(rows, **MARK_FIELDS), MARK_TEXT_COLUMNS)
    date = F.col("date")
    return marks_df.withColumns(
        {
            "entry_id": entry_id(),
            "sy": school_year(date),
            "semester": semester_of_date(date),
        }
    )


def clean_half_days(rows: DataFrame, work: Workspace) -> DataFrame:
    """Parse partial-day absences and derive the graduation year from the grade level."""
    marks_df = copy_text_columns(
        parse_fields(rows, **HALF_DAY_FIELDS), HALF_DAY_TEXT_COLUMNS
    )
    yog = graduation_year(to_integer(F.col("grade_level")), work.settings.senior_year)
    return work.exports.with_week(
        marks_df.withColumns({"entry_id": entry_id(), "yog": yog})
    )


ATTENDANCE_DETAIL = Load(
    name="attendance_detail",
    reports=("attendance_marks",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, name string, id bigint, date date, code string, course string, "
        "class string, period string, sy string, semester string"
    ),
    clean=clean_marks,
    mode=OverwriteDateRange(),
    columns=("student_id", "mark_date", *MARK_TEXT_COLUMNS.values()),
)

HALF_DAY = Load(
    name="half_day",
    reports=("half_day_marks",),
    schema=parse_schema(
        "school_id bigint, entry_id bigint, week string, date date, name string, id bigint, yog bigint, "
        "code string, excused boolean, percent_abs double"
    ),
    clean=clean_half_days,
    mode=OverwriteDateRange(),
    columns=(
        "student_id",
        "mark_date",
        "pcnt_abs",
        "excused_flag",
        "grade_level",
        *HALF_DAY_TEXT_COLUMNS.values(),
    ),
)


def attendance_detail_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load per-class absences and tardies, with school year and semester.

    Marks can be entered late, excused or withdrawn, so a batch overwrites all of its school's rows from
    its earliest to its latest date. Rows with an unparseable ID or date are quarantined.
    """
    return ATTENDANCE_DETAIL.run(Workspace(spark, exports_dir, settings))


def half_day_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load partial-day absences, with each batch overwriting the date range it covers.

    Rows with a missing ID or an unparseable date, absence percentage or excused flag are quarantined.
    """
    return HALF_DAY.run(Workspace(spark, exports_dir, settings))
