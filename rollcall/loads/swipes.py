"""Loads for card-reader exports. Each export is a year-to-date snapshot, so it overwrites its school's rows."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import stamp_date, stamp_time
from rollcall.functions.school import entry_id
from rollcall.functions.text import trimmed
from rollcall.loads.base import Load
from rollcall.operators.columns import with_columns_evaluated_once
from rollcall.operators.fields import (
    CLOCK_TIME,
    INTEGER,
    US_DATE,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.operators.headers import Header
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.modes import OverwriteSchool
from rollcall.workspace import Workspace

# Header shared by all card-reader exports, after three title lines. Textbox6 is a tardy count.
SWIPE_HEADER = Header(
    4,
    (
        "Swipe_Time",
        "Student_ID",
        "Division",
        "Student_Name",
        "Status",
        "Period_Cause",
        "Row_Number",
        "Textbox6",
    ),
)
SWIPE_TEXT_COLUMNS = {
    "name": "Student_Name",
    "status": "Status",
    "period": "Period_Cause",
}


def clean_swipes(lines: DataFrame, work: Workspace) -> DataFrame:
    """Split the timestamp into date and 24-hour time. Swipes with an invalid timestamp are kept with a null date."""
    timestamp = SWIPE_HEADER.cell("Swipe_Time")
    swipes = with_columns_evaluated_once(
        _parse_swipes(lines), {"date": stamp_date(timestamp)}
    )
    return swipes.withColumns(
        {
            "entry_id": entry_id(),
            "time": F.when(F.col("date").isNotNull(), stamp_time(timestamp)),
        }
    )


def clean_tardy_swipes(lines: DataFrame, work: Workspace) -> DataFrame:
    """Parse the legacy export, using only the first two tokens of the timestamp: date and time."""
    timestamp_parts = F.split(trimmed(SWIPE_HEADER.cell("Swipe_Time")), " ")
    return _parse_swipes(
        with_columns_evaluated_once(lines, {"pieces": timestamp_parts}),
        row_number=Field(SWIPE_HEADER.cell("Row_Number"), INTEGER, required=True),
        student_tardy_count=Field(
            SWIPE_HEADER.cell("Textbox6"), INTEGER, required=True
        ),
        date=Field(F.get("pieces", 0), US_DATE),
        time=Field(F.get("pieces", 1), CLOCK_TIME),
    )


def _parse_swipes(lines: DataFrame, **fields: Field) -> DataFrame:
    parsed_df = parse_fields(
        lines,
        id=Field(SWIPE_HEADER.cell("Student_ID"), INTEGER, required=True),
        **fields
    )
    return copy_text_columns(
        parsed_df,
        {
            name: SWIPE_HEADER.cell(header)
            for name, header in SWIPE_TEXT_COLUMNS.items()
        },
    )


SWIPE_LOG = Load(
    name="swipe_log",
    reports=("swipes",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, entry_id bigint, id bigint, name string, status string, "
        "period string, date date, time string"
    ),
    clean=clean_swipes,
    mode=OverwriteSchool(),
    header=SWIPE_HEADER,
)

HALL_SWEEPS = replace(
    SWIPE_LOG, name="hall_sweeps", reports=("hall_sweeps",), also_in="export_lines"
)

TARDY_SWIPES = Load(
    name="tardy_swipes",
    reports=("tardy_swipes",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, id bigint, name string, status string, period string, "
        "row_number bigint, student_tardy_count bigint, date date, time string"
    ),
    clean=clean_tardy_swipes,
    mode=OverwriteSchool(),
    header=SWIPE_HEADER,
)


def swipe_log_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's card swipes with its latest export that has a complete header.

    A file with a missing column is rejected and overwrites nothing. A line without an id is quarantined.
    """
    return SWIPE_LOG.run(Workspace(spark, exports_dir, settings))


def tardy_swipes_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's tardy swipes, including their row numbers and running tardy counts.

    This legacy export is validated more strictly than the swipe log: a line is quarantined unless all three
    integer fields are present and the date and time are valid or blank. AM and PM are ignored.
    """
    return TARDY_SWIPES.run(Workspace(spark, exports_dir, settings))


def hall_sweeps_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite each school's list of students found in the halls during class.

    The ``hall_sweeps`` report type comes from the card readers and is parsed like the swipe log, regardless of
    a line's status. Its files may be in ``report_lines`` or, from a second drop folder, in ``export_lines``.
    """
    return HALL_SWEEPS.run(Workspace(spark, exports_dir, settings))
