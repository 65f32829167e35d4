"""Load print-formatted reports of each student's days enrolled, present and absent."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.numbers import percentage, to_integer, to_number
from rollcall.functions.school import entry_id
from rollcall.functions.text import padded_pattern
from rollcall.loads.base import Load
from rollcall.operators.columns import cell, with_columns_evaluated_once, with_cells
from rollcall.operators.fields import NUMBER, Field, copy_text_columns, parse_fields
from rollcall.operators.sections import (
    Heading,
    Placement,
    SectionLayout,
    repair_sections,
)
from rollcall.schemas import parse_schema
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.csv_files import write_csv
from rollcall.sinks.modes import Append
from rollcall.workspace import Workspace

TITLE_LINES = 5
DAY_COUNT_COLUMNS = (
    "days_enrolled",
    "days_not_enrolled",
    "days_present",
    "days_excused",
    "days_not_excused",
)

# Each field's default cell index, and how to locate it on a page with shifted columns.
LAYOUT = SectionLayout(
    marker_at=6,
    marker="name",
    placements={
        "name": Placement(4, 6),
        "days_enrolled": Placement(10, Heading("enrolled")),
        "days_not_enrolled": Placement(12, Heading("enrolled", 1)),
        "days_present": Placement(13, Heading("present")),
        "days_excused": Placement(15, Heading("excused")),
        "days_not_excused": Placement(16, Heading("excused", 1)),
    },
)

# Cell indexes of the name and five day counts in each of the three legacy page layouts.
NARROW_PAGE_POSITIONS = (3, 9, 11, 12, 14, 15)
WIDE_PAGE_POSITIONS = (5, 16, 18, 21, 23, 24)
WIDEST_PAGE_POSITIONS = (5, 16, 18, 23, 25, 26)


def clean_day_counts(
    lines: DataFrame, work: Workspace, entry_suffix: int | None = None
) -> DataFrame:
    """Realign shifted sections and parse the lines that start with an eight-digit student ID."""
    repaired_df = repair_sections(lines, LAYOUT)
    students_df = repaired_df.filter(
        (F.col("line_no") > TITLE_LINES) & cell(0).rlike(padded_pattern("[0-9]{8}"))
    )
    day_counts = {name: to_number(F.col(name)) for name in DAY_COUNT_COLUMNS}
    parsed_df = students_df.withColumns(
        {
            "id": to_integer(cell(0)),
            "entry_id": entry_id(suffix=entry_suffix),
            **day_counts,
        }
    )
    return work.exports.with_week(parsed_df)


def clean_legacy_day_counts(lines: DataFrame, work: Workspace) -> DataFrame:
    """Detect each student line's page layout from its non-empty cells, parse it and add attendance rates."""
    students_df = with_cells(lines).filter(cell(0).rlike(r"\A[0-9]{1,18}\z"))
    page_values = (
        F.when(cell(3) != "", _extract_page_values(NARROW_PAGE_POSITIONS, "SY24"))
        .when(cell(21) != "", _extract_page_values(WIDE_PAGE_POSITIONS, "SY26"))
        .otherwise(_extract_page_values(WIDEST_PAGE_POSITIONS, "SY26"))
    )
    page = F.col("page")
    fields = {
        name: Field(page[name], NUMBER, required=True) for name in DAY_COUNT_COLUMNS
    }
    parsed_df = copy_text_columns(
        parse_fields(
            with_columns_evaluated_once(students_df, {"page": page_values}), **fields
        ),
        {"name": page["name"]},
    )
    present = F.col("days_present")
    enrolled = F.col("days_enrolled")
    derived_columns = {
        "id": to_integer(cell(0)),
        "sy": page["sy"],
        "att_percentage": percentage(present, enrolled),
        "excused_percentage": percentage(present + F.col("days_excused"), enrolled),
    }
    return work.exports.with_week(parsed_df.withColumns(derived_columns))


def _extract_page_values(positions: tuple[int, ...], school_year: str) -> Column:
    values = [
        cell(position).alias(name)
        for name, position in zip(("name", *DAY_COUNT_COLUMNS), positions, strict=True)
    ]
    return F.struct(*values, F.lit(school_year).alias("sy"))


_DAY_COUNT_DDL = ", ".join(f"{name} double" for name in DAY_COUNT_COLUMNS)

TOTAL_ATTENDANCE = Load(
    name="total_attendance",
    reports=("total_attendance",),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, entry_id bigint, week string, id bigint, name string, "
        + _DAY_COUNT_DDL
    ),
    clean=clean_day_counts,
    mode=Append(),
)

WEEKLY_ATTENDANCE = replace(
    TOTAL_ATTENDANCE,
    name="weekly_attendance",
    reports=("weekly_attendance",),
    clean=partial(clean_day_counts, entry_suffix=1),
)

LEGACY_ATTENDANCE = Load(
    name="legacy_attendance",
    reports=("legacy_total", "legacy_weekly"),
    schema=parse_schema(
        "school_id bigint, file_id bigint, line_no bigint, report_type string, id bigint, name string, "
        f"{_DAY_COUNT_DDL}, week string, sy string, att_percentage double, excused_percentage double"
    ),
    clean=clean_legacy_day_counts,
    mode=Append(),
)


def total_attendance_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each student's year-to-date day counts, realigning shifted sections first.

    On some pages, values appear under their headings instead of in their default cells. Titles,
    headers and footers are dropped, and non-numeric counts become null.
    """
    return TOTAL_ATTENDANCE.run(Workspace(spark, exports_dir, settings))


def weekly_attendance_load(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append each student's weekly day counts, realigning shifted sections first.

    Parsing is the same as for the year-to-date report. ``entry_id`` is the run date with the suffix 1.
    """
    return WEEKLY_ATTENDANCE.run(Workspace(spark, exports_dir, settings))


def legacy_attendance_export(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the legacy total and weekly reports, add attendance rates and export CSV partitioned by report type.

    A line is quarantined unless all five day counts are numeric. Rates are 0 when there are no enrolled days.
    """
    work = Workspace(spark, exports_dir, settings)
    attendance_df = LEGACY_ATTENDANCE.run(work)
    write_csv(
        attendance_df,
        work.output_folder("csv", LEGACY_ATTENDANCE.name),
        partition_by=["report_type"],
    )
    return attendance_df
