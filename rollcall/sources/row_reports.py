"""Parse the lines of single-header CSV reports into raw table rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.cells import count_cells
from rollcall.operators.columns import (
    cell,
    conform_to_schema,
    union_by_name,
    with_cells,
)
from rollcall.operators.fields import REJECTION
from rollcall.operators.lookups import anti_join, semi_join, lookup
from rollcall.operators.records import merge_multiline_records
from rollcall.schemas import FILE_KEY, QUARANTINE_SCHEMA, report_columns
from rollcall.session import materialize
from rollcall.sources.drop_folder import strip_byte_order_marks, normalize_line_endings


@dataclass(frozen=True)
class ExportFormat:
    """The column layout of a report as exported by its source system.

    Attributes:
        sources: The header name or zero-based index of each raw column, in order. Duplicate header
            names resolve to the first occurrence.
        optional: Header names that may be missing from a file.
        width: The exact number of header columns, for reports that are mapped by position only.
    """

    sources: tuple[str | int, ...]
    optional: tuple[str, ...] = ()
    width: int | None = None

    def positions(self) -> Column:
        """Return the index of each raw column in the header's ``cells``, with null for missing columns."""
        return F.array(
            *[
                (
                    F.lit(source)
                    if isinstance(source, int)
                    else F.nullifzero(F.array_position("cells", source)) - 1
                )
                for source in self.sources
            ]
        ).cast("array<int>")

    def refusal(self) -> Column:
        """Validate the header's ``cells`` and return the rejection reason, or null if the header is valid."""
        if self.width:
            actual_width = F.size("cells")
            return F.when(
                actual_width != self.width,
                F.format_string(
                    f"the header has %d cells, not {self.width}", actual_width
                ),
            )
        required = [
            source
            for source in self.sources
            if isinstance(source, str) and source not in self.optional
        ]
        missing = F.array_except(F.lit(required), "cells")
        return F.when(
            F.size(missing) > 0,
            F.concat(F.lit("the header lacks "), F.array_join(missing, ", ")),
        )


_BEHAVIOR_COLUMNS = (
    "date",
    "student_id",
    "student_name",
    "grade",
    "race",
    "ethnicity",
    "gender",
)

# Header names and column positions used by the source systems.
EXPORT_FORMATS = {
    "attendance_marks": ExportFormat(
        (
            "Student > Name",
            "Student > Student ID",
            "Date",
            "Code",
            "Master > Class",
            "Master > Description",
        )
        + ("Period", "Tardy?", "Absent?", "Student > YOG")
    ),
    "half_day_marks": ExportFormat(
        (
            "Date",
            "Student > Name",
            "Student > Grade",
            "Student ID",
            "Code",
            "Time",
            "Absent?",
            "Tardy?",
            "Excused?",
        )
        + ("PcntAbs", "Other"),
        optional=("Time", "Absent?", "Tardy?", "Other"),
    ),
    "roster_rows": ExportFormat(
        ("Name", "Student ID", "YOG", "Homeroom", "Grade", "Gender", "DOB"),
        optional=("Grade", "Gender", "DOB"),
    ),
    "schedule_rows": ExportFormat(
        (
            "LastName",
            "FirstName",
            "MiddleName",
            "Student ID",
            "SpecialEdStus",
            "Grade",
            "Homeroom",
            "Class",
        )
        + (
            "Description",
            "Name",
            "Schedule",
            "Inclusion?",
            "SecType",
            "Clssrm",
            "Total",
            "Max",
        ),
        optional=(
            "LastName",
            "FirstName",
            "MiddleName",
            "SpecialEdStus",
            "Grade",
            "Homeroom",
            "Inclusion?",
        )
        + ("SecType", "Clssrm", "Total", "Max"),
    ),
    "transcript_rows": ExportFormat(tuple(range(13)), width=22),
    "behavior_events": ExportFormat(
        _BEHAVIOR_COLUMNS
        + ("event_group", "event_type", "class", "teacher", "is_resolved", 12, 13)
    ),
    "behavior_referrals": ExportFormat(
        _BEHAVIOR_COLUMNS
        + (
            "name",
            "teacher_that_created",
            "teacher_that_resolved",
            "referral_comment",
            "is_resolved",
        )
        + ("is_resolved_comment", "referral_outcome_type_name")
    ),
    "medical_notes": ExportFormat(("School", "Notes", "name"), optional=("name",)),
    "mail_accounts": ExportFormat((0, 1, 2, 5, 7, 8, 18), width=40),
}


class RowReports:
    """Parser for complete CSV files. The first record is the header, and quoted fields may span lines.

    Attributes:
        files: One row per file with its lineage, plus a ``refusal`` reason if its header is invalid or missing.
    """

    def __init__(self, files: DataFrame, lines_df: DataFrame, reports: list[str]):
        def dispatch_by_report_type(
            build_expr: Callable[[ExportFormat], Column],
        ) -> Column:
            return F.coalesce(
                *[
                    F.when(
                        F.col("report_type") == name, build_expr(EXPORT_FORMATS[name])
                    )
                    for name in reports
                ]
            )

        is_requested_report = F.col("report_type").isin(reports)
        records_df = merge_multiline_records(
            strip_byte_order_marks(lines_df.filter(is_requested_report)),
            [*FILE_KEY, "report_type"],
        )
        # Normalizing line endings copies each record, so defer it until after filtering.
        self._records = records_df.filter(~F.col("line_text").isin("", "\r"))
        complete_records_df = self._records.filter(~F.col("unclosed")).select(
            "file_id", "line_no", "line_text"
        )
        requested_files_df = files.filter(is_requested_report).select(
            *FILE_KEY, "report_type"
        )
        headers_df = normalize_line_endings(
            _first_records(complete_records_df, requested_files_df)
        )

        file_headers_df = with_cells(
            lookup(requested_files_df, headers_df, ["file_id"])
        )
        rejection_reason = F.when(
            F.isnull("line_no"), "the file has no header"
        ).otherwise(dispatch_by_report_type(ExportFormat.refusal))
        header_exprs = {
            "refusal": rejection_reason,
            "positions": dispatch_by_report_type(ExportFormat.positions),
            "width": F.size("cells"),
        }
        self.files = materialize(
            file_headers_df.withColumns(header_exprs).drop("cells")
        )

    def rows(self, report_type: str) -> DataFrame:
        """Return the report's raw rows, filling missing trailing fields with null."""
        complete_records_df = self._data().filter(
            (F.col("report_type") == report_type) & ~F.col("unclosed")
        )
        records_df = with_cells(normalize_line_endings(complete_records_df))
        columns = [
            cell(F.get("positions", index)).alias(name)
            for index, name in enumerate(report_columns(report_type))
        ]
        return records_df.filter(F.size("cells") <= F.col("width")).select(
            *FILE_KEY, *columns
        )

    def problems(self) -> DataFrame:
        """Return quarantine rows for the input that :meth:`rows` excludes.

        This covers rejected files and records with an unclosed quote or more fields than the header.
        """
        file_rejections_df = self.files.withColumnRenamed("refusal", REJECTION)
        has_extra_cells = count_cells(F.col("line_text")) > F.col("width")
        malformed_df = normalize_line_endings(
            self._data().filter(F.col("unclosed") | has_extra_cells)
        )
        reason = F.when(
            F.col("unclosed"), "the file ends inside a quotation"
        ).otherwise("the record has more cells than the header")
        rejected_df = union_by_name(
            [file_rejections_df, malformed_df.withColumn(REJECTION, reason)]
        ).filter(F.col(REJECTION).isNotNull())
        return conform_to_schema(
            rejected_df.withColumnRenamed("line_text", "source_text"), QUARANTINE_SCHEMA
        )

    def _data(self) -> DataFrame:
        valid_files_df = self.files.filter(F.col("refusal").isNull())
        headers_df = valid_files_df.select(
            "file_id", "positions", "width", F.col("line_no").alias("header_line")
        )
        return lookup(
            self._records,
            headers_df,
            ["file_id"],
            "inner",
            F.col("line_no") > F.col("header_line"),
        )


def _first_records(records_df: DataFrame, files: DataFrame) -> DataFrame:
    """Return each file's first record. Only the few files with no record on line 1 need an aggregation."""
    first_line_df = materialize(records_df.filter(F.col("line_no") == 1))
    remaining_df = semi_join(
        records_df, anti_join(files, first_line_df, ["file_id"]), ["file_id"]
    )
    earliest_df = remaining_df.groupBy("file_id").agg(
        F.min("line_no"), F.min_by("line_text", "line_no")
    )
    return first_line_df.union(earliest_df)
