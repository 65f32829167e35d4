"""Parse reports by header name, since column order varies between files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.cells import compact_cells
from rollcall.operators.columns import cell, with_cells
from rollcall.operators.lookups import lookup


@dataclass(frozen=True)
class Header:
    """A report header's physical line number and required column names."""

    line_no: int
    names: tuple[str, ...]

    def missing(self, cells: Column) -> Column:
        """Return the required column names missing from ``cells``, in declared order."""
        return F.array_except(F.lit(list(self.names)), cells)

    def unexpected(self, cells: Column) -> Column:
        """Return non-empty cells that are not required names, preserving file order and duplicates."""
        return F.filter(compact_cells(cells), lambda name: ~name.isin(*self.names))

    def cell(self, name: str) -> Column:
        """Return the named column's value for a line from :func:`extract_data_lines`."""
        return cell(F.get("positions", self.names.index(name)))


def extract_header_cells(lines: DataFrame, line_no: Column | int) -> DataFrame:
    """Return one row per file with its header ``cells``, empty if the file ends before the header."""
    is_header = F.col("line_no") == line_no
    header_text = F.coalesce(F.max(F.when(is_header, F.col("line_text"))), F.lit(""))
    header_or_first_lines = lines.filter(is_header | (F.col("line_no") == 1))
    lines_by_file = header_or_first_lines.groupBy(
        "file_id", "school_id", "run_date", "report_type"
    )
    return with_cells(lines_by_file.agg(header_text.alias("line_text")))


def validate_headers(lines: DataFrame, header: Header) -> DataFrame:
    """Return one row per file with the required columns' ``positions``, and a ``refusal`` if any are missing."""
    cells = F.col("cells")
    missing = header.missing(cells)
    rejection_reason = F.when(
        F.size(missing) > 0,
        F.concat(F.lit("the header lacks "), F.array_join(missing, ", ")),
    )
    positions = F.transform(
        F.lit(list(header.names)),
        lambda name: (F.array_position(cells, name) - 1).cast("int"),
    )
    return extract_header_cells(lines, header.line_no).select(
        "file_id",
        "school_id",
        "run_date",
        rejection_reason.alias("refusal"),
        positions.alias("positions"),
    )


def extract_data_lines(lines: DataFrame, files: DataFrame, header: Header) -> DataFrame:
    """Return the data lines of files accepted by :func:`validate_headers`, split into cells."""
    accepted_files = files.filter(F.col("refusal").isNull()).select(
        "file_id", "positions"
    )
    return with_cells(
        lookup(
            lines.filter(F.col("line_no") > header.line_no),
            accepted_files,
            ["file_id"],
            "inner",
        )
    )
