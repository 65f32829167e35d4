"""Parse CSV lines with a variable number of cells.

A double quote at the very start of a cell opens a quoted field, in which commas are literal and a
doubled quote is an escaped quote. Text after the closing quote is appended to the cell, an unclosed
field runs to the end of the line, and all other quotes and backslashes are literal. Regular expressions
are used because ``from_csv`` requires a fixed column count and handles malformed quoting differently.
The quantifiers are possessive, which avoids backtracking and stack overflows regardless of line length.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,]*+'
_CLOSED_CELL = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_UNCLOSED_QUOTE_LINE = rf'\A(?:{_CLOSED_CELL},)*+"{_QUOTED_TEXT}\z'

# Matches a whole quoted field. The quote precedes the start-of-cell lookbehind because a literal is faster to find.
_QUOTED_FIELD = rf'"(?<![^,]"){_QUOTED_TEXT}"?+'

# Matches an opening or escaped quote, the text after it, and the closing quote if it comes next.
_QUOTED_SEGMENT = r'(?:\A"|\G"("))([^"]*+)(?:"(?!"))?'


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Empty cells are ``""``; an empty line returns an empty array."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CELL})"), 1
    )
    return (
        F.when(line == "", F.array().cast("array<string>"))
        .when(line.contains('"'), F.transform(raw_cells, _unquote))
        .otherwise(F.split(line, ","))
    )


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'), F.regexp_replace(cell, _QUOTED_SEGMENT, "$1$2")
    ).otherwise(cell)


def count_cells(line: Column) -> Column:
    """Count the cells that :func:`split_cells` would return, at a fraction of the cost."""
    stripped_line = F.regexp_replace(line, _QUOTED_FIELD, "")
    return (
        F.octet_length(stripped_line)
        - F.octet_length(F.replace(stripped_line, F.lit(",")))
        + (line != "").cast("int")
    )


def ends_inside_quotes(line: Column, starts_inside_quotes: bool) -> Column:
    """Check whether the line ends inside a quoted field."""
    return (F.concat(F.lit('"'), line) if starts_inside_quotes else line).rlike(
        _UNCLOSED_QUOTE_LINE
    )


def compact_cells(cells: Column) -> Column:
    """Remove empty cells, shifting the rest left."""
    return F.array_remove(cells, "")


def has_content(cells: Column) -> Column:
    """Check whether any cell is non-empty."""
    return F.size(compact_cells(cells)) > 0


def drop_positions(cells: Column, positions: Collection[int]) -> Column:
    """Remove the cells at the given zero-based positions."""
    return F.filter(cells, lambda _, position: ~position.isin(*positions))


def positions_matching(cells: Column, pattern: str) -> Column:
    """Return the zero-based positions of cells containing a regex match, in ascending order."""
    return F.array_compact(
        F.transform(cells, lambda cell, position: F.when(cell.rlike(pattern), position))
    )


def non_empty_positions(cells: Column) -> Column:
    """Return the zero-based positions of non-empty cells, in ascending order."""
    return F.array_compact(
        F.transform(cells, lambda cell, position: F.when(cell != "", position))
    )
