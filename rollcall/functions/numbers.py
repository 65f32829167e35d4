"""Parse numbers, currency amounts, percentages and boolean flags from strings.

Every parser returns null for invalid input, with or without ANSI mode. They are stricter
than a cast, which would also accept ``1e3``, ``NaN`` or ``7d``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import (
    cast_if_matches,
    first_match,
    matches_any_word,
    trimmed,
)

INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# Matches a dollar amount as formatted on account statements, such as "$ 1,234.00".
DOLLARS_PATTERN = r"\$ ([0-9,]+\.[0-9]{2})"

# Accepted true and false values in flag columns.
TRUE_VALUES = ("y", "yes", "true", "t", "1")
FALSE_VALUES = ("n", "no", "false", "f", "0")


def to_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and up to 18 ASCII digits, which always fits in a bigint."""
    return cast_if_matches(text, INTEGER_PATTERN, "bigint")


def to_number(text: Column) -> Column:
    """Parse a double from an optional sign and ASCII digits with at most one decimal point."""
    return cast_if_matches(text, NUMBER_PATTERN, "double")


def to_flag(text: Column) -> Column:
    """Parse common yes/no values as booleans, ignoring case."""
    return F.when(matches_any_word(text, *TRUE_VALUES), True).when(
        matches_any_word(text, *FALSE_VALUES), False
    )


def dollars_in(text: Column) -> Column:
    """Extract the first dollar amount in the text as a double, removing thousands separators."""
    return F.translate(first_match(text, DOLLARS_PATTERN), ",", "").try_cast("double")


def without_parentheses(text: Column) -> Column:
    """Convert accounting notation to a signed numeric string: ``(1,012.50)`` becomes ``-1012.50``."""
    return F.translate(text, "(),", "-")


def without_percent_sign(text: Column) -> Column:
    """Trim the text and strip trailing percent signs."""
    return F.regexp_replace(trimmed(text), r"(?<!%)%++\z", "")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 when the denominator is 0."""
    return F.when(denominator == 0, 0.0).otherwise(F.try_divide(numerator, denominator))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or 0 when the denominator is 0."""
    return safe_ratio(numerator * 100, denominator)
