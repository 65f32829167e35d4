"""String column helpers for whitespace, empty values and value mapping."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparisons that ignore case and surrounding whitespace."""
    return F.lower(trimmed(text))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return F.nullif(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or whitespace-only. Never returns null."""
    return text.isNull() | text.rlike(rf"\A{WHITESPACE_PATTERN}*+\z")


def padded_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire value, allowing surrounding whitespace."""
    return rf"\A{WHITESPACE_PATTERN}*+(?:{pattern}){WHITESPACE_PATTERN}*+\z"


def cast_if_matches(text: Column, pattern: str, type_name: str) -> Column:
    """Cast text that fully matches the pattern, ignoring surrounding whitespace; otherwise return null."""
    # Casting already handles ASCII padding, and trimming first would double the cost.
    value = F.coalesce(text.try_cast(type_name), trimmed(text).try_cast(type_name))
    return F.when(text.rlike(padded_pattern(pattern)), value)


def matches_any_word(text: Column, *words: str) -> Column:
    """Check whether trimmed text equals any of the given plain words, ignoring case. Never returns null."""
    return text.isNotNull() & text.rlike("(?i)" + padded_pattern("|".join(words)))


def words(text: Column) -> Column:
    """Split text on whitespace, returning an empty array for blank text."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(f"[^{WHITESPACE_PATTERN}]+"), 0
    )


def first_match(text: Column, pattern: str) -> Column:
    """Extract capture group 1 of the first match, or null if there is no match or the group is empty."""
    return empty_as_null(F.regexp_extract(text, pattern, 1))


def coalesce_blank(text: Column, fallback: Column) -> Column:
    """Replace blank text with the fallback value."""
    return F.when(is_blank(text), fallback).otherwise(text)


def extract_after_prefix(text: Column, prefix: str) -> Column:
    """Return the trimmed text after the prefix, or null if the prefix is missing or the remainder is blank."""
    remainder = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(text.startswith(prefix), empty_as_null(trimmed(remainder)))


def map_or_null(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the key in the mapping, returning null for unmapped keys."""
    return F.coalesce(
        *[F.when(key == map_key, value) for map_key, value in mapping.items()]
    )


def map_or_keep(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the key in the mapping, leaving unmapped keys unchanged."""
    return F.coalesce(map_or_null(key, mapping), key)
