"""Parse dates and times of day from strings.

Invalid values return null. All functions are independent of the session time zone: times are kept as
``HH:MM:SS`` strings and never cast to timestamps, where a daylight-saving gap could shift them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import cast_if_matches, padded_pattern, trimmed

SECONDS_PER_DAY = 86_400

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_MONTH_AND_DAY = "([0-9]{1,2})/([0-9]{1,2})"
_TIME_OF_DAY = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_TIMESTAMP_24H = padded_pattern(
    f"({_ISO_DATE}) ((?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])"
)
_TIMESTAMP_12H = padded_pattern(
    f"{_MONTH_AND_DAY}/({_YEAR}) (0?[1-9]|1[0-2])(:[0-5][0-9]:[0-5][0-9]) [AP]M"
)

# Maps each year pattern to the century prefix it needs: 00 to 49 become 20yy, 50 to 99 become 19yy.
_CENTURY_PREFIXES = {"[0-4][0-9]": "20", _YEAR: "", "[5-9][0-9]": "19"}


def to_us_date(text: Column) -> Column:
    """Parse a month/day/year date with a two- or four-digit year."""

    def to_iso_string(year_pattern: str, century_prefix: str) -> Column:
        pattern = padded_pattern(f"{_MONTH_AND_DAY}/({year_pattern})")
        return F.when(
            text.rlike(pattern),
            F.regexp_replace(text, pattern, f"{century_prefix}$3-$1-$2"),
        )

    return F.coalesce(
        *[to_iso_string(*entry) for entry in _CENTURY_PREFIXES.items()]
    ).try_cast("date")


def to_iso_date(text: Column) -> Column:
    """Parse a date in YYYY-MM-DD format."""
    return cast_if_matches(text, _ISO_DATE, "date")


def to_clock_time(text: Column) -> Column:
    """Normalize a 24-hour time to two digits per field: ``9:5:7`` becomes ``09:05:07``."""
    zero_padded = F.regexp_replace(trimmed(text), r"\b([0-9])\b", "0$1")
    return F.when(text.rlike(padded_pattern(_TIME_OF_DAY)), zero_padded)


def seconds_since_midnight(time: Column) -> Column:
    """Convert an ``HH:MM:SS`` time to seconds since midnight."""
    hour, minute, second = (
        F.substring(time, start, 2).cast("int") for start in (1, 4, 7)
    )
    return hour * 3600 + minute * 60 + second


def stamp_date(text: Column) -> Column:
    """Extract the date from ``YYYY-MM-DD HH:MM:SS`` or ``M/D/YYYY H:MM:SS AM``, if both date and time are valid."""
    extracted_date = F.regexp_extract(text, _TIMESTAMP_24H, 1)
    converted_date = F.regexp_replace(text, _TIMESTAMP_12H, "$3-$1-$2")
    return (
        F.when(text.rlike(_TIMESTAMP_24H), extracted_date)
        .when(text.rlike(_TIMESTAMP_12H), converted_date)
        .try_cast("date")
    )


def stamp_time(text: Column) -> Column:
    """Extract the 24-hour time from a timestamp string in either format supported by :func:`stamp_date`."""
    hour = F.regexp_extract(text, _TIMESTAMP_12H, 4).try_cast("int") % 12
    hour += F.when(text.contains("PM"), 12).otherwise(0)
    converted_time = F.concat(
        F.lpad(hour.cast("string"), 2, "0"), F.regexp_extract(text, _TIMESTAMP_12H, 5)
    )
    extracted_time = F.regexp_extract(text, _TIMESTAMP_24H, 2)
    return F.when(text.rlike(_TIMESTAMP_24H), extracted_time).when(
        text.rlike(_TIMESTAMP_12H), converted_time
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def utc_stamp(instant: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD_HH-MM-SS`` in UTC, for use in file names."""
    second_of_day = F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY))
    time_parts = (
        F.floor(second_of_day / 3600),
        F.floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return F.concat(
        utc_date(instant).cast("string"),
        F.format_string("_%02d-%02d-%02d", *time_parts),
    )
