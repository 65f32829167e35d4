"""Column expressions for the school calendar and student information system codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import matches_any_word, map_or_keep, map_or_null

# July is the last month of a school year.
SCHOOL_YEAR_END_MONTH = 7

# Maps the semester digit in class codes and course names to a semester label.
SEMESTER_DIGITS = {"1": "S1", "2": "S2"}

# Maps period abbreviations in the assignment report to the labels used in schedules.
PERIOD_LABELS = {
    "01": "01(Reg)",
    "02": "02(Reg)",
    "03": "03(Reg)",
    "04": "04(Reg)",
    "05": "05(Reg)",
    "06": "06(Reg)",
    "07": "07(Reg)",
    "08": "08(Reg)",
    "Lu": "Lunch/Adv(Reg)",
    "Ad": "Adv/Lunch(Reg)",
}


def entry_id(run_date: Column | str = "run_date", suffix: int | None = None) -> Column:
    """Build a load ID from the run date as a YYYYMMDD integer, with an optional suffix digit."""
    date_key = (
        F.year(run_date) * 10_000 + F.month(run_date) * 100 + F.day(run_date)
    ).cast("bigint")
    return date_key if suffix is None else date_key * 10 + suffix


def school_year(day: Column) -> Column:
    """Return ``SY`` followed by the year's last two digits (unpadded), incremented from August onward."""
    year_number = F.year(day) % 100 + (F.month(day) > SCHOOL_YEAR_END_MONTH).cast("int")
    return F.concat(F.lit("SY"), year_number.cast("string"))


def semester_of_date(day: Column) -> Column:
    """Return ``S1`` for August through December and ``S2`` for January through July."""
    return F.when(F.month(day) > SCHOOL_YEAR_END_MONTH, "S1").when(
        day.isNotNull(), "S2"
    )


def semester_of_class(class_code: Column) -> Column:
    """Parse the semester from a class code's sixth character, or return ``Other`` for non-credit classes."""
    credit_flag = F.substring(class_code, 7, 1)
    semester = map_or_null(F.substring(class_code, 6, 1), SEMESTER_DIGITS)
    return F.when(credit_flag == "N", "Other").when(credit_flag != "", semester)


def term_of_course(course_name: Column) -> Column:
    """Parse the semester from a course name's third character, defaulting to an empty string."""
    return F.coalesce(
        map_or_null(F.substring(course_name, 3, 1), SEMESTER_DIGITS), F.lit("")
    )


def graduation_year(grade: Column, senior_year: int) -> Column:
    """Return the expected graduation year for grades 9 through 12, or null for any other grade."""
    return F.when(grade.between(9, 12), senior_year + 12 - grade)


def period_label(period: Column) -> Column:
    """Map a period abbreviation to its schedule label, leaving unknown values unchanged."""
    return map_or_keep(period, PERIOD_LABELS)


def is_absence(code: Column) -> Column:
    """Check whether an attendance code is an excused or unexcused absence."""
    return matches_any_word(code, "A", "AE")


def is_tardy(code: Column) -> Column:
    """Check whether an attendance code is an excused or unexcused tardy."""
    return matches_any_word(code, "T", "TE")
