import csv
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from rollcall.functions import cells, dates, numbers, school, text
from tests.samples import make_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def gives(request, spark):
    """Return a helper that asserts an expression's output for each input, with ANSI mode on and off."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_outputs(column_fn, expected: dict, input_type: str = "string"):
        input_df = make_df(
            session, f"value {input_type}", [(value,) for value in expected]
        )
        outputs = [
            row[0] for row in input_df.select(column_fn(F.col("value"))).collect()
        ]
        assert dict(zip(expected, outputs, strict=True)) == expected

    return assert_outputs


def expect_nulls(*values):
    return dict.fromkeys([None, "", " \t", *values])


def test_text_functions_handle_unicode_whitespace(gives):
    whitespace = "".join(
        chr(code)
        for code in range(0x3100)
        if chr(code).isspace() and not 0x1C <= code <= 0x1F
    )
    assert whitespace == text.WHITESPACE
    gives(
        text.trimmed,
        {
            f"{whitespace}a b{whitespace}": "a b",
            "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        },
    )
    gives(text.is_blank, {None: True, "": True, whitespace: True, " x": False})
    gives(text.words, {None: [], " ": [], f"91.5{whitespace}A ": ["91.5", "A"]})


def test_parses_integers(gives):
    valid = {"7": 7, "+7": 7, "-007": -7, "\xa012\n": 12, "9" * 18: int("9" * 18)}
    gives(
        numbers.to_integer,
        valid
        | expect_nulls(
            "7.0", "1e3", "1,000", "1 2", "+", "9" * 19, "\N{THAI DIGIT ONE}"
        ),
    )


def test_parses_numbers(gives):
    valid = {"7": 7.0, "7.": 7.0, ".5": 0.5, "\t-1.25 ": -1.25}
    gives(
        numbers.to_number,
        valid
        | expect_nulls(".", "1.2.3", "1e3", "NaN", "Infinity", "7d", "0x10", "1,5"),
    )


def test_parses_boolean_flags(gives):
    gives(
        numbers.to_flag,
        {"Y": True, " TRUE\t": True, "1": True, "n": False, "No": False}
        | expect_nulls("maybe", "ye"),
    )


def test_currency_and_percentages(gives):
    gives(
        numbers.dollars_in,
        {"due: $ 1,234.50, was $ 9.00": 1234.5, "$ ,.50": 0.5}
        | expect_nulls("$12.50", "$ 12.5"),
    )
    gives(numbers.without_parentheses, {"(1,012.50)": "-1012.50", "7.00": "7.00"})
    gives(numbers.without_percent_sign, {" 12.5%% ": "12.5", "%5": "%5"})
    gives(
        lambda total: numbers.percentage(F.lit(1.0), total),
        {4.0: 25.0, 0.0: 0.0, None: None},
        "double",
    )


def test_parses_dates(gives):
    valid = {
        "1/9/49": date(2049, 1, 9),
        "01/09/50": date(1950, 1, 9),
        " 2/29/2024\xa0": date(2024, 2, 29),
    }
    gives(
        dates.to_us_date,
        valid
        | expect_nulls(
            "2/29/25", "13/1/25", "0/1/25", "1/1/025", "1/1/0000", "2025-01-01"
        ),
    )
    gives(
        dates.to_iso_date,
        {"2025-01-31 ": date(2025, 1, 31)}
        | expect_nulls("2025-1-31", "2025-02-30", "2025-01-31T"),
    )


def test_parses_time_of_day(gives):
    valid = {"9:5:7": "09:05:07", " 23:59:59": "23:59:59", "0:00:0": "00:00:00"}
    gives(
        dates.to_clock_time,
        valid | expect_nulls("24:00:00", "1:60:00", "11:30", "1:05:00 PM", "001:1:1"),
    )
    gives(dates.seconds_since_midnight, {"01:02:03": 3723})


def test_timestamps_preserve_wall_clock_time_in_dst_gap(gives):
    times = {
        "2026-03-08 02:30:00": "02:30:00",
        "3/8/2026 12:01:02 AM": "00:01:02",
        "3/8/2026 12:01:02 PM": "12:01:02",
    }
    gives(dates.stamp_time, times | {"3/8/2026 1:01:02 PM ": "13:01:02"})
    invalid = expect_nulls(
        "3/8/26 1:01:02 PM",
        "3/8/2026 0:01:02 AM",
        "2026-03-08 24:00:00",
        "2026-02-30 01:00:00",
    )
    gives(dates.stamp_date, dict.fromkeys(times, date(2026, 3, 8)) | invalid)
    gives(
        dates.utc_stamp,
        {datetime(2026, 3, 8, 2, 30, 5, 999_999, UTC): "2026-03-08_02-30-05"},
        "timestamp",
    )


def test_school_calendar(gives):
    years = {
        date(2025, 7, 31): "SY25",
        date(2025, 8, 1): "SY26",
        date(2008, 1, 1): "SY8",
        date(1999, 9, 1): "SY100",
    }
    gives(school.school_year, years | {None: None}, "date")
    gives(
        school.semester_of_date,
        {date(2025, 7, 31): "S2", date(2025, 8, 1): "S1", None: None},
        "date",
    )
    gives(
        lambda run_date: school.entry_id(run_date, suffix=1),
        {date(2025, 8, 22): 202508221},
        "date",
    )
    gives(
        lambda grade: school.graduation_year(grade, 2026),
        {8: None, 9: 2029, 12: 2026, 13: None},
        "bigint",
    )


def test_school_codes(gives):
    classes = {
        "MA1081R-012": "S1",
        "MA1082R": "S2",
        "MA1081N": "Other",
        "MA1083R": None,
        "MA1081": None,
    }
    gives(school.semester_of_class, classes)
    gives(school.term_of_course, {"HS2 Robotics": "S2", "HS": "", None: ""})
    gives(
        school.period_label,
        {"01": "01(Reg)", "09": "09", "Lu": "Lunch/Adv(Reg)", " 01": " 01"},
    )


def test_split_cells_matches_csv_module_for_all_short_lines(gives):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"\\', repeat=length)
    ]
    gives(cells.split_cells, {line: next(csv.reader([line]), []) for line in lines})


def test_count_cells_matches_csv_module(gives):
    lines = [
        "".join(characters)
        for length in range(9)
        for characters in product('a,"', repeat=length)
    ]
    gives(
        cells.count_cells, {line: len(next(csv.reader([line]), [])) for line in lines}
    )
    gives(cells.count_cells, {'"' + 'a,""' * 100_000 + '",b': 2})


def test_long_lines_do_not_cause_stack_overflow(gives):
    quotes, commas = 'a""' * 100_000, "," * 100_000
    gives(
        cells.split_cells,
        {
            f'"{quotes}",b': [quotes.replace('""', '"'), "b"],
            f'""{commas}': [""] * 100_001,
        },
    )
    gives(
        lambda line: cells.ends_inside_quotes(line, False),
        {f'{commas}"{quotes}': True, f'{commas}"{quotes}"': False},
    )
