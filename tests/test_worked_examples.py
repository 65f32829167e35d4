"""Test jobs on small inputs against hand-computed results. All schools and students are synthetic."""

from collections.abc import Callable
from datetime import date

import pytest

from rollcall.jobs import JOBS
from tests.compare import assert_same_rows
from tests.samples import SampleExports, build_csv_line
from tests.together import run_checks_concurrently

SWIPE_HEADER_LINES = [
    "Title",
    "",
    "",
    "Swipe_Time,Student_ID,Division,Student_Name,Status,Period_Cause,Row_Number,Textbox6",
]
TITLE_LINES = ["Title"] * 5

# Maps each job name to a function that writes the job's input and returns the expected rows.
EXAMPLES: dict[str, Callable[[SampleExports], list[tuple]]] = {}


def example(function: Callable[[SampleExports], list[tuple]]) -> None:
    EXAMPLES[function.__name__] = function


def rows(columns: str, *values) -> list[dict]:
    return [
        dict(
            zip(columns.split(), row if isinstance(row, tuple) else [row], strict=True)
        )
        for row in values
    ]


def september_date(day: int) -> date:
    return date(2025, 9, day)


def build_swipe_lines(*entries: tuple[str, int, str]) -> list[str]:
    return [
        *SWIPE_HEADER_LINES,
        *[
            f"{day} 08:00:00,{student_id},,,{status}"
            for day, student_id, status in entries
        ],
    ]


@example
def newsletter_run(exports):
    exports.drop("attendance_marks", "2025-09-06", rows("student_id", "1", "1", "x"))
    exports.drop(
        "total_attendance", "2025-09-06", [*TITLE_LINES, "12345678"], school_id=2
    )
    exports.drop("tardy_swipes", "2025-09-06", ["no header"], school_id=2)
    jobs = [
        "attendance_detail",
        "half_day",
        "total_attendance",
        "weekly_attendance",
        "hall_sweeps",
        "tardy_swipes",
    ]
    outcomes = {
        (1, 1): ("loaded", 2),
        (2, 3): ("loaded", 1),
        (1, 5): ("skipped", None),
        (2, 5): ("skipped", None),
    }
    steps = [
        (school_id, step, f"{job}_load")
        for school_id in (1, 2)
        for step, job in enumerate(jobs, start=1)
    ]
    return [(*step, *outcomes.get(step[:2], ("empty", 0))) for step in steps]


@example
def daily_attendance_run(exports):
    columns = "student_id mark_date"
    exports.drop(
        "attendance_marks",
        "2025-09-06",
        rows(columns, ("1", "9/1/25"), ("1", "9/3/25"), ("1", None)),
    )
    exports.drop("attendance_marks", "2026-01-31", rows(columns, ("x", "9/1/25")))
    exports.drop(
        "attendance_marks",
        "2026-02-01",
        rows(columns, ("1", "9/2/25"), ("1", "9/4/25")),
    )
    exports.drop(
        "half_day_marks",
        "2026-02-01",
        rows(columns, ("1", None), ("1", None)),
        school_id=2,
    )
    return [
        (1, "attendance_detail_load", 1, 2, 3, september_date(1), september_date(3)),
        (2, "attendance_detail_load", 1, 1, 4, september_date(1), september_date(4)),
        (1, "half_day_load", 2, 0, 0, None, None),
        (2, "half_day_load", 2, 1, 2, None, None),
    ]


@example
def append_restart_once(exports):
    for _ in range(2):
        exports.drop(
            "roster_rows", "2025-09-01", rows("student_id", "1", "1", "x", None)
        )
    exports.drop("roster_rows", "2026-03-01", rows("student_id", ""))
    return [(1, september_date(1), 2, 4, 2), (1, date(2026, 3, 1), 1, 0, 0)]


@example
def replace_interrupted(exports):
    for school_id in (1, 2):
        exports.drop(
            "schedule_rows",
            "2025-12-31",
            rows("student_id class_code", ("1", "A"), (None, "A")),
            school_id,
        )
    for school_id in (1, 3):
        exports.drop(
            "schedule_rows",
            "2026-01-01",
            rows("student_id", "5", "5", "6", "x"),
            school_id,
        )
    old_batch = (20251231, 2, 1)
    new_batch = (20260101, 3, 2)
    restarted_rows = [
        ("restarted", 1, *new_batch),
        ("restarted", 2, *old_batch),
        ("restarted", 3, *new_batch),
    ]
    return [("stopped", 1, *old_batch), ("stopped", 2, *old_batch), *restarted_rows]


@example
def behavior_events_load(exports):
    columns = "event_date student_id grade_level student_name event_group class_title teacher_name event_comment"
    valid_row = (" 2025-09-01", "07", "9", " Ann", "Minor", "Art", "", "dropped")
    edge_cases = [
        ("", " ", "13", *[None] * 5),
        ("9/1/25", "7", *[None] * 6),
        (None, "7", "9th", *[None] * 5),
        (None,) * 8,
    ]
    exports.drop("behavior_events", "2025-09-01", rows("student_id", "1"))
    exports.drop(
        "behavior_events",
        "2025-10-01",
        rows(columns, valid_row, valid_row, *edge_cases),
    )
    parsed_row = (
        1,
        september_date(1),
        7,
        " Ann",
        9,
        None,
        None,
        None,
        "Minor",
        None,
        "Art",
        None,
        None,
        2027,
    )
    return [parsed_row, parsed_row, (1, None, None, None, 13, *[None] * 9)]


@example
def clear_and_compact_cells(exports):
    line = build_csv_line(
        {0: " 7 ", 1: "spacer", 4: '"Doe, Ann"', 10: "\xa0", 14: "spacer", 17: "3"}
    )
    exports.drop(
        "weekly_attendance",
        "2025-09-06",
        [*TITLE_LINES, line, ",only,spacers", "", line],
    )
    exports.drop("grades", "2025-09-06", [*TITLE_LINES, line])
    return [(1, 6, ["7", "Doe, Ann", "3"]), (1, 9, ["7", "Doe, Ann", "3"])]


@example
def attendance_sections(exports):
    header = build_csv_line(
        {
            6: " NAME",
            8: "Enrolled",
            9: "Not Enrolled",
            11: "Days present",
            12: "Unexcused",
        }
    )
    data_line = build_csv_line({6: "Ann"})
    partial_header = build_csv_line({6: "Names"})
    lines = [
        data_line,
        header,
        data_line,
        data_line,
        "",
        data_line,
        partial_header,
        partial_header,
        data_line,
    ]
    exports.drop("total_attendance", "2025-09-06", lines)
    return [
        (1, 2, 8, 9, 11, 12, None, 4, 2),
        (1, 7, *[None] * 5, 0, 0),
        (1, 8, *[None] * 5, 1, 1),
    ]


@example
def catalog_courses_in_use(exports):
    used = [("both", "A", "B"), ("twice", None, "A"), ("twice", None, "A")]
    unused = [("failed", "C", ""), ("other case", "a", None)]
    exports.add(
        "course_catalog",
        rows("title s1_course_number s2_course_number", *used, *unused),
    )
    grades = [
        ("A", "B"),
        ("A", "C"),
        ("C", "F"),
        ("C", "/"),
        ("C", ""),
        ("C", None),
        ("", "A"),
        (None, "A"),
    ]
    exports.drop(
        "transcript_rows", "2025-09-01", rows("course_code final_grade", *grades)
    )
    exports.drop(
        "transcript_rows", "2025-10-01", rows("course_code final_grade", ("B", "f"))
    )
    return [(*course, *[None] * 5) for course in used]


@example
def roster_for_transcripts(exports):
    for school_id in (1, 2):
        exports.drop(
            "roster_rows",
            "2025-09-01",
            rows("student_id yog", *zip("778 ", ["2027"] * 4)),
            school_id,
        )
    exports.drop("transcript_rows", "2025-09-01", rows("student_id", "8"))
    exports.drop(
        "transcript_rows", "2025-10-01", rows("student_id", " 007", "7", None, "x")
    )
    return [(1, 202509011, 7, None, 2027)] * 2


@example
def medical_names_from_roster(exports):
    columns = "student_id student_name homeroom"
    exports.drop(
        "roster_rows",
        "2025-09-01",
        rows(columns, ("1", "Left", "H1"), ("2", "Old", "H2")),
    )
    exports.drop("roster_rows", "2025-10-01", rows(columns, ("2", "New", "H3")))
    students = [(1, ""), (1, ""), (2, "Own"), (3, "")]
    notes = [
        (f"Student # {student_id} is not compliant for Shots", name)
        for student_id, name in students
    ]
    exports.drop("medical_notes", "2025-10-02", rows("notes student_name", *notes))
    enriched_rows = [
        (1, "Left", "H1"),
        (1, "Left", "H1"),
        (2, "Own", "H3"),
        (3, None, None),
    ]
    return [(1, 20251002, *row, "Shots", row[0] != 3) for row in enriched_rows]


@example
def rejected_values(exports):
    marks = [("7x ", "2/29/25"), ("7x ", "2/29/24"), (" ", None)]
    exports.drop("attendance_marks", "2025-09-01", rows("student_id mark_date", *marks))
    exports.drop(
        "half_day_marks",
        "2025-09-01",
        rows("pcnt_abs excused_flag", ("50%", " YES"), (".5", "maybe")),
    )
    exports.drop("roster_rows", "2025-09-01", rows("yog", "2027.0"), school_id=2)
    exports.drop(
        "transcript_rows",
        "2025-09-01",
        rows("credits_earned final_grade", ("1e1", "F")),
    )
    return [
        ("attendance_marks", 1, 1, "student_id", "7x ", 2),
        ("attendance_marks", 1, 1, "mark_date", "2/29/25", 1),
        ("half_day_marks", 1, 2, "pcnt_abs", "50%", 1),
        ("half_day_marks", 1, 2, "excused_flag", "maybe", 1),
        ("roster_rows", 2, 3, "yog", "2027.0", 1),
        ("transcript_rows", 1, 4, "credits_earned", "1e1", 1),
    ]


@example
def unknown_students(exports):
    exports.drop(
        "roster_rows", "2025-09-01", rows("student_id yog", ("01", "unreadable"))
    )
    exports.drop(
        "schedule_rows", "2025-09-02", rows("student_id", "1", "2", " 002", "x", None)
    )
    exports.drop("behavior_events", "2025-09-09", rows("student_id", "2"))
    exports.drop("half_day_marks", "2025-09-03", rows("student_id", "1"), school_id=2)
    return [
        (
            1,
            2,
            3,
            ["behavior_events", "schedule_rows"],
            september_date(2),
            september_date(9),
        ),
        (2, 1, 1, ["half_day_marks"], september_date(3), september_date(3)),
    ]


@example
def data_quality_recount(exports):
    for manual_total, counts in [
        (6, ["3", "3", "", "x"]),
        (1, [""]),
        (None, []),
        (0, ["9" * 18] * 10),
    ]:
        lines = ["Header", *[f"Area,Measure,1,{count}" for count in counts]]
        exports.drop(
            "data_quality",
            "2025-09-01",
            lines,
            typed_totals={"error_count": manual_total},
        )
    return [
        (1, 1, 3, 6, 6, 0, True),
        (2, 1, 1, 0, 1, 1, False),
        (3, 1, 0, 0, None, None, None),
        (4, 1, 10, None, 0, None, False),
    ]


@example
def teacher_grade_distribution(exports):
    lines = [
        "Title",
        "Header",
        "Roe,Art,01,Quiz,1,1,0,0,2,0,0,4",
        "Roe,,Art,01,Test,3,0,0,0,0,1,0,4",
    ]
    exports.drop(
        "assignments",
        "2025-09-01",
        ["Title", "Header", "Old,Art,01,Quiz,1,1,0,0,2,0,0,4"],
    )
    exports.drop("assignments", "2025-10-01", lines)
    exports.drop(
        "assignments", "2025-10-01", [*lines, "roe,Art,Lu,Quiz,0,0,0,0,1,0,0,0"]
    )
    exports.drop("assignments", "2025-11-01", ["Title", "Header", "wholly,rejected"])
    return [
        (1, "Roe", "Art", "01(Reg)", 2, 4, 1, 0, 0, 2, 1, 8, 0.25, 0.125),
        (1, "roe", "Art", "Lunch/Adv(Reg)", 1, 0, 0, 0, 0, 1, 0, 0, 0.0, 0.0),
    ]


@example
def transcript_credit_audit(exports):
    catalog = [("Algebra", "M", "Math"), ("Algebra", "M", "Elective"), ("Art", "A", "")]
    exports.add(
        "course_catalog", rows("title s1_course_number credit_earned_1", *catalog)
    )
    transcript = [
        ("1", "M", "9", "0.5"),
        ("1", "M", "9", "1"),
        ("1", "M", None, "2"),
        ("1", "A", "9", None),
    ]
    transcript += [("1", "Z", "9", "0.25"), (None, "M", "9", "1")]
    courses = rows("student_id course_code grade_taken credits_earned", *transcript)
    exports.drop(
        "transcript_rows",
        "2025-09-01",
        [course | {"final_grade": "A"} for course in courses],
    )
    return [(1, 1, "Elective", 2, 3.0, 3.25), (1, 1, "Unmatched", 2, 0.25, 3.25)]


@example
def classes_offered(exports):
    exports.add("course_catalog", rows("s2_course_number", "MA1082R", "MA1082R"))
    section = [
        ("1", "Zeta", "Roe"),
        ("1", "Zeta", "Poe"),
        ("2", "Alpha", None),
        (None, None, None),
    ]
    enrollments = [("MA1082R-012", *row) for row in section] + [
        ("MA", None, None, None),
        (None, "3", "Art", "Roe"),
    ]
    exports.drop(
        "schedule_rows",
        "2025-09-01",
        rows("class_code student_id class_title teacher_name", *enrollments),
    )
    return [
        (1, "MA1082R-012", "S2", "Zeta", "Poe", None, 2, True),
        (1, "MA", None, None, None, None, 0, False),
    ]


@example
def course_code_families(exports):
    code_pairs = [("D", "C"), ("C", "B"), ("B", "D"), ("E", ""), (None, "F"), ("", "G")]
    exports.add(
        "course_catalog", rows("s1_course_number s2_course_number", *code_pairs)
    )
    exports.drop(
        "transcript_rows",
        "2025-09-01",
        rows("course_code student_id", ("D", "1"), ("B", "01"), ("d", "x")),
    )
    exports.drop(
        "transcript_rows",
        "2025-09-01",
        rows("course_code student_id", ("C", "2"), ("", "3")),
        school_id=2,
    )
    return [(code, "B", 3, 2) for code in "BCD"] + [
        (code, code, 1, 0) for code in "EFGd"
    ]


@example
def attendance_rates_rollup(exports):
    def build_line(
        id_suffix: int, enrolled: str, present: str, excused: str = ""
    ) -> str:
        return build_csv_line(
            {0: f"1000000{id_suffix}", 10: enrolled, 13: present, 15: excused}
        )

    exports.drop(
        "roster_rows", "2025-09-01", rows("student_id yog", ("10000001", "2027"))
    )
    exports.drop(
        "total_attendance", "2025-09-01", [*TITLE_LINES, build_line(5, "10", "10")]
    )
    latest_lines = [
        build_line(1, "10", "1"),
        build_line(1, "10", "8", "1"),
        build_line(2, "10", "5"),
        build_line(3, "0", "0"),
        build_line(4, "10", ""),
    ]
    exports.drop("total_attendance", "2025-10-01", [*TITLE_LINES, *latest_lines])
    exports.drop(
        "total_attendance",
        "2025-09-01",
        [*TITLE_LINES, build_line(1, "20", "17")],
        school_id=2,
    )
    return [
        ("cohort", 1, 2027, 1, 10.0, 8.0, 1.0, 80.0, 90.0),
        ("cohort", 1, None, 1, 10.0, 5.0, 0.0, 50.0, 50.0),
        ("cohort", 2, None, 1, 20.0, 17.0, 0.0, 85.0, 85.0),
        ("school", 1, None, 2, 20.0, 13.0, 1.0, 65.0, 70.0),
        ("school", 2, None, 1, 20.0, 17.0, 0.0, 85.0, 85.0),
        ("all", None, None, 3, 40.0, 30.0, 1.0, 75.0, 77.5),
    ]


@example
def class_weekly_marks(exports):
    marks = [
        ("1", "9/1/25", "A"),
        ("1", "9/1/25", " a"),
        ("2", "9/7/25", "TE"),
        ("2", "9/7/25", None),
    ]
    marks += [
        ("2", "9/7/25", None),
        ("1", "9/8/25", "ae"),
        (None, "9/8/25", "A"),
        ("1", None, "A"),
    ]
    art_marks = [
        mark | {"class_code": "Art"}
        for mark in rows("student_id mark_date mark_code", *marks)
    ]
    exports.drop(
        "attendance_marks",
        "2025-09-09",
        [*art_marks, art_marks[0] | {"class_code": "art", "mark_code": "T"}],
    )
    exports.drop(
        "schedule_rows",
        "2025-09-01",
        rows("class_code student_id", *[("Art", digit) for digit in "1123 "]),
    )
    return [
        (1, "Art", september_date(1), 1, 0, 0, 1, 1, 2, 3),
        (1, "Art", september_date(8), 0, 1, 0, 0, 0, 1, 3),
        (1, "art", september_date(1), 0, 0, 1, 0, 0, 1, 0),
    ]


@example
def tardy_leaders(exports):
    september_swipes = [
        ("2025-09-01", student_id, "Tardy") for student_id in (1, 1, 2, 3, 4, 5, 6)
    ] + [("2025-09-02", 6, " TARDY")]
    other_swipes = [
        ("2025-10-01", 5, "tardy"),
        ("2025-10-01", 7, "On time"),
        ("unreadable", 8, "Tardy"),
    ]
    exports.drop(
        "swipes", "2025-10-02", build_swipe_lines(*september_swipes, *other_swipes)
    )
    tied_rows = [
        (1, september_date(1), student_id + 1, student_id, 1, 1)
        for student_id in (1, 2, 3, 4)
    ]
    return [
        (1, september_date(1), 1, 6, 2, 2),
        *tied_rows,
        (1, date(2025, 10, 1), 1, 5, 1, 2),
    ]


@example
def swipe_mark_reconciliation(exports):
    tardy_swipes = [
        ("2025-09-02", 1),
        ("2025-09-02", 2),
        ("2025-09-02", 2),
        ("2025-09-04", 3),
    ]
    exports.drop(
        "swipes",
        "2025-09-06",
        build_swipe_lines(
            *[(*swipe, "Tardy") for swipe in tardy_swipes], ("2025-09-05", 4, "On time")
        ),
    )
    marks = [
        ("1", "9/2/25", "te"),
        ("3", "9/4/25", "AE"),
        ("4", "9/3/25", "T"),
        ("4", "9/3/25", "T"),
    ]
    marks += [("4", "9/5/25", "T"), (None, "9/3/25", "T")]
    for school_id in (1, 2):
        exports.drop(
            "attendance_marks",
            "2025-09-06",
            rows("student_id mark_date mark_code", *marks),
            school_id,
        )
    return [
        (1, 2, september_date(2), "swipe_without_mark", 2, 0),
        (1, 3, september_date(4), "swiped_but_absent", 1, 0),
        (1, 4, september_date(3), "mark_without_swipe", 0, 2),
    ]


@example
def behavior_monthly_summary(exports):
    positive_event = ("2025-09-05", "1", "9", " POSITIVE")
    events = [
        positive_event,
        positive_event,
        ("2025-09-30", None, "9", None),
        (None, "5", "9", "Minor"),
    ]
    exports.drop(
        "behavior_events",
        "2025-11-01",
        rows("event_date student_id grade_level event_group", *events),
    )
    referrals = [
        ("2025-09-05", "1", "9", "yes "),
        ("2025-09-06", "2", "9", None),
        ("2025-10-06", "2", None, "No"),
    ]
    columns = "referral_date student_id grade_level is_resolved"
    exports.drop("behavior_referrals", "2025-11-01", rows(columns, *referrals))
    return [
        (1, september_date(1), 9, 1, 1, 2, 1, 2),
        (1, date(2025, 10, 1), None, 0, 0, 1, 1, 1),
    ]


@example
def student_profile(exports):
    def build_line(student_id: int, course: str, grade: str) -> str:
        return build_csv_line({4: str(student_id), 5: course, 9: grade})

    exports.drop("roster_rows", "2025-08-01", rows("student_id", "3"))
    students = [("1", "Ann", "2027"), ("2", "Bo", "")]
    exports.drop(
        "roster_rows", "2025-09-01", rows("student_id student_name yog", *students)
    )
    marks = [
        ("9/1/25", "A"),
        ("9/1/25", "ae"),
        ("9/1/25", "T"),
        ("9/2/25", " AE"),
        (None, "A"),
    ]
    exports.drop(
        "attendance_marks",
        "2025-09-06",
        rows("student_id mark_date mark_code", *[("1", *m) for m in marks]),
    )
    exports.drop("grades", "2025-09-01", [build_line(2, "Art", "40 F")])
    exports.drop(
        "grades",
        "2025-10-01",
        [build_line(1, "Art", "40 F")] * 2
        + [build_line(1, "", "1 F"), build_line(1, "Gym", "9 f")],
    )
    exports.drop("grades", "2025-11-01", [build_line(2, "Art", "unreadable")])
    exports.drop(
        "behavior_referrals",
        "2025-09-06",
        rows("student_id referral_name", *zip("111", "aab")),
    )
    exports.drop(
        "medical_notes",
        "2025-09-06",
        rows("notes", "Student # 1", *["Student # 1 compliant for Shots"] * 2),
    )
    bills = [f",This is a bill of $ {amount}" for amount in ("9.00", "12.50")]
    exports.drop("statements", "2025-09-06", ["Title", ",,,1", *bills])
    return [
        (1, 1, "Ann", 2027, None, 2, 1, 1, 2, 1, 12.5),
        (1, 2, "Bo", None, None, 0, 0, 0, 0, 0, None),
    ]


@example
def newsletter_weekly_figures(exports):
    exports.drop(
        "roster_rows",
        "2025-08-01",
        rows("student_id yog", ("1", "2027"), ("2", "2027")),
    )
    exports.drop("roster_rows", "2025-09-01", rows("student_id yog", ("1", "2027")))
    marks = [("1", "9/1/25", "A"), ("1", "9/1/25", "ae"), ("1", "9/7/25", "A")]
    marks += [("4", "9/2/25", "T"), ("", "9/2/25", "A")]
    exports.drop(
        "attendance_marks", "2025-09-09", rows("student_id mark_date mark_code", *marks)
    )
    exports.drop(
        "half_day_marks",
        "2025-09-09",
        rows("student_id mark_date", ("2", "9/2/25"), ("2", None)),
    )
    exports.drop(
        "tardy_swipes",
        "2025-09-09",
        [*SWIPE_HEADER_LINES, "9/8/25 8:00:00,1,,,,,1,1", "9/8/25 9:00:00,1,,,,,2,2"],
    )
    exports.drop(
        "hall_sweeps",
        "2025-09-09",
        build_swipe_lines(("2025-09-01", 1, "Pass"), ("2025-09-01", 3, "In Hall")),
    )
    return [
        (1, 2027, september_date(1), 2, 1, 0, 1, 2),
        (1, 2027, september_date(8), 0, 0, 1, 0, 1),
        (1, None, september_date(1), 0, 0, 0, 1, 1),
    ]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def check_job_output(job: str) -> None:
        exports = SampleExports(base_dir / job)
        expected = EXAMPLES[job](exports)
        assert_same_rows(JOBS[job](spark, exports.folder), expected)

    yield from run_checks_concurrently(request, check_job_output)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(checks, job):
    checks[job].result()
