"""Tests for each load's output on small sample exports. All people and records are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollcall import Settings, Workspace
from rollcall.audits.drops import rejection_summary
from rollcall.loads.academics import ASSIGNMENT_COUNTS, GRADES, TRANSCRIPTS
from rollcall.loads.balances import (
    AMOUNT_SENTENCE,
    GREETING,
    SIGNED_BALANCES,
    STATEMENT_BALANCES,
    letter_balances_export,
)
from rollcall.loads.base import FILES_TABLE
from rollcall.loads.behavior import BEHAVIOR_REFERRALS
from rollcall.loads.daily_totals import daily_totals_pivot_export
from rollcall.loads.day_counts import TOTAL_ATTENDANCE, legacy_attendance_export
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.loads.scorecards import DATA_QUALITY
from rollcall.loads.students import (
    MEDICAL_COMPLIANCE,
    STUDENT_EMAILS,
    roster_load,
    student_email_match,
)
from rollcall.loads.swipes import (
    SWIPE_HEADER,
    SWIPE_LOG,
    TARDY_SWIPES,
    hall_sweeps_load,
)
from rollcall.operators.columns import MissingColumnsError
from rollcall.plans.archives import archive_snapshots, read_snapshot, take_snapshots
from rollcall.sinks.modes import ARCHIVE
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import ROWS
from tests.compare import assert_same_rows, read_csv_rows
from tests.samples import build_csv_line

SWIPE_HEADER_LINES = ["Title", "Swipes", "", ",".join(SWIPE_HEADER.names)]


def test_load_writes_table_quarantine_and_archive(work, exports):
    valid = {
        "student_name": ' Doe, "Ann"\n',
        "student_id": " 07",
        "mark_date": "9/5/25",
        "mark_code": "T",
    }
    invalid = {"student_id": "8", "mark_date": "13/45/25"}
    file_id = exports.drop(
        "attendance_marks",
        "2025-09-06",
        [valid, invalid, {"mark_code": ""}, {"yog": "2027"}],
    )

    parsed_row = (
        1,
        20250906,
        ' Doe, "Ann"\n',
        7,
        date(2025, 9, 5),
        "T",
        None,
        None,
        None,
        "SY26",
        "S1",
    )
    null_row = (1, 20250906, *[None] * 9)
    assert_same_rows(ATTENDANCE_DETAIL.run(work), [parsed_row, null_row])

    store = work.store(ATTENDANCE_DETAIL.name)
    assert_same_rows(
        store.read(ARCHIVE),
        [(*row, file_id, date(2025, 9, 6)) for row in (parsed_row, null_row)],
    )
    assert list(Path(store.path).glob("archive/*/run_date=2025-09-06/*.csv.gz"))
    (rejected,) = store.read(QUARANTINE).collect()
    assert (rejected.file_id, rejected.rejection) == (
        file_id,
        "date is not a date as M/D/Y",
    )
    assert json.loads(rejected.source_text) == invalid


def test_half_day_load_derives_week_from_file_metadata_and_cohort_from_settings(
    spark, exports
):
    rows = [
        {"student_id": "1", "grade_level": "9", "excused_flag": "N"},
        {"student_id": "2", "excused_flag": "maybe"},
    ]
    exports.drop(
        "half_day_marks",
        "2025-09-06",
        [*rows, {"student_name": "No id"}],
        week_label="W02",
    )
    result_df = HALF_DAY.compute(
        Workspace(spark, exports.folder, Settings(senior_year=2030))
    )
    assert_same_rows(
        result_df.select("id", "week", "yog", "excused"), [(1, "W02", 2033, False)]
    )


def test_each_shifted_column_resets_to_default_position_at_its_first_blank(
    work, exports
):
    default = {4: "Usual", 10: "1", 12: "2", 13: "3", 15: "4", 16: "5"}
    shifted = {6: " Shifted", 8: "10", 9: "20", 11: "30", 14: "40"}
    header = build_csv_line(
        {
            6: " NAME",
            8: "Enrolled",
            9: "Not enrolled",
            11: "Days present",
            14: "Excused",
        }
    )
    lines = [
        *[build_csv_line({0: "10000000"} | default)] * 6,
        header,
        *[build_csv_line({0: "10000001"} | default | shifted)] * 9,
        build_csv_line({0: "10000002"} | default | shifted | {11: "\xa0"}),
        build_csv_line({0: "10000003"} | default | shifted | {8: "n/a"}),
        "Page 1",
        build_csv_line({0: "10000004"} | default | shifted),
        build_csv_line({0: "1000005"} | default),
        build_csv_line({6: "Name", 10: "Enrolled"}),
        build_csv_line({0: "10000006"} | default | shifted),
    ]
    exports.drop("total_attendance", "2025-09-06", lines)
    assert_same_rows(
        TOTAL_ATTENDANCE.compute(work).select(TOTAL_ATTENDANCE.schema.names[5:]),
        [
            (10000000, "Usual", 1, 2, 3, 4, 5),
            *[(10000001, "Shifted", 10, 20, 30, 40, 5)] * 9,
            (10000002, "Shifted", 10, 20, 3, 40, 5),
            (10000003, "Shifted", None, 20, 3, 40, 5),
            (10000004, "Usual", 1, 2, 3, 4, 5),
            (10000006, "Shifted", 1, 2, 3, 4, 5),
        ],
    )


def test_legacy_export_parses_all_three_layouts_and_partitions_by_report_type(
    spark, exports, standing
):
    narrow = build_csv_line(
        {0: "1", 3: "Narrow", 9: "10", 11: "0", 12: "8", 14: "1", 15: "1"}
    )
    wide = build_csv_line(
        {0: "2", 5: "Wide", 16: "0", 18: "5", 21: "0", 23: "0", 24: "0"}
    )
    widest = build_csv_line(
        {0: "3", 5: "Widest", 16: "4", 18: "1", 23: "1", 25: "2", 26: "1"}
    )
    exports.drop("legacy_total", "2025-09-06", ["Title", narrow, wide, "7"])
    exports.drop("legacy_weekly", "2025-09-06", [widest, f" {widest}"])

    rates_df = legacy_attendance_export(spark, exports.folder, standing)
    assert_same_rows(
        rates_df.select("name", "sy", "att_percentage", "excused_percentage"),
        [
            ("Narrow", "SY24", 80, 90),
            ("Wide", "SY26", 0, 0),
            ("Widest", "SY26", 25, 75),
        ],
    )
    (weekly_dir,) = Path(standing.warehouse_dir).glob(
        "csv/*/*/report_type=legacy_weekly"
    )
    assert [row["name"] for row in read_csv_rows(weekly_dir)] == ["Widest"]


def test_pivot_exports_all_codes_and_quarantines_duplicates(
    spark, exports, standing, work
):
    lines = [
        "Title",
        "",
        "",
        "Code,YOG 2024,Unexcused,Excused",
        "A,2026,2,1",
        "a,2026,4,3",
        "C.`,,6,x",
        ",2026,9,9",
    ]
    file_id = exports.drop(
        "daily_totals", "2025-09-06", [*lines, "T,2027,1,1", "T,2027,1,1"]
    )

    pivot_df = daily_totals_pivot_export(spark, exports.folder, standing)
    assert_same_rows(
        pivot_df,
        [(1, file_id, "2026", 1, None, None, 2, None, None), (1, file_id, *[None] * 7)],
    )
    exported = {
        row["cohort"]: list(row.items())[3:]
        for row in read_csv_rows(f"{standing.warehouse_dir}/csv")
    }
    columns = [
        f"{code}-{measure}"
        for measure in ("Excused", "Unexcused")
        for code in ("A", "C.`", "a")
    ]
    assert exported["2026"] == list(
        zip(columns, ["1", "", "3", "2", "", "4"], strict=True)
    )
    assert_same_rows(
        work.store("daily_totals").read(QUARANTINE).select("line_no"), [(9,), (10,)]
    )


def test_pivot_handles_high_cardinality_codes(spark, exports, standing):
    # Synthetic junk codes, used only for this test.
    codes = [f"junk {i}" for i in range(12_000)]
    lines = ["Title", "", "", "YOG 2024,Code,Excused,Unexcused", '"20,""27",A,1,2']
    exports.drop(
        "daily_totals",
        "2025-09-06",
        [*lines, *[f"2026,{code},{code[5:]},7" for code in codes]],
    )

    pivot_df = daily_totals_pivot_export(spark, exports.folder, standing)
    assert_same_rows(
        pivot_df.select("cohort", "a_excused"), [('20,"27', 1), ("2026", None)]
    )
    exported = {
        row["cohort"]: row for row in read_csv_rows(f"{standing.warehouse_dir}/csv")
    }
    assert [exported["2026"][f"{code}-Excused"] for code in codes] == [
        code[5:] for code in codes
    ]
    assert list(exported['20,"27'].values())[3:] == [
        "1",
        *[""] * len(codes),
        "2",
        *[""] * len(codes),
    ]


def test_late_arriving_file_replaces_batch_snapshot(spark, work, exports, standing):
    def add_file(school_id: int, day: int) -> None:
        arrived_at = datetime(2025, 9, day, tzinfo=UTC)
        row = {"student_id": "1", "mark_date": f"9/{day - 5}/25"}
        exports.drop(
            "half_day_marks",
            "2025-09-06",
            [row],
            school_id=school_id,
            arrived_at=arrived_at,
        )

    add_file(1, 6)
    add_file(2, 6)
    archive_snapshots(spark, exports.folder, standing)
    add_file(1, 20)
    expected = [
        (
            1,
            date(2025, 9, 6),
            "half-day-report-2025-09-20_00-00-00",
            2,
            date(2025, 9, 1),
            date(2025, 9, 15),
        ),
        (
            2,
            date(2025, 9, 6),
            "half-day-report-2025-09-06_00-00-00",
            1,
            date(2025, 9, 1),
            date(2025, 9, 1),
        ),
    ]
    for settings in (standing, standing, Settings()):
        assert_same_rows(archive_snapshots(spark, exports.folder, settings), expected)
    assert work.store("half-day-report").version == 2


def test_late_arriving_roster_resolves_mail_account_ids(spark, work, exports, standing):
    account = {
        "first_name": "Ann",
        "last_name": "Doe",
        "org_unit": "/Students/Class of",
        "account_status": "Active",
    }
    exports.drop("mail_accounts", "2025-09-06", [account])
    assert_same_rows(
        student_email_match(spark, exports.folder, standing).select("id"), [(None,)]
    )
    exports.drop(
        "roster_rows", "2025-09-01", [{"student_name": "Doe, Ann", "student_id": "7"}]
    )
    assert_same_rows(
        student_email_match(spark, exports.folder, standing).select("id"), [(7,)]
    )
    assert work.store(STUDENT_EMAILS.name).read(ARCHIVE).count() == 1


def test_half_day_rows_without_id_are_quarantined_unless_empty(work, exports):
    exports.drop(
        "half_day_marks",
        "2025-09-06",
        [{}, {"mark_code": ""}, {"other_note": "left early"}],
    )
    assert HALF_DAY.run(work).isEmpty()
    assert work.store(HALF_DAY.name).read(QUARANTINE).count() == 1


def test_hall_sweeps_load_reads_both_sources_regardless_of_status(spark, exports):
    exports.drop("hall_sweeps", "2025-09-06", [*SWIPE_HEADER_LINES, ",7,,,In Hall"])
    file_metadata = {
        "file_id": 99,
        "school_id": 2,
        "run_date": date(2025, 9, 6),
        "report_type": "hall_sweeps",
    }
    lines = enumerate([*SWIPE_HEADER_LINES, ",8,,,Pass"], start=1)
    exports.add(
        "export_lines",
        [
            file_metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in lines
        ],
    )
    assert_same_rows(
        hall_sweeps_load(spark, exports.folder).select("id", "status"),
        [(7, "In Hall"), (8, "Pass")],
    )


def test_rejected_swipe_file_is_reported_and_does_not_overwrite_data(work, exports):
    reordered_header = ",".join(["Extra", *reversed(SWIPE_HEADER.names)])
    lines = [
        "",
        "",
        "",
        reordered_header,
        "x,1,1,01,Tardy,Ann,H1,7,9/5/2025 1:02:03 PM",
        "x,,,,,,,8,noon",
        "Total",
    ]
    exports.drop("swipes", "2025-09-06", lines)
    bad_file_id = exports.drop(
        "swipes",
        "2025-10-06",
        [line.replace("Status", "State") for line in SWIPE_HEADER_LINES],
    )

    swipes_df = SWIPE_LOG.run(work).select("id", "status", "date", "time")
    assert_same_rows(
        swipes_df, [(7, "Tardy", date(2025, 9, 5), "13:02:03"), (8, None, None, None)]
    )
    rejected_df = (
        work.store(SWIPE_LOG.name)
        .read(FILES_TABLE)
        .select("file_id", "refusal")
        .dropna()
    )
    assert_same_rows(rejected_df, [(bad_file_id, "the header lacks Status")])


def test_am_pm_is_ignored_for_tardy_swipes_but_not_hall_sweeps(spark, work, exports):
    lines = [
        *SWIPE_HEADER_LINES,
        "9/5/2025 1:02:03 PM,7,,,,,1,2",
        ",8,,,,,2,1",
        "9/5/25 25:00:00,9,,,,,3,1",
    ]
    exports.drop("tardy_swipes", "2025-09-06", lines)
    exports.drop("hall_sweeps", "2025-09-06", lines)
    assert_same_rows(
        TARDY_SWIPES.compute(work).select("id", "time"), [(7, "01:02:03"), (8, None)]
    )
    sweeps_df = hall_sweeps_load(spark, exports.folder).select("id", "time")
    assert_same_rows(sweeps_df, [(7, "13:02:03"), (8, None), (9, None)])


def test_grades_are_split_with_fallback_to_overflow_column(work, exports):
    grades = [
        {9: "91.5 A", 10: "1 F"},
        {9: " ", 10: "85\xa0\tB"},
        {9: "70"},
        {},
        {9: "A 90"},
        {9: "90 A B"},
    ]
    lines = [
        build_csv_line({4: str(student_id)} | grade)
        for student_id, grade in enumerate(grades)
    ]
    exports.drop(
        "grades", "2025-09-06", [*lines, build_csv_line({4: "n/a", 9: "50 F"})]
    )
    result_df = GRADES.compute(work).select("id", "grade_percent", "letter_grade")
    assert_same_rows(
        result_df, [(0, 91.5, "A"), (1, 85, "B"), (2, 70, None), (3, None, None)]
    )


def test_assignment_load_drops_empty_cells_and_subtotals(work, exports):
    counts = "1,,2,3,4,5,6,,7,8"
    lines = [
        f',"Roe, Bo",,Art,Lu, ,{counts},spare',
        f"Class TOTALS,a,b,c,{counts}",
        "Roe,Art,01,Quiz,1",
    ]
    exports.drop("assignments", "2025-09-06", ["Title", "Header", *lines])
    result_df = ASSIGNMENT_COUNTS.compute(work).select(
        ASSIGNMENT_COUNTS.schema.names[4:]
    )
    assert_same_rows(
        result_df,
        [("-", "Roe, Bo", "Art", "Lunch/Adv(Reg)", " ", 1, 2, 3, 4, 5, 6, 7, 8)],
    )


def test_duplicate_catalog_rows_fan_out_valid_rows_but_not_rejected_rows(work, exports):
    exports.add(
        "course_catalog",
        [{"title": "Art", "s1_course_number": "AR1", "s2_course_number": "AR2"}] * 2,
    )
    courses = [
        {"student_id": "1", "course_code": "AR2", "final_grade": grade}
        for grade in ("A", "F", "/", "", None)
    ]
    exports.drop(
        "transcript_rows",
        "2025-09-06",
        [*courses, courses[0] | {"credits_earned": "half"}],
    )
    assert_same_rows(
        TRANSCRIPTS.run(work).select("final_grade", "title", "term"),
        [("A", "Art", "")] * 2,
    )
    assert work.store(TRANSCRIPTS.name).read(QUARANTINE).count() == 1


def test_student_id_is_forward_filled_within_statement_but_not_across_files(
    work, exports
):
    due_line = f',"{AMOUNT_SENTENCE}$ 1,234.00"'
    exports.drop(
        "statements",
        "2025-09-06",
        [",,,9", due_line, ",,Ann,7", *[",Fee"] * 20, due_line, ",This is a note"],
    )
    exports.drop("statements", "2025-09-06", ["Title", due_line])
    result_df = STATEMENT_BALANCES.compute(work).select("line_no", "id", "balance")
    assert_same_rows(result_df, [(24, 7, 1234), (25, 7, None)])


def test_letter_export_pairs_name_with_first_amount_only(spark, exports, standing):
    exports.drop("statements", "2025-09-06", ["Title", f",{GREETING}"])
    assert letter_balances_export(spark, exports.folder, standing).isEmpty()
    assert not Path(standing.warehouse_dir).exists()

    due = [
        f",{AMOUNT_SENTENCE}{amount}"
        for amount in ("$ 0.50", " ", "$ 1.00 ", "$ 2.00", "$ 3.00")
    ]
    lines = [
        *[due[0]] * 5,
        f",{GREETING}",
        ",,Ann",
        due[1],
        *[""] * 9,
        due[2],
        due[3],
        f",{GREETING}",
        ",",
        due[4],
    ]
    exports.drop("statements", "2025-09-06", lines)
    assert_same_rows(
        letter_balances_export(spark, exports.folder, standing),
        [(1, 2, 18, "Ann", "$ 1.00")],
    )
    assert read_csv_rows(standing.warehouse_dir) == [
        {"NAME": "Ann", "BALANCE": "$ 1.00"}
    ]


def test_credits_in_parentheses_are_negative(work, exports):
    lines = ["name,id,yog,balance", 'Ann,1,,"(1,012.50)"', "Bo,2", ",,,", "Cy,3,,n/a"]
    exports.drop("balance_list", "2025-09-06", lines)
    assert_same_rows(
        SIGNED_BALANCES.compute(work).select("id", "balance"), [(1, -1012.5), (2, None)]
    )


def test_scorecard_appends_three_rows_of_manually_entered_totals(work, exports):
    totals = {"error_count": 4, "percent_error": 2.5, "grade": "B"}
    exports.drop(
        "data_quality",
        "2025-09-06",
        ["Header", "Mail,No phone,20%,3,1.5%%,A"],
        typed_totals=totals,
    )
    assert_same_rows(
        DATA_QUALITY.compute(work).select(DATA_QUALITY.schema.names[2:-1]),
        [
            ("Mail", "No phone", 20, 3, 1.5, "A"),
            ("total", "totalErrors", None, 4, 2.5, "B"),
            ("total", "totalPercentErrors", None, 4, 2.5, "B"),
            ("total", "dataQualityGrade", None, None, None, "B"),
        ],
    )


def test_medical_load_extracts_first_id_and_last_line_reason(work, exports):
    # These medical notes are synthetic test data.
    notes = [
        "Student # x, Student # 12 and Student # 13 is not compliant for Shots, compliant for Eyes \n",
        "Student # 14 is not compliant for Teeth\nCall home",
        "Student # " + "1" * 19,
        "Somebody is not compliant for Teeth",
    ]
    exports.drop("medical_notes", "2025-09-06", [{"notes": note} for note in notes])
    result_df = MEDICAL_COMPLIANCE.compute(work).select("id", "reason")
    assert_same_rows(result_df, [(12, "Shots, compliant for Eyes "), (14, None)])


def test_mail_accounts_are_matched_and_archived_without_target_table(work, exports):
    exports.drop(
        "roster_rows",
        "2025-08-22",
        [{"student_name": "Doe, Ann", "student_id": id_} for id_ in "12"],
    )
    student = {
        "last_name": "Doe",
        "org_unit": "/Students/Class of 2028",
        "account_status": "Active",
    }
    accounts = [
        student | {"first_name": name, "email_address": f"{name}@school.example"}
        for name in ("Ann", "ann")
    ]
    exports.drop(
        "mail_accounts", "2025-09-06", [*accounts, accounts[0] | {"org_unit": "/Staff"}]
    )

    result_df = STUDENT_EMAILS.run(work).select("id", "email_address")
    assert_same_rows(
        result_df,
        [
            (1, "Ann@school.example"),
            (2, "Ann@school.example"),
            (None, "ann@school.example"),
        ],
    )
    assert not work.store(STUDENT_EMAILS.name).has(ROWS)


def test_referral_comments_are_excluded_from_all_output_tables(work, exports):
    referral = {
        "referral_date": "2025-09-01",
        "referral_name": "Skipping",
        "referral_comment": "confidential",
    }
    exports.drop(
        "behavior_referrals", "2025-09-06", [referral, referral | {"student_id": "?"}]
    )
    BEHAVIOR_REFERRALS.run(work)
    for table in (ROWS, ARCHIVE, QUARANTINE):
        (row,) = work.store(BEHAVIOR_REFERRALS.name).read(table).collect()
        assert "Skipping" in str(row) and "confidential" not in str(row)


def test_missing_required_columns_raise_error(spark, tmp_path):
    columns = {
        "file_id": [1],
        "school_id": [1],
        "run_date": [date(2025, 9, 6)],
        "student_id": ["1"],
        "yog": ["2027"],
    }
    pq.write_table(pa.table(columns), tmp_path / "roster_rows.parquet")
    with pytest.raises(MissingColumnsError, match="student_name, homeroom"):
        roster_load(spark, str(tmp_path))


def test_same_name_snapshots_are_isolated_by_school_and_written_once(work, exports):
    arrived_at = datetime(2025, 9, 7, 23, 4, 5, 678, UTC)
    exports.drop("half_day_marks", "2025-09-06", [{"student_id": "1"}])
    exports.drop(
        "half_day_marks",
        "2025-09-06",
        [{"student_id": "unreadable"}],
        arrived_at=arrived_at,
    )
    take_snapshots(HALF_DAY, work, "half")
    exports.drop(
        "half_day_marks",
        "2025-09-06",
        [{"student_id": "2"}],
        school_id=2,
        arrived_at=arrived_at,
    )
    take_snapshots(HALF_DAY, work, "half")

    store = take_snapshots(HALF_DAY, work, "half")
    assert store.version == 2
    for school_id in (1, 2):
        assert_same_rows(
            read_snapshot(store, school_id, "half-2025-09-07_23-04-05").select("id"),
            [(school_id,)],
        )


def test_rejection_summary_matches_between_exports_and_warehouse(
    spark, exports, standing
):
    exports.drop(
        "roster_rows",
        "2025-09-06",
        [{"student_id": "x"}, {"student_id": "y"}, {"student_id": "1"}, {}],
    )
    exports.drop(
        "tardy_swipes",
        "2025-09-06",
        [line.replace("Status", "State") for line in SWIPE_HEADER_LINES],
    )
    expected = [
        ("roster_load", 1, date(2025, 9, 6), "id is not an integer", 2, 0),
        ("tardy_swipes_load", 1, date(2025, 9, 6), "the header lacks Status", 0, 1),
    ]
    assert_same_rows(rejection_summary(spark, exports.folder), expected)
    assert_same_rows(rejection_summary(spark, exports.folder, standing), expected)
