"""Check jobs with no plain SQL equivalent against brute-force results and error bounds."""

from collections import defaultdict

import pytest
from rollcall.audits.values import approx_column_profile
from rollcall.audits.values_sql import EXACT_COLUMN_PROFILE_SQL
from rollcall.loads.academics_sql import GRADES_SQL, SCHEDULES_SQL
from rollcall.loads.students_sql import (
    MEDICAL_COMPLIANCE_SQL,
    ROSTER_SQL,
    STUDENT_ACCOUNTS_SQL,
)
from rollcall.reports.absences import approx_students_marked
from rollcall.reports.absences_sql import EXACT_STUDENTS_MARKED_SQL
from rollcall.reports.grades import QUANTILES, approx_grade_quantiles
from rollcall.reports.identities import mail_near_matches
from rollcall.reports.welfare import exposure_hops
from tests.brute_force import edit_distance, nearest_sources
from tests.compare import assert_same_rows, query_rows
from tests.samples import build_csv_line


def test_suggested_ids_match_brute_force_name_comparison(spark, rough_dir):
    roster = query_rows(
        f"SELECT DISTINCT school_id, name, id FROM ({ROSTER_SQL}) WHERE name IS NOT NULL",
        rough_dir,
    )
    accounts = query_rows(
        f"SELECT school_id, name FROM ({STUDENT_ACCOUNTS_SQL}) WHERE name IS NOT NULL",
        rough_dir,
    )

    expected = []
    for school, name in set(accounts) - {row[:2] for row in roster}:
        ids_by_dist = defaultdict(set)
        for roster_school, roster_name, student in roster:
            if roster_school == school and student is not None:
                ids_by_dist[
                    edit_distance(name.strip().lower(), roster_name.strip().lower())
                ].add(student)
        min_dist = min(ids_by_dist, default=3)
        suggestion = (
            (min(ids_by_dist[min_dist]), min_dist, len(ids_by_dist[min_dist]))
            if min_dist <= 2
            else (None, None, 0)
        )
        expected.append((school, name, *suggestion))
    assert {row[3] for row in expected} == {0, 1, 2, None}
    assert_same_rows(mail_near_matches(spark, rough_dir), expected)


def test_suggestion_counts_ids_at_minimum_edit_distance_within_school(spark, exports):
    names = [
        ("Doe, Ann", "9"),
        (" DOE, ANN", "3"),
        ("Doe, Anna", "1"),
        ("Doe, An", ""),
        ("Roe, Bo", None),
        (None, "4"),
    ]
    exports.drop(
        "roster_rows",
        "2025-08-22",
        [{"student_name": name, "student_id": student} for name, student in names],
    )
    base_account = {"org_unit": "/Students/Class of 2028", "account_status": "Active"}
    account_names = [
        ("doe", "An"),
        ("doe", "An"),
        ("Roe", "Bo"),
        ("Doe", "Annabel"),
        ("Doe", ""),
    ]
    accounts = [
        base_account | {"last_name": last, "first_name": first}
        for last, first in account_names
    ]
    exports.drop("mail_accounts", "2025-09-06", accounts)
    exports.drop("mail_accounts", "2025-09-06", accounts[:1], school_id=2)
    assert_same_rows(
        mail_near_matches(spark, exports.folder),
        [
            (1, "doe, An", 3, 1, 2),
            (1, "Doe, Annabel", None, None, 0),
            (2, "doe, An", None, None, 0),
        ],
    )


def test_exposure_hops_match_brute_force_search(spark, rough_dir):
    schedules_sql = f"SELECT school_id, id, class_code FROM ({SCHEDULES_SQL}) WHERE id IS NOT NULL AND semester = 'S2'"
    enrollments = [
        ((school, student), (school, code))
        for school, student, code in query_rows(schedules_sql, rough_dir)
    ]
    sources = query_rows(
        f"SELECT school_id, id FROM ({MEDICAL_COMPLIANCE_SQL}) WHERE reason ILIKE '%measles%'",
        rough_dir,
    )
    nearest = nearest_sources(enrollments, set(sources))
    expected = [
        (*student, hops, source and source[1]) for student, hops, source in nearest
    ]
    assert {0, 1, 2, 3} <= {row[2] for row in expected}
    assert_same_rows(exposure_hops(spark, rough_dir), expected)


def test_exposure_does_not_propagate_across_schools_or_semesters(spark, exports):
    class_by_student = {"1": "AR1002R-1", "2": "AR1002R-1", "3": "AR1002R-2"}
    spring_enrollments = [
        {"student_id": student, "class_code": code}
        for student, code in class_by_student.items()
    ]
    for school in (1, 2):
        autumn_enrollments = [
            enrollment | {"class_code": "AR1001R-1"}
            for enrollment in spring_enrollments
        ]
        exports.drop(
            "schedule_rows",
            "2026-01-16",
            spring_enrollments + autumn_enrollments,
            school_id=school,
        )
    # This medical note is synthetic test data.
    exports.drop(
        "medical_notes",
        "2026-01-16",
        [{"notes": "Student # 1 is not compliant for MEASLES"}],
    )
    unreachable = [
        (1, 3, None, None),
        *[(2, student, None, None) for student in (1, 2, 3)],
    ]
    assert_same_rows(
        exposure_hops(spark, exports.folder), [(1, 1, 0, 1), (1, 2, 1, 1), *unreachable]
    )


@pytest.mark.parametrize(
    ("job", "exact_sql"),
    [
        (approx_students_marked, EXACT_STUDENTS_MARKED_SQL),
        (approx_column_profile, EXACT_COLUMN_PROFILE_SQL),
    ],
    ids=["students", "values"],
)
def test_distinct_counts_are_within_five_percent_and_other_columns_are_exact(
    spark, rough_dir, job, exact_sql
):
    exact = {row[:-1]: row[-1] for row in query_rows(exact_sql, rough_dir)}
    estimated = {row[:-1]: row[-1] for row in job(spark, rough_dir).collect()}
    assert estimated == pytest.approx(exact, rel=0.05)


def test_sketch_estimates_stay_within_tolerance_at_high_cardinality(spark, exports):
    for school, students in {1: range(60_000), 2: range(40_000, 100_000)}.items():
        marks = [
            {"student_id": str(student), "mark_date": "9/5/25"} for student in students
        ]
        edge_cases = [
            {"student_id": "1", "mark_code": code}
            for code in (None, "", " ", "a", "A", "A")
        ]
        exports.drop(
            "attendance_marks", "2025-09-06", marks + edge_cases, school_id=school
        )
    exports.drop(
        "grades",
        "2025-09-06",
        [build_csv_line({4: "1", 5: "Art", 9: str(i / 500)}) for i in range(50_000)],
    )

    overall = (
        approx_students_marked(spark, exports.folder).filter("level = 'all'").first()
    )
    assert (overall.marks, overall.students) == (
        120_000,
        pytest.approx(100_000, rel=0.05),
    )
    profiles = {
        row.column_name: row[3:]
        for row in approx_column_profile(spark, exports.folder).collect()
    }
    assert profiles["student_id"] == (120_012, 0, 5, pytest.approx(100_000, rel=0.05))
    assert (profiles["mark_code"], profiles["yog"]) == (
        (120_012, 120_006, 1, 4),
        (120_012, 120_012, None, 0),
    )
    assert approx_grade_quantiles(spark, exports.folder).first()[3:] == pytest.approx(
        (10, 50, 90), abs=1
    )


def test_quantiles_are_observed_grades_within_one_percent_rank_error(spark, rough_dir):
    grades_sql = f"""SELECT course, entry_id // 100, list(grade_percent) FROM ({GRADES_SQL})
                 WHERE course IS NOT NULL AND grade_percent IS NOT NULL GROUP BY ALL"""
    groups = {
        (course, month): values
        for course, month, values in query_rows(grades_sql, rough_dir)
    }
    estimates = approx_grade_quantiles(spark, rough_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in estimates:
        values = groups[row.course, row.load_month]
        for name, quantile in QUANTILES.items():
            assert row[name] in values
            assert (
                sum(value < row[name] for value in values) / len(values)
                <= quantile + 0.01
            )
            assert (
                sum(value <= row[name] for value in values) / len(values)
                >= quantile - 0.01
            )
