"""Tests for write modes under reruns, late-arriving files and failures."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rollcall import Workspace
from rollcall.audits.reconciliation import range_replace_audit
from rollcall.loads.academics import SCHEDULES
from rollcall.loads.catalog import LOADS
from rollcall.loads.current_roster import current_roster
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.students import ALL_STUDENTS, ROSTER
from rollcall.plans.archives import restore
from rollcall.schemas import parse_schema
from rollcall.sinks.modes import ARCHIVE
from rollcall.sinks.quarantine import QUARANTINE
from tests.compare import assert_same_rows
from tests.samples import make_df, build_csv_line
from tests.together import run_checks_concurrently


def with_failing_tasks(load):
    """Return a copy of the load whose cleaning step fails during task execution."""
    error = F.raise_error("made to fail")
    return replace(
        load, clean=lambda df, work: load.clean(df, work).withColumn("id", error)
    )


def replay_batches(batches: dict) -> tuple[list, list]:
    """Apply each batch in order as a delete and insert, and return the (school, id, date) rows and audit records."""
    table, audit = [], []
    for (school, run_date), rows in sorted(batches.items()):
        dates = {day for _, _, day in rows if day}
        min_date, max_date = min(dates, default=None), max(dates, default=None)
        deleted_rows = [
            row
            for row in table
            if row[0] == school and row[2] and dates and min_date <= row[2] <= max_date
        ]
        table = [row for row in table if row not in deleted_rows] + rows
        lost_dates = {day for _, _, day in deleted_rows} - dates
        row_count = sum(row[0] == school for row in table)
        audit.append(
            (
                school,
                run_date,
                min_date,
                max_date,
                len(rows),
                len(deleted_rows),
                len(lost_dates),
                row_count,
            )
        )
    return table, audit


def test_date_range_replace_handles_partial_and_out_of_order_batches(
    spark, work, exports
):
    rng, start = random.Random(1), date(2025, 9, 1)
    files = []
    for file_index in range(40):
        week = rng.randrange(10)
        days = [
            start + timedelta(7 * week - rng.randrange(12))
            for _ in range(rng.randrange(4))
        ]
        files.append(
            (rng.randrange(2), start + timedelta(7 * week), file_index, [*days, None])
        )
    files.append((0, start + timedelta(21), 40, [date(1995, 1, 1)]))

    batches = {}
    for file_count, (school, run_date, student, days) in enumerate(files, start=1):
        rows = [
            {"student_id": str(student), "mark_date": day and f"{day:%m/%d/%y}"}
            for day in days
        ]
        exports.drop("attendance_marks", str(run_date), rows, school_id=school)
        batches.setdefault((school, run_date), []).extend(
            (school, student, day) for day in days
        )
        if file_count in (15, 30, len(files)):
            assert_same_rows(
                ATTENDANCE_DETAIL.run(work).select("school_id", "id", "date"),
                replay_batches(batches)[0],
            )

    assert_same_rows(
        range_replace_audit(spark, exports.folder), replay_batches(batches)[1]
    )
    as_of = start + timedelta(28)
    restored_df = restore(
        ATTENDANCE_DETAIL, work.store(ATTENDANCE_DETAIL.name), as_of
    ).select("school_id", "id", "date")
    assert_same_rows(
        restored_df,
        replay_batches({key: rows for key, rows in batches.items() if key[1] <= as_of})[
            0
        ],
    )


def test_rerun_is_idempotent_and_late_file_is_added_to_its_batch(work, exports):
    exports.drop(
        "roster_rows",
        "2025-08-22",
        [{"student_id": "1"}, {"student_id": "1"}, {"student_id": "x"}],
    )
    ROSTER.run(work)
    ROSTER.run(work)
    assert work.store(ROSTER.name).version == 1

    exports.drop("roster_rows", "2025-08-22", [{"student_id": "2"}])
    assert_same_rows(ROSTER.run(work).select("id"), [(1,), (1,), (2,)])
    store = work.store(ROSTER.name)
    assert (store.read(ARCHIVE).count(), store.read(QUARANTINE).count()) == (3, 1)


def test_task_retries_write_each_row_exactly_once(work, exports):
    @F.udf("bigint")
    def fail_first_attempt(student):
        if student == 900 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made to fail")
        return student

    exports.drop(
        "roster_rows",
        "2025-08-22",
        [{"student_id": str(student)} for student in range(1000)],
    )
    flaky_load = replace(
        ROSTER,
        clean=lambda df, work: ROSTER.clean(df, work).withColumn(
            "id", fail_first_attempt("id")
        ),
    )
    assert_same_rows(
        flaky_load.run(work).select("id"), [(student,) for student in range(1000)]
    )


def test_concurrent_runs_do_not_load_duplicates(work, exports):
    def clean_after_concurrent_run(df, work):
        ROSTER.run(work)
        return ROSTER.clean(df, work)

    exports.drop("roster_rows", "2025-08-22", [{"student_id": "1"}])
    assert_same_rows(
        replace(ROSTER, clean=clean_after_concurrent_run).run(work).select("id"), [(1,)]
    )
    assert work.store(ROSTER.name).version == 1


def test_only_newer_snapshot_overwrites_school_even_when_empty(work, exports):
    for school in (1, 2, 3, 4):
        exports.drop(
            "schedule_rows", "2025-09-01", [{"student_id": "1"}], school_id=school
        )
    SCHEDULES.run(work)
    exports.drop("schedule_rows", "2025-08-01", [{"student_id": "2"}], school_id=1)
    exports.drop("schedule_rows", "2025-09-01", [{"student_id": "2"}], school_id=2)
    exports.drop("schedule_rows", "2025-10-01", [{"student_id": "2"}], school_id=3)
    exports.drop(
        "schedule_rows", "2025-10-01", [{"student_id": "unreadable"}], school_id=4
    )

    with pytest.raises(PySparkException, match="made to fail"):
        with_failing_tasks(SCHEDULES).run(work)
    assert_same_rows(
        work.store(SCHEDULES.name).read().select("school_id", "id"),
        [(1, 1), (2, 1), (3, 1), (4, 1)],
    )
    assert_same_rows(
        SCHEDULES.run(work).select("school_id", "id"), [(1, 1), (2, 1), (2, 2), (3, 2)]
    )


def test_recreating_table_restores_declared_schema_unless_load_fails(
    spark, work, exports
):
    exports.drop(
        "all_students",
        "2025-09-01",
        ["Header", build_csv_line({0: "Ann", 1: "7", 5: "1/9/50", 12: "2027"})],
    )
    expected = [(1, 1, 2, "Ann", 7, date(1950, 1, 9), None, 2027, None)]
    assert_same_rows(ALL_STUDENTS.run(work), expected)
    work.store(ALL_STUDENTS.name).publish(make_df(spark, "other string", [("shape",)]))

    with pytest.raises(PySparkException, match="made to fail"):
        with_failing_tasks(ALL_STUDENTS).run(work)
    assert_same_rows(work.store(ALL_STUDENTS.name).read(), [("shape",)])
    assert_same_rows(ALL_STUDENTS.run(work), expected)
    assert work.store(ALL_STUDENTS.name).read(ARCHIVE).count() == 1


def test_schema_change_retains_previous_archive(work, exports):
    exports.drop(
        "all_students",
        "2025-09-01",
        ["Header", build_csv_line({0: "Ann", 1: "7", 12: "2027"})],
    )
    replace(ALL_STUDENTS, schema=parse_schema("name string")).run(work)
    exports.drop(
        "all_students",
        "2025-10-01",
        ["Header", build_csv_line({0: "Bo", 1: "8", 12: "2027"})],
    )

    store = ALL_STUDENTS.update(work)
    assert_same_rows(
        store.read("archive_until_version_1").select("name", "run_date"),
        [("Ann", date(2025, 9, 1))],
    )
    assert_same_rows(store.read(ARCHIVE).select("id"), [(8,)])
    assert not [folder for folder in store.unlisted_folders() if "/archive/" in folder]


def test_current_roster_handles_out_of_order_snapshots(work, exports):
    exports.drop(
        "roster_rows",
        "2025-10-01",
        [{"student_id": "1", "homeroom": "H2"}, {"student_id": "2"}],
    )
    exports.drop("roster_rows", "2025-10-01", [{"student_id": "1"}], school_id=2)
    current_roster(work)
    exports.drop("roster_rows", "2025-09-01", [{"student_id": "1", "homeroom": "H9"}])
    conflicting_rows = [
        {"student_id": "1", "student_name": name} for name in ("Al", "Bo", None)
    ]
    exports.drop("roster_rows", "2025-11-01", conflicting_rows)

    expected = [
        (1, 1, "Bo", None, None, 202509011, 202511011, True),
        (1, 2, None, None, None, 202510011, 202510011, False),
        (2, 1, None, None, None, 202510011, 202510011, True),
    ]
    assert_same_rows(current_roster(work), expected)
    assert_same_rows(current_roster(work), expected)
    assert work.store("current_roster").version == 2


@pytest.fixture(scope="module")
def loads_in_two_runs(request, spark, rough_dir):
    def check_incremental_load(load):
        work = Workspace(spark, rough_dir)
        load.run(work, work.exports.report(*load.reports).filter(F.hash("file_id") > 0))
        assert_same_rows(load.run(work), load.compute(work))

    yield from run_checks_concurrently(request, check_incremental_load)


@pytest.mark.parametrize("load", LOADS, ids=lambda load: load.name)
def test_two_incremental_runs_match_full_recompute(loads_in_two_runs, load):
    loads_in_two_runs[load].result()
