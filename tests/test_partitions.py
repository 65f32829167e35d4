"""Check that writes rewrite only affected partitions and are visible under the published table name."""

from datetime import date
from itertools import product

import pytest

from rollcall.loads.academics import SCHEDULES
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.students import STUDENT_EMAILS
from rollcall.plans.drills import simulate_crash_before_commit
from rollcall.plans.publishing import publish
from rollcall.sinks.partitions import part_of
from rollcall.sinks.store import Store
from rollcall.streaming.behavior import REFERRAL_HISTORY
from tests.compare import assert_same_rows
from tests.samples import make_df

SCHOOLS = range(24)
MONTHS = (9, 10, 11, 12)


def get_changed_partitions(before: Store, after: Store) -> set[str]:
    return {part_of(folder) for folder in set(before.folders()) ^ set(after.folders())}


def compact_store(store: Store) -> Store:
    store.compact()
    store.commit()
    assert len(store.folders()) == len(set(map(part_of, store.folders())))
    return store


def marks(student_id: int, *mark_dates: str) -> list[dict]:
    return [
        {"student_id": str(student_id), "mark_date": mark_date}
        for mark_date in mark_dates
    ]


def test_date_range_replace_rewrites_one_month_of_one_bucket(work, exports):
    for school in SCHOOLS:
        mark_dates = [f"{month}/{day}/25" for month, day in product(MONTHS, (1, 2))]
        exports.drop(
            "attendance_marks", "2025-12-20", marks(1, *mark_dates), school_id=school
        )
    before = ATTENDANCE_DETAIL.update(work)
    assert len(before.folders()) >= 5 * len(MONTHS)

    for run_date, mark_date in [("2025-12-21", "10/2/25"), ("2025-12-22", "11/1/25")]:
        exports.drop("attendance_marks", run_date, marks(2, mark_date), school_id=3)
        after = ATTENDANCE_DETAIL.update(work)
        assert len(get_changed_partitions(before, after)) == 1
        assert len(get_changed_partitions(before, compact_store(after))) == 1
        before = after
    assert_same_rows(ATTENDANCE_DETAIL.read(before), ATTENDANCE_DETAIL.compute(work))


def test_non_overlapping_batch_is_written_once(work, exports):
    exports.drop("attendance_marks", "2025-09-02", marks(1, "9/1/25"))
    before = ATTENDANCE_DETAIL.update(work)
    unreferenced_folders = before.unlisted_folders()
    exports.drop("attendance_marks", "2025-09-03", marks(1, "9/2/25"))
    after = ATTENDANCE_DETAIL.update(work)
    assert (
        set(before.folders()) < set(after.folders())
        and after.unlisted_folders() == unreferenced_folders
    )


def test_school_overwrite_rewrites_one_bucket(work, exports):
    for school in SCHOOLS:
        exports.drop(
            "schedule_rows", "2025-09-01", [{"student_id": "1"}], school_id=school
        )
    before = SCHEDULES.update(work)
    assert len(before.folders()) >= 5

    for run_date in ("2025-10-01", "2025-11-01"):
        exports.drop("schedule_rows", run_date, [{"student_id": "2"}], school_id=3)
        after = SCHEDULES.update(work)
        assert len(get_changed_partitions(before, compact_store(after))) == 1
        assert set(before.folders()) - set(after.folders()) <= {
            folder
            for folder in before.folders()
            if folder.startswith(tuple(after.unlisted_folders()))
        }
        assert not any(
            folder.startswith(tuple(after.unlisted_folders()))
            for folder in after.folders()
        )
        before = after
    assert_same_rows(SCHEDULES.read(before), SCHEDULES.compute(work))


def test_streaming_upsert_rewrites_one_month_of_one_bucket(spark, work, exports):
    def run_stream() -> Store:
        REFERRAL_HISTORY.follow(
            work.exports.stream("behavior_referrals"), work
        ).awaitTermination()
        return work.store(REFERRAL_HISTORY.name)

    referrals = [
        {"student_id": "1", "referral_date": f"2025-{month:02}-01"} for month in MONTHS
    ]
    for school in SCHOOLS:
        exports.drop("behavior_referrals", "2025-12-20", referrals, school_id=school)
    before = run_stream()
    for referral in referrals[:2]:
        exports.drop(
            "behavior_referrals",
            "2025-12-21",
            [referral | {"is_resolved": "Yes"}],
            school_id=3,
        )
        after = run_stream()
        assert len(get_changed_partitions(before, compact_store(after))) == 1
        before = after

    assert_same_rows(
        before.read().groupBy("is_open").count(),
        [(False, 2), (True, len(SCHOOLS) * len(MONTHS) - 2)],
    )
    pruned_df = before.read(
        near=make_df(spark, "school_id bigint, date date", [(3, date(2025, 9, 1))])
    )
    assert (
        len(pruned_df.inputFiles()) == len(MONTHS)
        and 0 < pruned_df.count() < len(SCHOOLS) / 2
    )


def test_published_table_reflects_every_commit_and_no_uncommitted_writes(
    spark, work, exports
):
    def read_published_rows() -> list:
        return spark.newSession().sql("SELECT id FROM timetables.seats").collect()

    publish(SCHEDULES, work, "timetables.seats")
    assert (
        read_published_rows() == []
        and spark.table("timetables.seats").schema.simpleString()
        == SCHEDULES.schema.simpleString()
    )
    exports.drop(
        "schedule_rows",
        "2025-09-01",
        [{"student_id": "1"}, {"student_id": "unreadable"}],
    )
    SCHEDULES.run(work)
    exports.drop("schedule_rows", "2025-10-01", [{"student_id": "2"}])
    simulate_crash_before_commit(SCHEDULES, work)
    assert_same_rows(read_published_rows(), [(1,)])

    version = compact_store(SCHEDULES.update(work)).version
    publish(SCHEDULES, work, "timetables.seats")
    assert_same_rows(read_published_rows(), [(2,)])
    assert work.store(SCHEDULES.name).version == version
    assert (
        spark.table("timetables.seats").schema.simpleString()
        == SCHEDULES.schema.simpleString()
    )
    with pytest.raises(ValueError, match="dataset.table"):
        publish(STUDENT_EMAILS, work, "mail.accounts")
