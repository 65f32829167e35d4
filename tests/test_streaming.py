"""Tests for streaming queries restarted for each micro-batch, with late data and partial batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from rollcall import Workspace
from rollcall.loads.balances import AMOUNT_SENTENCE
from rollcall.loads.day_counts import TOTAL_ATTENDANCE
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.students import MEDICAL_COMPLIANCE, ROSTER
from rollcall.reports.absences import count_daily_marks
from rollcall.sinks.store import ROWS, Store
from rollcall.streaming.balances import BALANCE_HISTORY
from rollcall.streaming.behavior import DAILY_EVENT_COUNTS, REFERRAL_HISTORY
from rollcall.streaming.deliveries import StreamingTable, merge_idempotently
from rollcall.streaming.loads import start_row_stream
from rollcall.streaming.visits import SWIPE_VISITS
from tests.compare import assert_same_rows
from tests.samples import make_df

DAY = date(2025, 9, 1)


def run_stream_and_read(table: StreamingTable, workspace: Workspace, source: str):
    table.follow(workspace.exports.stream(source), workspace).awaitTermination()
    return table.read(workspace)


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_micro_batch_is_applied_exactly_once_after_failure(
    work, exports, monkeypatch, committed
):
    table = StreamingTable(
        "ids", lambda store, df: store.append(ROWS, df.select("student_id"))
    )
    exports.drop("roster_rows", "2025-09-01", [{"student_id": "1"}])
    original_commit = Store.commit

    def failing_commit(store):
        if committed:
            original_commit(store)
        raise RuntimeError("made to stop")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made to stop"
    ):
        patched.setattr(Store, "commit", failing_commit)
        run_stream_and_read(table, work, "roster_rows")
    exports.drop("roster_rows", "2025-09-02", [{"student_id": "2"}])
    assert_same_rows(run_stream_and_read(table, work, "roster_rows"), [("1",), ("2",)])


def test_reset_checkpoint_raises_instead_of_skipping_batches(work):
    store = work.store("ids")
    merge_idempotently(store, None, 5, lambda store, df: None)
    with pytest.raises(RuntimeError, match="behind its tables"):
        merge_idempotently(work.store("ids"), None, 0, lambda store, df: None)


def test_batch_date_range_extends_across_micro_batches_and_supersedes_late_older_batches(
    work, exports
):
    def ingest_marks(run_date, *days):
        exports.drop(
            "attendance_marks",
            run_date,
            [{"student_id": "1", "mark_date": f"9/{day}/25"} for day in days],
        )
        start_row_stream(
            ATTENDANCE_DETAIL, work.exports.stream("attendance_marks"), work
        ).awaitTermination()

    exports.drop(
        "attendance_marks",
        "2025-09-20",
        [{"student_id": "1", "mark_date": "9/3/25"}] * 2,
    )
    ingest_marks("2025-09-10", 5)
    ingest_marks("2025-09-20", 7)
    ingest_marks("2025-09-15", 2, 4)
    assert_same_rows(
        count_daily_marks(work.store(ATTENDANCE_DETAIL.name).read()).drop("school_id"),
        [
            (date(2025, 9, 2), 20250915, 1, 1),
            (date(2025, 9, 3), 20250920, 2, 1),
            (date(2025, 9, 7), 20250920, 1, 1),
        ],
    )


def test_batch_and_row_stream_loads_of_a_table_are_mutually_exclusive(work, exports):
    exports.drop("roster_rows", "2025-09-01", [{"student_id": "1"}])
    start_row_stream(
        ROSTER, work.exports.stream("roster_rows"), work
    ).awaitTermination()
    exports.drop("roster_rows", "2025-09-02", [{"student_id": "2"}])
    assert_same_rows(ROSTER.run(work).select("id"), [(1,)])

    MEDICAL_COMPLIANCE.run(work)
    with pytest.raises(ValueError, match="load them again"):
        start_row_stream(MEDICAL_COMPLIANCE, work.exports.stream("medical_notes"), work)


def test_row_stream_rejects_reports_that_require_whole_files(work):
    with pytest.raises(ValueError, match="whole files"):
        start_row_stream(TOTAL_ATTENDANCE, work.exports.stream("report_lines"), work)


def test_student_id_is_forward_filled_across_micro_batches(work, exports):
    amount_line = f",{AMOUNT_SENTENCE}$ 5.00"
    lines = list(
        enumerate(
            [
                "Title",
                ",,,6",
                ",,,7",
                ",Fee",
                amount_line,
                ",,,unreadable",
                amount_line,
            ],
            start=1,
        )
    )
    metadata = {
        "file_id": 1,
        "school_id": 1,
        "run_date": DAY,
        "report_type": "statements",
    }
    for batch in (lines[:3], lines[3:4], lines[4:]):
        exports.add(
            "report_lines",
            [
                metadata | {"line_no": line_no, "line_text": text}
                for line_no, text in batch
            ],
        )
        history_df = run_stream_and_read(BALANCE_HISTORY, work, "report_lines")
    assert_same_rows(history_df, [(1, 1, 5, DAY, 7, 5.0)])


def test_daily_counts_deduplicate_events_and_group_late_data_by_event_date(
    work, exports
):
    event = {"event_date": str(DAY), "student_id": "1", "event_group": ""}
    exports.drop(
        "behavior_events", "2025-10-01", [event, event | {"event_group": "Minor"}]
    )
    run_stream_and_read(DAILY_EVENT_COUNTS, work, "behavior_events")
    duplicate = event | {"student_id": " 01", "event_group": None}
    exports.drop(
        "behavior_events",
        "2026-06-01",
        [duplicate, event | {"event_type": "Late"}, event | {"student_id": "x"}],
    )
    counts_df = run_stream_and_read(DAILY_EVENT_COUNTS, work, "behavior_events")
    assert_same_rows(counts_df, [(1, DAY, None, 2, 1), (1, DAY, "Minor", 1, 1)])


def test_referral_is_open_unless_resolved_in_latest_export(work, exports):
    def make_referral(student_id, is_resolved):
        return {
            "referral_date": str(DAY),
            "student_id": student_id,
            "is_resolved": is_resolved,
        }

    exports.drop(
        "behavior_referrals",
        "2025-11-01",
        [make_referral("1", "No"), make_referral("2", " YES")],
    )
    run_stream_and_read(REFERRAL_HISTORY, work, "behavior_referrals")
    exports.drop("behavior_referrals", "2025-10-01", [make_referral("1", "yes")])
    exports.drop("behavior_referrals", "2025-11-01", [make_referral("2", None)])
    october = date(2025, 10, 1)
    november = date(2025, 11, 1)
    assert_same_rows(
        run_stream_and_read(REFERRAL_HISTORY, work, "behavior_referrals").drop(
            "school_id", "date", "type", "teacher"
        ),
        [
            (1, october, november, october, True),
            (2, november, november, november, False),
        ],
    )


def test_late_swipe_merges_two_visits(spark, work, tmp_path):
    source_path = str(tmp_path / "swipes")
    for times in (["08:00:00", "08:10:00", "08:15:01"], ["08:05:00", "08:00:00"]):
        swipes_df = make_df(
            spark,
            "school_id bigint, id bigint, date date, time string",
            [(1, 7, DAY, time) for time in times],
        )
        swipes_df.write.mode("append").parquet(source_path)
        SWIPE_VISITS.follow(
            spark.readStream.schema(swipes_df.schema).parquet(source_path), work
        ).awaitTermination()
    assert_same_rows(
        SWIPE_VISITS.read(work),
        [
            (1, 7, DAY, "08:00:00", "08:10:00", 3),
            (1, 7, DAY, "08:15:01", "08:15:01", 1),
        ],
    )
