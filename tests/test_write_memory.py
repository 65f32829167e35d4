"""Test that per-task memory stays bounded as the input grows. All schools and students are synthetic."""

import pytest

from rollcall.jobs import JOBS
from rollcall.session import (
    PARTITIONED_WRITE_CONF,
    MAX_FILE_WRITERS_KEY,
    ADVISORY_PARTITION_SIZE_KEY,
    divided_write,
)
from rollcall.sinks.partitions import BY_SCHOOL
from rollcall.sinks.store import Store
from tests.task_figures import joins_run, stages_run

ROWS = 137


@pytest.fixture
def sorted_writes(spark, exports):
    """Return a function that runs a job on one report batch and counts the write stages that buffer it in memory."""

    def count_sorted_writes(job: str, report: str, **values: str) -> int:
        exports.drop(
            report,
            "2026-02-09",
            [{"student_id": str(student_id), **values} for student_id in range(ROWS)],
        )
        with stages_run(spark) as stages:
            JOBS[job](spark, exports.folder).collect()
        write_stages = [stage for stage in stages if stage.rows_written == ROWS]
        assert len(write_stages) >= 2
        return sum(stage.task_memory > 0 for stage in write_stages)

    return count_sorted_writes


@pytest.fixture
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_large_partition_is_sorted_across_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "64m")
    df = session.range(400_000, numPartitions=8).selectExpr(
        "1L AS school_id", "sha2(string(id), 256) AS text"
    )
    with stages_run(spark) as stages:
        write_result = Store(session, str(tmp_path)).write(df, BY_SCHOOL)
    (write_stage,) = [stage for stage in stages if stage.rows_written]
    assert (
        write_stage.rows_written == 400_000 and len(write_result.rows.inputFiles()) >= 3
    )


def test_session_conf_is_restored_after_last_overlapping_write_even_on_failure(spark):
    session = spark.newSession()
    session.conf.set(ADVISORY_PARTITION_SIZE_KEY, "77m")
    original_conf = session.conf.getAll
    first_write = divided_write(session)
    first_write.__enter__()
    with pytest.raises(RuntimeError, match="made to stop"), divided_write(session):
        first_write.__exit__(None, None, None)
        assert (
            session.conf.get(MAX_FILE_WRITERS_KEY)
            == PARTITIONED_WRITE_CONF[MAX_FILE_WRITERS_KEY]
        )
        raise RuntimeError("made to stop")
    assert session.conf.getAll == original_conf


def test_task_writes_more_partitions_than_max_file_writers(spark, tmp_path):
    num_days = 3 * int(PARTITIONED_WRITE_CONF[MAX_FILE_WRITERS_KEY])
    df = spark.range(5 * num_days).selectExpr(
        "id", f"date_add(DATE '2025-09-01', int(id % {num_days})) AS run_date"
    )
    store = Store(spark, str(tmp_path))
    store.append_csv("archive", df, "run_date")
    assert (
        len(store.folders("archive")) == num_days
        and sorted(store.read("archive").collect()) == df.collect()
    )


def test_interrupted_and_restarted_replace_sorts_only_table_writes(sorted_writes):
    assert sorted_writes("replace_interrupted", "schedule_rows") == 2


def test_schedules_are_archived_without_sorting(sorted_writes):
    assert sorted_writes("schedules_load", "schedule_rows") == 1


def test_restore_cleans_and_archives_marks_without_sorting(sorted_writes):
    assert (
        sorted_writes("archive_restore_as_of", "attendance_marks", mark_date="1/8/26")
        == 1
    )


def test_newsletter_run_sorts_marks_only_for_table_write(sorted_writes):
    assert sorted_writes("newsletter_run", "attendance_marks", mark_date="1/8/26") == 1


def test_weekly_run_appends_and_archives_without_sorting(sorted_writes):
    assert sorted_writes("weekly_report_run", "roster_rows") == 0


def test_large_school_is_sorted_across_tasks_even_if_input_fits_one_partition(
    spark, exports
):
    schedule_df = spark.range(400_000, numPartitions=8).selectExpr(
        "1L AS file_id",
        "1L AS school_id",
        "DATE '2025-09-01' AS run_date",
        "string(id) AS student_id",
        "sha2(string(id), 256) AS class_title",
    )
    schedule_df.write.mode("append").parquet(f"{exports.folder}/schedule_rows.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    result_df = JOBS["schedules_load"](session, exports.folder)
    rows_per_file = [
        count for _, count in result_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 400_000 and max(rows_per_file) <= 150_000


def test_grades_week_lookup_uses_shuffled_hash_join_when_broadcast_is_disabled(
    no_broadcasts, exports
):
    exports.drop(
        "grades", "2026-02-09", ["2027,Ann,,,1,Math,,Roe,,91.5 A"], week_label="W07"
    )
    exports.drop("grades", "2026-02-16", ["2027,Bo,,,2,Math,,Roe,,81.5 B"])
    with joins_run(no_broadcasts) as joins:
        grades_df = JOBS["grades_load"](no_broadcasts, exports.folder)
    assert sorted(grades_df.select("id", "week").collect()) == [(1, "W07"), (2, None)]
    assert joins == {"ShuffledHashJoin"}


def test_restore_replays_batches_with_shuffled_hash_join_when_broadcast_is_disabled(
    no_broadcasts, exports
):
    for student_id, run_date in enumerate(["2026-01-09", "2026-01-16", "2026-02-09"]):
        exports.drop(
            "attendance_marks",
            run_date,
            [{"student_id": str(student_id), "mark_date": "1/8/26"}] * 2,
        )
    with joins_run(no_broadcasts) as joins:
        restored_df = JOBS["archive_restore_as_of"](no_broadcasts, exports.folder)
    assert restored_df.select("entry_id", "id").collect() == [(20260116, 1)] * 2
    assert joins == {"ShuffledHashJoin"}
