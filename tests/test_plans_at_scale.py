"""Check that physical plans scale when no input is small enough to broadcast."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rollcall import Workspace
from rollcall.jobs import JOBS
from rollcall.loads.academics import GRADES
from rollcall.loads.catalog import LOADS
from rollcall.loads.day_counts import TOTAL_ATTENDANCE
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.operators.batches import get_batch_date_ranges, join_later_date_ranges
from rollcall.operators.lookups import skew_safe_left_join
from rollcall.operators.ranking import keep_max_per_group, top_n_per_group
from rollcall.operators.running import (
    LINES_PER_BLOCK,
    with_running_values,
    forward_fill,
)
from rollcall.operators.shares import ROWS_PER_TASK

UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BroadcastExchange|SinglePartition|Python|Pandas|Arrow"


@pytest.fixture
def large(spark):
    """Return a session that simulates large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(LINES_PER_BLOCK, "20")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of_job(large, sample_dir, plan_of, monkeypatch):
    """Return a function that runs a job and captures the plans of its intermediate writes and final result."""

    def capture_plans(job: str) -> str:
        written_dfs, write = [], DataFrameWriter.parquet

        def record_write(writer, *args, **kwargs):
            written_dfs.append(writer._df)
            write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
        large.conf.set("spark.sql.maxMetadataStringLength", "1000")
        result_df = JOBS[job](large, sample_dir)
        return "".join(map(plan_of, [*written_dfs, result_df]))

    return capture_plans


@pytest.fixture
def skewed(large):
    """Return a skewed DataFrame in which one school's single file accounts for a third of the rows."""
    school_expr = "if(id % 3 = 0, 0, id % 100)"
    return large.range(60_000, numPartitions=8).selectExpr(
        f"{school_expr} AS school_id",
        f"{school_expr} AS file_id",
        "id + 1 AS line_no",
        "md5(string(id)) AS text",
        "date_add(DATE '2025-09-01', int(id % 7)) AS run_date",
        "date_add(DATE '2025-08-01', int(id % 11)) AS date",
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: keep_max_per_group(df, ["school_id"], "file_id"),
        lambda df: join_later_date_ranges(df, get_batch_date_ranges(df), "anti"),
        lambda df: skew_safe_left_join(
            df.select("school_id").distinct(), df, ["school_id"]
        ),
    ],
    ids=["own aggregate", "date spans", "hot right side"],
)
def test_aqe_splits_skewed_school_partition(skewed, plan_of, join):
    result_df = join(skewed).groupBy("school_id").agg(F.max("text"))
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_large_file_is_distributed_across_tasks(skewed):
    filled_df = with_running_values(
        skewed, filled=forward_fill(F.col("text"))
    ).withColumn("task", F.spark_partition_id())
    partition_sizes = [
        row[1] for row in filled_df.groupBy("task").agg(F.count("filled")).collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_top_n_applies_limit_before_shuffle(skewed, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        plan_of(top_n_per_group(skewed, ["school_id"], ["text"], 5)),
    )


@pytest.mark.parametrize("load", LOADS, ids=lambda load: load.name)
def test_load_avoids_broadcasts_single_partitions_and_python_udfs(
    large, sample_dir, plan_of, load
):
    plan = plan_of(load.compute(Workspace(large, sample_dir)))
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plan)
    assert not re.search(r"windowspecdefinition\((?![^(]*_block)[^(]*line_no", plan)


@pytest.mark.parametrize("job", ["class_cuts", "mail_near_matches", "repeated_files"])
def test_row_comparison_avoids_cartesian_product(plans_of_job, job):
    plans = plans_of_job(job)
    assert ".parquet" in plans and not re.search(UNSCALABLE_PLAN_PATTERN, plans)


@pytest.mark.parametrize(
    ("job", "sources"),
    [
        ("absence_streaks", "attendance_marks"),
        ("class_cuts", "attendance_marks half_day_marks schedule_rows"),
        ("class_weekly_marks", "attendance_marks schedule_rows"),
        ("roster_changes", "roster_rows"),
        ("teacher_grade_distribution", "report_lines"),
        (
            "student_profile",
            "attendance_marks behavior_referrals medical_notes report_lines report_lines roster_rows",
        ),
    ],
)
def test_report_parses_each_source_once(plans_of_job, large, job, sources):
    large.conf.unset(LINES_PER_BLOCK)
    scans = re.findall(
        r"/(\w+)\.parquet\].*ReadSchema: struct<(.*)>", plans_of_job(job)
    )
    keys = {"school_id", "run_date", "report_type"}
    assert (
        sorted(
            table
            for table, schema in scans
            if set(re.findall(r"(\w+):", schema)) - keys
        )
        == sources.split()
    )


def test_mark_deduplication_and_count_shuffles_are_sized_by_row_count(
    plans_of_job, large, sample_dir
):
    mark_count = Workspace(large, sample_dir).exports.table("attendance_marks").count()
    rows_per_task = mark_count // (2 * large.sparkContext.defaultParallelism + 9)
    large.conf.set(ROWS_PER_TASK, str(rows_per_task))
    shuffles = re.findall(
        r"Exchange hashpartitioning\((school_id#.*), (\d+)\)",
        plans_of_job("class_weekly_marks"),
    )
    partition_counts = [
        int(count) for key, count in shuffles if re.search(r"\b(code|week_start)#", key)
    ]
    assert partition_counts == [math.ceil(mark_count / rows_per_task)] * 2


def test_filter_is_pushed_down_and_lines_are_split_once(spark, sample_dir, plan_of):
    plan = plan_of(GRADES.compute(Workspace(spark, sample_dir)), "formatted")
    assert re.search(r"PushedFilters: .*EqualTo\(report_type,grades\)", plan)
    assert plan.count("split(line_text") == 1


def test_section_repair_shuffles_raw_text_instead_of_parsed_cells(
    large, sample_dir, plan_of
):
    plan = plan_of(TOTAL_ATTENDANCE.compute(Workspace(large, sample_dir)), "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert any("line_text" in columns for columns in shuffle_inputs)
    assert not any("cells" in columns for columns in shuffle_inputs)


def test_report_prunes_unused_source_columns(spark, sample_dir, plan_of):
    marks_df = ATTENDANCE_DETAIL.table(Workspace(spark, sample_dir), having=["date"])
    scans = " ".join(
        re.findall(
            r"ReadSchema: .*", plan_of(marks_df.select("id", "date"), "formatted")
        )
    )
    assert set(re.findall(r"(\w+):\w", scans)) == {
        "school_id",
        "run_date",
        "student_id",
        "mark_date",
    }
