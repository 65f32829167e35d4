"""Attendance rate reports, computed from counts of days enrolled and days present."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numbers import percentage
from rollcall.loads.current_roster import current_roster
from rollcall.loads.day_counts import TOTAL_ATTENDANCE, WEEKLY_ATTENDANCE
from rollcall.operators.batches import with_adjacent_entry_ids
from rollcall.operators.ranking import (
    keep_max_per_group,
    last_row_per_group,
    rank_descending,
    top_n_per_group,
)
from rollcall.schemas import STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

MOST_IMPROVED_TOP_N = 10
_DAY_COUNT_COLUMNS = ("days_enrolled", "days_present", "days_excused")


def has_rate() -> Column:
    """Return whether an attendance rate can be computed from a row's day counts."""
    return (F.col("days_enrolled") > 0) & F.col("days_present").isNotNull()


def is_chronically_absent() -> Column:
    """Return whether at least 10% of enrolled days were missed, including excused absences."""
    return 10 * (F.col("days_enrolled") - F.col("days_present")) >= F.col(
        "days_enrolled"
    )


def get_year_to_date_attendance(day_counts: DataFrame) -> DataFrame:
    """Return each student's last row (by file and line) with a computable rate in their school's latest load."""
    counts = materialize(
        day_counts.select(
            *STUDENT_KEY, "entry_id", "file_id", "line_no", "name", *_DAY_COUNT_COLUMNS
        )
    )
    latest_counts = keep_max_per_group(counts, ["school_id"], "entry_id").filter(
        has_rate()
    )
    return last_row_per_group(
        latest_counts,
        STUDENT_KEY,
        ["file_id", "line_no"],
        ["name", *_DAY_COUNT_COLUMNS],
    )


def attendance_rates_rollup(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute year-to-date attendance rates per cohort, per school and overall, weighted by enrolled days."""
    workspace = Workspace(spark, exports_dir, settings)
    cohorts = current_roster(workspace).select(*STUDENT_KEY, "yog")
    students = get_year_to_date_attendance(TOTAL_ATTENDANCE.table(workspace)).join(
        cohorts, list(STUDENT_KEY), "left"
    )
    level = (
        F.when(F.grouping("school_id") == 1, "all")
        .when(F.grouping("yog") == 1, "school")
        .otherwise("cohort")
    )
    totals = students.rollup("school_id", "yog").agg(
        level.alias("level"),
        F.count("*").alias("students"),
        *[F.sum(F.zeroifnull(name)).alias(name) for name in _DAY_COUNT_COLUMNS],
    )
    enrolled, present, excused = map(F.col, _DAY_COUNT_COLUMNS)
    return totals.select(
        "level", "school_id", "yog", "students", *_DAY_COUNT_COLUMNS
    ).withColumns(
        {
            "att_percentage": percentage(present, enrolled),
            "excused_percentage": percentage(present + excused, enrolled),
        }
    )


def chronic_absence(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return students who missed at least 10% of their enrolled days, ranked by absence rate within each school."""
    students = get_year_to_date_attendance(
        TOTAL_ATTENDANCE.table(Workspace(spark, exports_dir, settings))
    )
    days_missed = F.col("days_enrolled") - F.col("days_present")
    chronic_absentees = students.filter(is_chronically_absent()).select(
        *STUDENT_KEY,
        "name",
        "days_enrolled",
        days_missed.alias("days_missed"),
        (days_missed / F.col("days_enrolled")).alias("missed_share"),
    )
    return rank_descending(
        chronic_absentees, ["school_id"], "missed_share", "school_rank", step=0.001
    )


def attendance_most_improved(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten students per school and weekly load by attendance rate gain since the previous load."""
    weekly_counts = WEEKLY_ATTENDANCE.table(
        Workspace(spark, exports_dir, settings)
    ).filter(has_rate())
    weekly_rates = weekly_counts.withColumn(
        "att_percentage", percentage(F.col("days_present"), F.col("days_enrolled"))
    )
    deduped_rates = materialize(
        last_row_per_group(
            weekly_rates,
            [*STUDENT_KEY, "entry_id"],
            ["file_id", "line_no"],
            ["att_percentage"],
        )
    )

    student_window = Window.partitionBy(*STUDENT_KEY).orderBy("entry_id")
    in_previous_load = F.lag("entry_id").over(student_window) == F.col(
        "previous_entry_id"
    )
    gains = (
        with_adjacent_entry_ids(deduped_rates)
        .withColumn(
            "previous_percentage",
            F.when(in_previous_load, F.lag("att_percentage").over(student_window)),
        )
        .withColumn(
            "gain", F.round(F.col("att_percentage") - F.col("previous_percentage"), 4)
        )
        .filter(F.col("gain") > 0)
    )
    top_gains = top_n_per_group(
        gains, ["school_id", "entry_id"], [F.desc("gain"), "id"], MOST_IMPROVED_TOP_N
    )
    return top_gains.select(
        "school_id",
        "entry_id",
        "place",
        "id",
        "att_percentage",
        "previous_percentage",
        "gain",
    )
