"""Reports on patterns in class-level attendance marks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import to_us_date
from rollcall.functions.numbers import to_integer
from rollcall.functions.school import is_absence, is_tardy
from rollcall.functions.sketches import distinct_sketch
from rollcall.functions.text import matches_any_word, trimmed
from rollcall.loads.academics import SCHEDULES
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.operators.columns import drop_nulls, with_columns_evaluated_once
from rollcall.operators.lookups import anti_join, lookup
from rollcall.operators.shares import repartition_by_row_count
from rollcall.schemas import STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

MIN_STREAK_DAYS = 3
COUNTED_CODES = {
    "absent": "A",
    "absent_excused": "AE",
    "tardy": "T",
    "tardy_excused": "TE",
}


def get_daily_attendance_flags(marks: DataFrame) -> DataFrame:
    """Return one row per school, id and date, flagging whether any mark was ``unexcused``, ``excused`` or ``tardy``."""
    code = F.col("code")
    conditions = {
        "unexcused": matches_any_word(code, "A"),
        "excused": matches_any_word(code, "AE"),
        "tardy": is_tardy(code),
    }
    return marks.groupBy(*STUDENT_KEY, "date").agg(
        *[F.bool_or(condition).alias(name) for name, condition in conditions.items()]
    )


def count_daily_marks(marks: DataFrame) -> DataFrame:
    """Count marks and distinct students per school and date, with the ``entry_id`` of their single source load."""
    by_day = marks.filter(F.col("date").isNotNull()).groupBy(
        "school_id", "date", "entry_id"
    )
    return by_day.agg(
        F.count("*").alias("marks"), F.count_distinct("id").alias("students")
    )


def absence_streaks(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find streaks of three or more consecutive school days on which a student was marked absent.

    A school day is a date on which the school has any mark, so weekends and holidays do not break a streak.
    """
    workspace = Workspace(spark, exports_dir, settings)
    marks = ATTENDANCE_DETAIL.student_days(workspace, "code")
    # The per-school date set and the per-student window are bounded: at most one entry per calendar day.
    school_dates = marks.groupBy("school_id").agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    )
    calendar = school_dates.select(
        "school_id", F.posexplode("dates").alias("day_no", "date")
    )
    absent_days = get_daily_attendance_flags(
        marks.filter(F.col("id").isNotNull() & is_absence(F.col("code")))
    )
    streak_id = F.col("day_no") - F.row_number().over(
        Window.partitionBy(*STUDENT_KEY).orderBy("date")
    )
    return (
        lookup(absent_days, calendar, ["school_id", "date"])
        .withColumn("streak", streak_id)
        .groupBy(*STUDENT_KEY, "streak")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("school_days"),
            F.count_if("unexcused").alias("unexcused_days"),
        )
        .filter(F.col("school_days") >= MIN_STREAK_DAYS)
        .drop("streak")
    )


def class_weekly_marks(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count absences and tardies per class section and week (starting Monday), alongside scheduled enrollment.

    Marks are deduplicated by student, class, date and code.
    """
    workspace = Workspace(spark, exports_dir, settings)
    code = F.col("code")
    marks = drop_nulls(
        ATTENDANCE_DETAIL.student_days(workspace, "course", "code"), "id", "course"
    )
    normalized_marks = marks.withColumns(
        {"code": F.upper(trimmed(code)), "week_start": F.trunc("date", "week")}
    )
    class_week_key = ["school_id", "course", "week_start"]
    distinct_marks = repartition_by_row_count(
        normalized_marks, ATTENDANCE_DETAIL.source_size(workspace), *class_week_key
    ).distinct()
    weekly_counts = distinct_marks.groupBy(*class_week_key).agg(
        *[
            F.count_if(code == value).alias(name)
            for name, value in COUNTED_CODES.items()
        ],
        F.count_if(code.isNull() | ~code.isin(*COUNTED_CODES.values())).alias(
            "other_marks"
        ),
        F.count_distinct("id").alias("students"),
    )
    by_section = SCHEDULES.table(workspace, having=["id"]).groupBy(
        "school_id", F.col("class_code").alias("course")
    )
    section_sizes = by_section.agg(F.count_distinct("id").alias("scheduled"))
    return lookup(weekly_counts, section_sizes, ["school_id", "course"]).fillna(
        {"scheduled": 0}
    )


def class_cuts(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find days on which a student had an unexcused absence from some scheduled classes but attended others.

    Days with a half-day record for the student are excluded, since the record explains the absence.
    """
    workspace = Workspace(spark, exports_dir, settings)
    schedule_key = [*STUDENT_KEY, "semester"]
    schedules = SCHEDULES.table(workspace, having=["id", "semester"])
    enrollments = materialize(
        schedules.select(*schedule_key, F.col("class_code").alias("course")).distinct()
    )
    absences = ATTENDANCE_DETAIL.student_days(
        workspace, "semester", "course", "code"
    ).filter(is_absence(F.col("code")))
    daily_absences = (
        lookup(absences, enrollments, [*schedule_key, "course"], "semi")
        .groupBy(*schedule_key, "date", "course")
        .agg(F.bool_or(matches_any_word(F.col("code"), "A")).alias("unexcused"))
        .groupBy(*schedule_key, "date")
        .agg(F.count("*").alias("missed"), F.count_if("unexcused").alias("unexcused"))
        .filter(F.col("unexcused") > 0)
    )
    scheduled_counts = enrollments.groupBy(*schedule_key).agg(
        F.count("*").alias("scheduled")
    )
    partial_days = lookup(
        daily_absences, scheduled_counts, schedule_key, "inner"
    ).filter(F.col("missed") < F.col("scheduled"))
    unexplained_days = anti_join(
        partial_days, HALF_DAY.student_days(workspace), [*STUDENT_KEY, "date"]
    )
    return unexplained_days.select(
        *STUDENT_KEY, "date", "scheduled", "missed", "unexcused"
    )


def approx_students_marked(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct students with marks by school and month, by school, by month and overall.

    One HyperLogLog sketch is stored per school and month, and the rollups merge these sketches instead
    of rescanning the marks. The ``marks`` count is exact.
    """
    workspace = Workspace(spark, exports_dir, settings)
    parsed_columns = {
        "id": to_integer(F.col("student_id")),
        "month": F.trunc(to_us_date(F.col("mark_date")), "month"),
    }
    marks = with_columns_evaluated_once(
        workspace.exports.table("attendance_marks"), parsed_columns
    ).dropna(subset=list(parsed_columns))
    sketches = marks.groupBy("school_id", "month").agg(
        F.count("*").alias("marks"), distinct_sketch(F.col("id")).alias("sketch")
    )
    level = F.get(
        F.lit(["school_month", "school", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        workspace.store("students_marked_sketches")
        .publish(sketches)
        .cube("school_id", "month")
        .agg(
            level.alias("level"),
            F.sum("marks").alias("marks"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("students"),
        )
        .select("level", "school_id", "month", "marks", "students")
    )
