"""Behavior, health and student profile reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import matches_any_word
from rollcall.loads.academics import GRADES, SCHEDULES
from rollcall.loads.balances import STATEMENT_BALANCES
from rollcall.loads.behavior import BEHAVIOR_EVENTS, BEHAVIOR_REFERRALS
from rollcall.loads.current_roster import DETAIL_COLUMNS, current_roster
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.students import MEDICAL_COMPLIANCE
from rollcall.operators.columns import union_by_name
from rollcall.operators.graphs import hops_from_sources
from rollcall.operators.lookups import lookup
from rollcall.operators.ranking import keep_max_per_group
from rollcall.reports.absences import get_daily_attendance_flags
from rollcall.reports.grades import FAILING_LETTER
from rollcall.schemas import STUDENT_KEY
from rollcall.session import run_concurrently, materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

PROFILE_COUNT_COLUMNS = (
    "absent_days",
    "tardy_days",
    "failing_courses",
    "referrals",
    "health_reasons",
)


def behavior_monthly_summary(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct behavior events, referrals and students involved per school, month and grade."""
    workspace = Workspace(spark, exports_dir, settings)
    common_columns = (*STUDENT_KEY, "date", "grade")
    is_positive = matches_any_word(F.col("event_group"), "positive").alias("positive")
    is_resolved = matches_any_word(F.col("is_resolved"), "yes").alias("resolved")
    events = (
        BEHAVIOR_EVENTS.table(workspace, having=["date"])
        .distinct()
        .select(*common_columns, is_positive)
    )
    referrals = (
        BEHAVIOR_REFERRALS.table(workspace, having=["date"])
        .distinct()
        .select(*common_columns, is_resolved)
    )
    return (
        events.unionByName(referrals, allowMissingColumns=True)
        .groupBy("school_id", F.trunc("date", "month").alias("month"), "grade")
        .agg(
            F.count_if("positive").alias("positive_events"),
            F.count_if(~F.col("positive")).alias("other_events"),
            F.count("resolved").alias("referrals"),
            F.count_if(~F.col("resolved")).alias("open_referrals"),
            F.count_distinct("id").alias("students"),
        )
    )


def student_profile(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per enrolled student with attendance, failing courses, referrals, health and balance.

    Every source is parsed once and aggregated to one row per student to avoid join fan-out.
    """
    workspace = Workspace(spark, exports_dir, settings)

    def aggregate_attendance() -> DataFrame:
        days_by_student = get_daily_attendance_flags(
            ATTENDANCE_DETAIL.student_days(workspace, "code")
        ).groupBy(*STUDENT_KEY)
        is_absent = F.col("unexcused") | F.col("excused")
        return days_by_student.agg(
            F.count_if(is_absent).alias("absent_days"),
            F.count_if("tardy").alias("tardy_days"),
        )

    def count_failing_courses() -> DataFrame:
        # Keep only the batch key of passing grades, since it is needed to find the school's latest batch.
        failure_columns = [
            F.when(F.col("letter_grade") == FAILING_LETTER, F.col(name)).alias(name)
            for name in ("id", "course")
        ]
        grades = materialize(
            GRADES.table(workspace)
            .select("school_id", "entry_id", *failure_columns)
            .distinct()
        )
        latest_grades = keep_max_per_group(grades, ["school_id"], "entry_id")
        return latest_grades.groupBy(*STUDENT_KEY).agg(
            F.count("course").alias("failing_courses")
        )

    def aggregate_admin_records() -> DataFrame:
        aggregates = [
            BEHAVIOR_REFERRALS.table(workspace)
            .distinct()
            .groupBy(*STUDENT_KEY)
            .agg(F.count("*").alias("referrals")),
            MEDICAL_COMPLIANCE.table(workspace)
            .groupBy(*STUDENT_KEY)
            .agg(F.count_distinct("reason").alias("health_reasons")),
            STATEMENT_BALANCES.table(workspace)
            .groupBy(*STUDENT_KEY)
            .agg(F.max("balance").alias("balance")),
        ]
        return materialize(union_by_name(aggregates))

    roster, *aggregates = run_concurrently(
        spark,
        lambda: current_roster(workspace),
        aggregate_attendance,
        count_failing_courses,
        aggregate_admin_records,
    )
    metrics = (
        union_by_name(aggregates)
        .groupBy(*STUDENT_KEY)
        .agg(*[F.max(name).alias(name) for name in (*PROFILE_COUNT_COLUMNS, "balance")])
    )
    students = roster.filter("active").select(*STUDENT_KEY, *DETAIL_COLUMNS)
    profiles = students.join(metrics, list(STUDENT_KEY), "left").fillna(
        0, subset=list(PROFILE_COUNT_COLUMNS)
    )
    return workspace.store("student_profile").publish(profiles)


def exposure_hops(
    spark: SparkSession,
    exports_dir: str,
    settings: Settings = DEFAULTS,
    disease: str = "measles",
    semester: str = "S2",
) -> DataFrame:
    """Count the shared-class hops from each student to the nearest student missing a health record for ``disease``.

    ``source_id`` is the smallest id among those nearest students. The hop count and ``source_id`` are
    both null if no such student is reachable.
    """
    workspace = Workspace(spark, exports_dir, settings)
    schedules = SCHEDULES.table(workspace, having=["id"]).filter(
        F.col("semester") == semester
    )
    noncompliant = MEDICAL_COMPLIANCE.table(workspace).filter(
        F.lower("reason").contains(disease.lower())
    )
    sources = noncompliant.select(
        *STUDENT_KEY, F.col("id").alias("source_id")
    ).distinct()
    class_enrollments = lookup(
        schedules.select(*STUDENT_KEY, "class_code").distinct(), sources, STUDENT_KEY
    )
    return hops_from_sources(
        class_enrollments, STUDENT_KEY, ["school_id", "class_code"], "source_id"
    )
