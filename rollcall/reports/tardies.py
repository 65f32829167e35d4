"""Tardiness reports based on card reader swipes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.school import is_absence, is_tardy
from rollcall.functions.text import matches_any_word
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.swipes import SWIPE_LOG
from rollcall.operators.lookups import lookup
from rollcall.operators.ranking import top_n_per_group
from rollcall.schemas import STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

TARDY_LEADERS_TOP_N = 5


def count_daily_tardy_swipes(swipes: DataFrame) -> DataFrame:
    """Count tardy swipes per school, student id and date."""
    tardy_swipes = swipes.filter(
        F.col("date").isNotNull() & matches_any_word(F.col("status"), "tardy")
    )
    return tardy_swipes.groupBy(*STUDENT_KEY, "date").agg(F.count("*").alias("swipes"))


def tardy_leaders(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five students by tardy days per school and month, with their running totals."""
    daily_counts = count_daily_tardy_swipes(
        SWIPE_LOG.table(Workspace(spark, exports_dir, settings))
    )
    monthly_counts = daily_counts.groupBy(
        *STUDENT_KEY, F.trunc("date", "month").alias("month")
    ).agg(F.count("*").alias("tardy_days"))
    monthly_counts = monthly_counts.withColumn(
        "days_so_far",
        F.sum("tardy_days").over(Window.partitionBy(*STUDENT_KEY).orderBy("month")),
    )
    top_students = top_n_per_group(
        monthly_counts,
        ["school_id", "month"],
        [F.desc("tardy_days"), "id"],
        TARDY_LEADERS_TOP_N,
    )
    return top_students.select(
        "school_id", "month", "place", "id", "tardy_days", "days_so_far"
    )


def swipe_mark_reconciliation(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return student-days with a tardy swipe but no tardy mark, or a tardy mark but no tardy swipe.

    Only the dates from a school's first tardy swipe to its last are compared.
    """
    workspace = Workspace(spark, exports_dir, settings)
    swipes = materialize(count_daily_tardy_swipes(SWIPE_LOG.table(workspace)))
    date_ranges = swipes.groupBy("school_id").agg(
        F.min("date").alias("since"), F.max("date").alias("until")
    )
    in_date_range = F.col("date").between(F.col("since"), F.col("until"))
    code = F.col("code")
    marks = (
        lookup(
            ATTENDANCE_DETAIL.table(workspace, having=["id", "date"]),
            date_ranges,
            ["school_id"],
            "semi",
            in_date_range,
        )
        .groupBy(*STUDENT_KEY, "date")
        .agg(
            F.count_if(is_tardy(code)).alias("tardy_marks"),
            F.bool_or(is_absence(code)).alias("absent"),
        )
    )
    student_days = swipes.join(marks, [*STUDENT_KEY, "date"], "full").fillna(
        {"swipes": 0, "tardy_marks": 0}
    )
    has_swipe = F.col("swipes") > 0
    finding = (
        F.when(~has_swipe, "mark_without_swipe")
        .when(F.col("absent"), "swiped_but_absent")
        .otherwise("swipe_without_mark")
    )
    unmatched = student_days.filter(has_swipe != (F.col("tardy_marks") > 0))
    return unmatched.select(
        *STUDENT_KEY, "date", finding.alias("finding"), "swipes", "tardy_marks"
    )
