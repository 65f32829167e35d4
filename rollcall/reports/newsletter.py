"""Weekly attendance metrics for the school newsletter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.school import is_absence
from rollcall.loads.current_roster import current_roster
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.loads.swipes import HALL_SWEEPS, TARDY_SWIPES
from rollcall.operators.columns import drop_nulls, union_by_name
from rollcall.operators.lookups import lookup
from rollcall.schemas import STUDENT_KEY
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace


def newsletter_weekly_figures(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count absences, half days, tardy swipes and hall sweeps per school, cohort and week (starting Monday).

    Each metric counts distinct student-days, so multiple marks or swipes on one day count once.
    ``students`` counts the students with at least one such day. The cohort is the graduation year on
    the current roster; students without one are grouped under a null cohort.
    """
    workspace = Workspace(spark, exports_dir, settings)
    sources = {
        "absent_days": ATTENDANCE_DETAIL.student_days(workspace, "code").filter(
            is_absence(F.col("code"))
        ),
        "half_days": HALF_DAY.student_days(workspace),
        "tardy_days": TARDY_SWIPES.table(workspace),
        "sweep_days": HALL_SWEEPS.table(workspace),
    }
    events = union_by_name(
        df.select(*STUDENT_KEY, "date", F.lit(metric).alias("figure"))
        for metric, df in sources.items()
    )

    # A weekday bitmask deduplicates days and lets partial aggregation emit one row per student and week before the shuffle.
    weekday_bit = F.expr("shiftleft(1, weekday(date))")
    count_exprs = [
        F.bit_count(F.bit_or(F.when(F.col("figure") == metric, weekday_bit))).alias(
            metric
        )
        for metric in sources
    ]
    weekly_counts = (
        drop_nulls(events, "id", "date")
        .groupBy(*STUDENT_KEY, F.trunc("date", "week").alias("week_start"))
        .agg(*count_exprs)
    )

    counts_with_cohort = lookup(
        weekly_counts,
        current_roster(workspace).select(*STUDENT_KEY, "yog"),
        STUDENT_KEY,
    )
    sum_exprs = [F.zeroifnull(F.sum(metric)).alias(metric) for metric in sources]
    return counts_with_cohort.groupBy("school_id", "yog", "week_start").agg(
        *sum_exprs, F.count("*").alias("students")
    )
