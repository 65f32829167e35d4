"""Reports on grades over time, per teacher and across schools."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numbers import safe_ratio
from rollcall.loads.academics import ASSIGNMENT_COUNTS, GRADES, GRADE_COUNT_COLUMNS
from rollcall.operators.ranking import keep_max_per_group, last_row_per_group
from rollcall.schemas import STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

FAILING_LETTER = "F"
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000


def grade_changes(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each student's grade change per course since the previous load with a grade, flagging new failures."""
    grades = GRADES.table(
        Workspace(spark, exports_dir, settings), having=["course", "grade_percent"]
    )
    student_course_key = [*STUDENT_KEY, "course"]
    latest_per_load = last_row_per_group(
        grades,
        [*student_course_key, "entry_id"],
        ["file_id", "line_no"],
        ["grade_percent", "letter_grade"],
    )
    history_window = Window.partitionBy(*student_course_key).orderBy("entry_id")
    is_failing = F.col("letter_grade").eqNullSafe(FAILING_LETTER)
    previous_percent = F.lag("grade_percent").over(history_window)
    return latest_per_load.select(
        *student_course_key,
        "entry_id",
        F.lag("entry_id").over(history_window).alias("previous_entry_id"),
        "grade_percent",
        previous_percent.alias("previous_percent"),
        (F.col("grade_percent") - previous_percent).alias("change"),
        (is_failing & ~F.lag(is_failing).over(history_window)).alias("newly_failing"),
    ).dropna(subset=["previous_entry_id"])


def teacher_grade_distribution(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count letter grades per teacher, class and period in each school's latest assignment report.

    Identical rows are deduplicated, so a file delivered twice does not affect the result.
    """
    counts = ASSIGNMENT_COUNTS.table(Workspace(spark, exports_dir, settings))
    assignments = keep_max_per_group(
        materialize(counts.drop("file_id", "line_no")), ["school_id"], "entry_id"
    ).distinct()
    sum_exprs = [
        F.try_sum(name).alias(name)
        for name in GRADE_COUNT_COLUMNS
        if name != "special_codes"
    ]
    num_grades = F.col("num_grades")
    return (
        assignments.groupBy("school_id", "teacher", "class", "period")
        .agg(F.count_distinct("assignment").alias("assignments"), *sum_exprs)
        .withColumns(
            {
                "failing_share": safe_ratio(F.col("num_f"), num_grades),
                "blank_share": safe_ratio(F.col("num_blank"), num_grades),
            }
        )
    )


def approx_grade_quantiles(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile grades per course and load month, across all schools."""
    grades = GRADES.table(
        Workspace(spark, exports_dir, settings), having=["course", "grade_percent"]
    )
    quantiles = F.percentile_approx(
        "grade_percent", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        grades.groupBy(
            "course", F.expr("entry_id div 100").cast("int").alias("load_month")
        )
        .agg(F.count("*").alias("grades"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
