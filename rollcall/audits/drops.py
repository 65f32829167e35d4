"""File-level audits: header validation, rejections, duplicates and freshness."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_date
from rollcall.loads.balances import BALANCE_LIST_HEADER
from rollcall.loads.daily_totals import TOTALS_HEADER
from rollcall.loads.scorecards import SCORECARD_HEADER
from rollcall.loads.swipes import SWIPE_HEADER
from rollcall.operators.columns import union_by_name
from rollcall.operators.copies import find_duplicate_files
from rollcall.operators.fields import REJECTION
from rollcall.operators.headers import Header, extract_header_cells
from rollcall.plans.groups import GROUPS, job_name
from rollcall.schemas import BATCH_KEY
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace

EXPECTED_HEADERS = {
    "swipes": SWIPE_HEADER,
    "tardy_swipes": SWIPE_HEADER,
    "daily_totals": TOTALS_HEADER,
    "data_quality": SCORECARD_HEADER,
    "balance_list": BALANCE_LIST_HEADER,
}


def header_check(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missing and unexpected columns in each file's header, ignoring column order."""
    lines = Workspace(spark, exports_dir, settings).exports.lines(*EXPECTED_HEADERS)
    leading_lines = lines.filter(
        F.col("line_no") <= max(header.line_no for header in EXPECTED_HEADERS.values())
    )
    cells = F.col("cells")
    return (
        extract_header_cells(
            leading_lines,
            _header_value_by_report_type(lambda header: F.lit(header.line_no)),
        )
        .select(
            "file_id",
            "school_id",
            "report_type",
            _header_value_by_report_type(lambda header: header.missing(cells)).alias(
                "missing"
            ),
            _header_value_by_report_type(lambda header: header.unexpected(cells)).alias(
                "unexpected"
            ),
        )
        .withColumn("accepted", F.size("missing") == 0)
    )


def _header_value_by_report_type(value_fn: Callable[[Header], Column]) -> Column:
    report_type = F.col("report_type")
    return F.coalesce(
        *[
            F.when(report_type == report, value_fn(header))
            for report, header in EXPECTED_HEADERS.items()
        ]
    )


def rejection_summary(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and files rejected from the weekly report, by load, batch and reason."""
    workspace = Workspace(spark, exports_dir, settings)
    rejections = [
        load.rejections(workspace).withColumn("job", F.lit(job_name(load)))
        for load in GROUPS["weekly_report"]
    ]
    return (
        union_by_name(rejections)
        .groupBy("job", *BATCH_KEY, REJECTION)
        .agg(
            F.count_if(~F.col("whole_file")).alias("rejected_rows"),
            F.count_if("whole_file").alias("refused_files"),
        )
    )


def repeated_files(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicates of earlier files for the same school and report type, which an append would double-count."""
    lines = Workspace(spark, exports_dir, settings).exports.table("report_lines")
    duplicates = find_duplicate_files(
        lines, scope=["school_id", "report_type"], order=["run_date"]
    )
    return duplicates.select(
        "file_id",
        "school_id",
        "report_type",
        "run_date",
        "original_file_id",
        "line_count",
    )


def drop_freshness(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether file deliveries are missing, late or behind other schools, per school and report type."""
    files = Workspace(spark, exports_dir, settings).exports.table("drop_files")
    group_keys = ["school_id", "report_type"]
    is_late = utc_date(F.col("arrived_at")) > F.col("run_date")
    gap_days = F.datediff(
        "run_date",
        F.lag("run_date").over(Window.partitionBy(*group_keys).orderBy("run_date")),
    )
    delivery_stats = (
        files.groupBy(*group_keys, "run_date")
        .agg(F.count("*").alias("files"), F.count_if(is_late).alias("late_files"))
        .withColumn("gap", gap_days)
        .groupBy(*group_keys)
        .agg(
            F.sum("files").alias("files"),
            F.count("*").alias("batches"),
            F.sum("late_files").alias("late_files"),
            F.max("run_date").alias("last_run_date"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    # There are only about two dozen report types regardless of school count, so the collected array stays small.
    latest_run_dates = files.groupBy("report_type").agg(
        F.max("run_date").alias("newest")
    )
    all_reports = latest_run_dates.agg(
        F.collect_list(F.struct("report_type", "newest"))
    ).scalar()
    expected_reports = (
        files.select("school_id").distinct().withColumn("reports", all_reports)
    )
    return (
        expected_reports.select("school_id", F.inline("reports"))
        .join(delivery_stats, group_keys, "left")
        .fillna(0, subset=["files", "batches", "late_files"])
        .withColumn("days_behind", F.datediff("newest", "last_run_date"))
        .select(
            *group_keys,
            "files",
            "batches",
            "late_files",
            "last_run_date",
            "days_behind",
            "longest_gap_days"
        )
    )
