"""Reconciliation audits that compare two versions of the same data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.loads.balances import SIGNED_BALANCES, STATEMENT_BALANCES
from rollcall.loads.marks import ATTENDANCE_DETAIL
from rollcall.loads.scorecards import get_scorecard_files, parse_scorecard_measures
from rollcall.operators.batches import get_batch_date_ranges, join_later_date_ranges
from rollcall.operators.columns import union_by_name
from rollcall.operators.fields import REJECTION
from rollcall.operators.ranking import first_row_per_group, keep_max_per_group
from rollcall.schemas import BATCH_KEY, FILE_KEY, STUDENT_KEY
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace


def range_replace_audit(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows each attendance batch adds and removes, to detect a mistyped year that deletes history.

    ``lost_dates`` counts the dates that a batch deletes without supplying replacement rows, and
    ``table_rows`` is the school's row count immediately after the batch is applied.
    """
    workspace = Workspace(spark, exports_dir, settings)
    daily_counts = materialize(
        ATTENDANCE_DETAIL.accepted(workspace)
        .groupBy(*BATCH_KEY, "date")
        .agg(F.count("*").alias("added"))
    )

    # A batch's rows for a date are removed by the first later batch whose range covers that date.
    removals = (
        join_later_date_ranges(
            daily_counts, get_batch_date_ranges(daily_counts), "inner"
        )
        .groupBy(*BATCH_KEY, "date", "added")
        .agg(F.min("later_run_date").alias("removed_on"))
        .select(
            "school_id",
            F.col("removed_on").alias("run_date"),
            "date",
            F.col("added").alias("removed"),
        )
    )
    all_batches = (
        workspace.exports.table("attendance_marks").select(*BATCH_KEY).distinct()
    )
    changes = union_by_name([daily_counts, removals, all_batches])
    added, removed = F.col("added"), F.col("removed")
    added_date = F.when(added.isNotNull(), F.col("date"))
    batch_stats = (
        changes.groupBy(*BATCH_KEY, "date")
        .agg(F.sum(added).alias("added"), F.sum(removed).alias("removed"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.min(added_date).alias("first_date"),
            F.max(added_date).alias("last_date"),
            F.zeroifnull(F.sum(added)).alias("added_rows"),
            F.zeroifnull(F.sum(removed)).alias("removed_rows"),
            F.count_if(removed.isNotNull() & added.isNull()).alias("lost_dates"),
        )
    )
    cumulative_window = Window.partitionBy("school_id").orderBy("run_date")
    return batch_stats.withColumn(
        "table_rows",
        F.sum(F.col("added_rows") - F.col("removed_rows")).over(cumulative_window),
    )


def data_quality_recount(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the sum of each scorecard's error counts with the total entered by the clerk.

    A sum or difference that overflows bigint is null, but ``agrees`` is still computed exactly.
    """
    exports = Workspace(spark, exports_dir, settings).exports
    lines = exports.lines("data_quality")
    measures = parse_scorecard_measures(lines).filter(F.col(REJECTION).isNull())
    file_totals = measures.groupBy("file_id").agg(
        F.count("*").alias("measures"),
        F.sum(F.col("error_count").cast("decimal(28)")).alias("exact_sum"),
    )
    reported_total = F.col("typed_totals.error_count")
    exact_sum = F.zeroifnull("exact_sum")
    return (
        get_scorecard_files(lines, exports.table("drop_files"))
        .join(file_totals, "file_id", "left")
        .select(
            "file_id",
            "school_id",
            F.zeroifnull("measures").alias("measures"),
            exact_sum.try_cast("bigint").alias("counted_errors"),
            reported_total.alias("typed_errors"),
            (reported_total - exact_sum).try_cast("bigint").alias("difference"),
            (reported_total == exact_sum).alias("agrees"),
        )
    )


def balance_reconciliation(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each student's balance, in cents, between the latest statements and the latest balance list."""
    workspace = Workspace(spark, exports_dir, settings)
    statement_balances = _get_first_balance_cents(
        STATEMENT_BALANCES.table(workspace), "statement_cents"
    )
    list_history = materialize(
        SIGNED_BALANCES.table(workspace).select(*FILE_KEY, "line_no", "id", "balance")
    )
    list_balances = _get_first_balance_cents(
        keep_max_per_group(list_history, ["school_id"], "run_date"), "list_cents"
    )
    status = (
        F.when(F.col("list_cents").isNull(), "statement_only")
        .when(F.col("statement_cents").isNull(), "list_only")
        .when(F.col("statement_cents") == F.col("list_cents"), "equal")
        .otherwise("differs")
    )
    return statement_balances.join(list_balances, list(STUDENT_KEY), "full").withColumn(
        "status", status
    )


def _get_first_balance_cents(balances: DataFrame, output_col: str) -> DataFrame:
    first_balances = first_row_per_group(
        balances.dropna(subset=["id", "balance"]),
        STUDENT_KEY,
        ["file_id", "line_no"],
        ["balance"],
    )
    return first_balances.select(
        *STUDENT_KEY,
        F.round(F.col("balance") * 100).try_cast("bigint").alias(output_col)
    )
