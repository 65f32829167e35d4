"""Incremental load helpers for finding new batches and the rows they supersede."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.operators.lookups import anti_join, lookup
from rollcall.schemas import BATCH_KEY, FILE_KEY
from rollcall.session import materialize


def date_bounds(column: str) -> list[Column]:
    """Return the aggregates for :func:`within_bounds`: min date, max date and whether any date is null."""
    return [
        F.unix_date(F.min(column)),
        F.unix_date(F.max(column)),
        F.bool_or(F.col(column).isNull()),
    ]


def within_bounds(
    column: str, min_date: int | None, max_date: int | None, include_nulls: bool | None
) -> Column:
    """Build a date range predicate. The bounds are literals, so a scan can skip files outside the range."""
    date_col = F.col(column)
    in_range = date_col.between(
        *[
            F.date_from_unix_date(F.lit(bound).cast("int"))
            for bound in (min_date, max_date)
        ]
    )
    return in_range | date_col.isNull() if include_nulls else in_range


def build_date_range_filter(df: DataFrame, date_column: str) -> Column | None:
    """Build a predicate covering the date range of ``df``, or return None if it has no non-null dates."""
    bounds = df.agg(*date_bounds(date_column)).first()
    return None if bounds[0] is None else within_bounds(date_column, *bounds)


def filter_by_batch_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame | None:
    """Filter to a small set of files or batches, pruning the scan by run date. Return None if there are no keys."""
    keys_df = materialize(keys_df)
    run_date_filter = build_date_range_filter(keys_df, "run_date")
    return (
        None
        if run_date_filter is None
        else lookup(df.filter(run_date_filter), keys_df, keys_df.columns, "semi")
    )


def find_new_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the distinct file keys that are not in ``processed_files``."""
    return anti_join(files.select(*FILE_KEY).distinct(), processed_files, FILE_KEY)


def get_latest_batches(df: DataFrame) -> DataFrame:
    """Return the latest run date for each school."""
    return df.groupBy("school_id").agg(F.max("run_date").alias("run_date"))


def get_batch_date_ranges(df: DataFrame) -> DataFrame:
    """Return each batch's ``first_date`` and ``last_date``; both are null if all of its dates are null."""
    return df.groupBy(*BATCH_KEY).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def merge_date_ranges(partial_ranges: DataFrame) -> DataFrame:
    """Merge the date ranges of partial deliveries into one range per batch."""
    return partial_ranges.groupBy(*BATCH_KEY).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")
    )


def join_later_date_ranges(
    df: DataFrame, date_ranges: DataFrame, how: str
) -> DataFrame:
    """Join each row to its school's later batches whose inclusive date range contains the row's date.

    Applying batches sequentially, each overwriting its date range, leaves exactly the unmatched
    rows, so an ``anti`` join replays any number of batches in one pass. An ``inner`` join adds
    ``later_run_date``. The range join is binned by month of year: each row is compared with only a few
    of its school's ranges, and a range explodes to at most twelve rows even if a year was mistyped.
    """
    first_month = _month_number("first_date")
    last_month = _month_number("last_date")
    monthly_ranges = date_ranges.withColumn(
        "_number",
        F.explode(F.sequence(first_month, F.least(last_month, first_month + 11))),
    ).select(
        "school_id",
        (F.col("_number") % 12).alias("_month"),
        F.col("run_date").alias("later_run_date"),
        F.col("first_date").alias("_from"),
        F.col("last_date").alias("_to"),
    )
    is_superseded = F.expr(
        "later_run_date > run_date AND date >= _from AND date <= _to"
    )
    binned_df = df.withColumn("_month", _month_number("date") % 12)
    return lookup(
        binned_df, monthly_ranges, ["school_id", "_month"], how, is_superseded
    ).drop("_month", "_from", "_to")


def _month_number(date_column: str) -> Column:
    return F.year(date_column) * 12 + F.month(date_column)


def with_adjacent_entry_ids(df: DataFrame) -> DataFrame:
    """Add ``previous_entry_id`` and ``next_entry_id``, identifying the school's previous and next loads."""
    window = Window.partitionBy("school_id").orderBy("entry_id")
    adjacent_ids = {
        "previous_entry_id": F.lag("entry_id").over(window),
        "next_entry_id": F.lead("entry_id").over(window),
    }
    # A school has at most one load per day, so window partitions stay small regardless of school size.
    entries = df.select("school_id", "entry_id").distinct().withColumns(adjacent_ids)
    return lookup(df, entries, ["school_id", "entry_id"])
