"""Merge roster snapshots into one current record per school and student."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.base import FILES_TABLE
from rollcall.loads.students import ROSTER
from rollcall.operators.batches import filter_by_batch_keys
from rollcall.operators.lookups import semi_join, lookup
from rollcall.schemas import FILE_KEY, STUDENT_KEY
from rollcall.session import run_concurrently, materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.partitions import BY_SCHOOL
from rollcall.sinks.store import ROWS
from rollcall.workspace import Workspace

DETAIL_COLUMNS = ("name", "yog", "homeroom")


def current_roster(work: Workspace) -> DataFrame:
    """Update and return the merged roster, or compute it from the exports if no warehouse is configured."""
    if work.settings.warehouse_dir:
        return merge_new_snapshots(work)
    return _merge_listings(_select_listings(ROSTER.compute(work, having=["id"])))


def merge_new_snapshots(work: Workspace) -> DataFrame:
    """Atomically upsert unprocessed roster files into the stored table and return it."""
    store = work.store("current_roster")
    rows = work.exports.table("roster_rows")
    if store.has(FILES_TABLE):
        rows = filter_by_batch_keys(
            rows, ROSTER.new_files(work, store.read(FILES_TABLE))
        )
        if rows is None:
            return store.read()

    listings_df = _select_listings(ROSTER.accepted(work, rows))
    if store.has(ROWS):
        # Students missing from a snapshot become inactive, so each affected school is recomputed in full.
        listings_df = listings_df.unionByName(
            semi_join(store.read(near=rows), rows, ["school_id"]).drop("active")
        )
    run_concurrently(
        work.spark,
        lambda: store.upsert(
            ROWS, _merge_listings(listings_df), ["school_id"], BY_SCHOOL
        ),
        lambda: store.append(FILES_TABLE, rows.select(*FILE_KEY).distinct()),
    )
    store.commit()
    return store.read()


def _select_listings(roster_df: DataFrame) -> DataFrame:
    entry_id = F.col("entry_id")
    valid_df = roster_df.filter(F.col("id").isNotNull())
    return valid_df.select(
        *STUDENT_KEY,
        *DETAIL_COLUMNS,
        entry_id.alias("first_entry_id"),
        entry_id.alias("last_entry_id"),
    )


def _merge_listings(listings_df: DataFrame) -> DataFrame:
    """Aggregate per school and student using only min and max, so the merge is idempotent and order-independent."""
    first = F.min("first_entry_id")
    latest = F.max(F.struct("last_entry_id", *DETAIL_COLUMNS))
    students_df = materialize(
        listings_df.groupBy(*STUDENT_KEY).agg(
            first.alias("first_entry_id"), latest.alias("latest")
        )
    )
    latest_snapshots_df = students_df.groupBy("school_id").agg(
        F.max("latest.last_entry_id").alias("newest")
    )
    return lookup(students_df, latest_snapshots_df, ["school_id"]).select(
        *STUDENT_KEY,
        *[f"latest.{name}" for name in DETAIL_COLUMNS],
        "first_entry_id",
        "latest.last_entry_id",
        (F.col("latest.last_entry_id") == F.col("newest")).alias("active"),
    )


def roster_upsert(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert roster snapshots into one row per school and student, with one commit per semester.

    Name, graduation year and homeroom come from the latest snapshot containing the student, with ties
    broken by those columns in descending order. Students who have left are retained with ``active`` false.
    """
    work = Workspace(spark, exports_dir, settings)
    merge_new_snapshots(work.as_of(settings.midyear))
    return merge_new_snapshots(work)
