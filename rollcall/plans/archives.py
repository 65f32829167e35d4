"""Archive cleaned batches as CSV and restore tables from the archives."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import utc_stamp
from rollcall.loads.base import FILES_TABLE, Load
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.operators.batches import build_date_range_filter, filter_by_batch_keys
from rollcall.operators.lookups import semi_join, lookup
from rollcall.schemas import BATCH_KEY, FILE_KEY
from rollcall.session import divided_write, materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.sinks.csv_files import read_csv, write_csv
from rollcall.sinks.modes import ARCHIVE
from rollcall.sinks.store import Store
from rollcall.workspace import Workspace

BATCHES = "batches"
HALF_DAY_SNAPSHOTS = "half-day-report"
REFERRAL_EXPORT_COLUMNS = (
    "student_id",
    "student_name",
    "referral_name",
    "referral_comment",
    "is_resolved_comment",
)


def restore(load: Load, store: Store, day: date) -> DataFrame:
    """Rebuild a load's table as of ``day``, using only its archive."""
    archived = store.read(ARCHIVE).filter(F.col("run_date") <= F.lit(day))
    return load.mode.resolve(load.mode.select(archived, archived)).select(
        *load.schema.names
    )


def take_snapshots(load: Load, workspace: Workspace, prefix: str) -> Store:
    """Archive each new cleaned batch as ``<prefix>-<UTC arrival time of its latest file>``.

    A batch with no file in ``drop_files`` uses midnight on its run date. A late-arriving file replaces its
    batch's entire snapshot in the same commit. The archive is partitioned by day, with school and snapshot
    name as regular columns, because partitioning by batch would create millions of small files.
    """
    store = workspace.store(prefix)
    raw_df = load.raw_rows(workspace)
    if store.has(FILES_TABLE):
        raw_df = filter_by_batch_keys(
            raw_df,
            load.new_files(workspace, store.read(FILES_TABLE))
            .select(*BATCH_KEY)
            .distinct(),
        )
        if raw_df is None:
            return store

    files = store.write(raw_df.select(*FILE_KEY).distinct())
    arrivals = files.rows.join(
        workspace.exports.table("drop_files").select("file_id", "arrived_at"),
        "file_id",
        "left",
    )
    timestamp = F.coalesce(
        utc_stamp(F.max("arrived_at")),
        F.concat(F.col("run_date").cast("string"), F.lit("_00-00-00")),
    )
    batches = materialize(
        arrivals.groupBy(*BATCH_KEY).agg(
            F.concat(F.lit(f"{prefix}-"), timestamp).alias("archive_name")
        )
    )
    if store.has(BATCHES):
        _remove_snapshots(store, semi_join(store.read(BATCHES), batches, BATCH_KEY))

    snapshot_df = lookup(load.accepted(workspace, raw_df), batches, BATCH_KEY)
    store.append_csv(
        ARCHIVE,
        snapshot_df.withColumn(
            "archived_on", _parse_archive_date(F.col("archive_name"))
        ),
        "archived_on",
    )
    store.upsert(BATCHES, batches, BATCH_KEY)
    store.append(FILES_TABLE, files)
    store.commit()
    return store


def _remove_snapshots(store: Store, snapshots: DataFrame) -> None:
    date_filter = build_date_range_filter(
        snapshots.select(
            _parse_archive_date(F.col("archive_name")).alias("archived_on")
        ),
        "archived_on",
    )
    if date_filter is not None:
        batches = snapshots.select(*BATCH_KEY)
        store.remove(
            ARCHIVE,
            lambda stored, how: lookup(stored, batches, BATCH_KEY, how, date_filter),
        )


def read_snapshot(store: Store, school_id: int, archive_name: str) -> DataFrame:
    """Read one snapshot, scanning only its date partition."""
    partition_filter = F.col("archived_on") == _parse_archive_date(F.lit(archive_name))
    snapshot_filter = (F.col("school_id") == school_id) & (
        F.col("archive_name") == archive_name
    )
    return store.read(ARCHIVE).filter(partition_filter & snapshot_filter)


def _parse_archive_date(archive_name: Column) -> Column:
    return F.substring(
        archive_name, -len("YYYY-MM-DD_HH-MM-SS"), len("YYYY-MM-DD")
    ).cast("date")


def archive_snapshots(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Archive every cleaned half-day batch under a timestamped name and return a summary per snapshot."""
    store = take_snapshots(
        HALF_DAY, Workspace(spark, exports_dir, settings), HALF_DAY_SNAPSHOTS
    )
    snapshots = store.read(ARCHIVE).groupBy(*BATCH_KEY, "archive_name")
    return snapshots.agg(
        F.count("*").alias("archived_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def archive_restore_as_of(
    spark: SparkSession,
    exports_dir: str,
    settings: Settings = DEFAULTS,
    day: date | None = None,
) -> DataFrame:
    """Restore the attendance table as of ``day`` (midyear by default) into a separate table.

    The result includes rows that later batches have since replaced.
    """
    workspace = Workspace(spark, exports_dir, settings)
    day = day or settings.midyear
    ATTENDANCE_DETAIL.run(workspace)
    restored = restore(ATTENDANCE_DETAIL, workspace.store(ATTENDANCE_DETAIL.name), day)
    with divided_write(spark):
        return workspace.store(f"{ATTENDANCE_DETAIL.name}_as_of_{day:%Y%m%d}").publish(
            restored
        )


def referrals_csv_round_trip(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export all referrals, including free-text comments, to CSV and read them back."""
    workspace = Workspace(spark, exports_dir, settings)
    referrals = workspace.exports.table("behavior_referrals").select(
        *FILE_KEY, *REFERRAL_EXPORT_COLUMNS
    )
    output_dir = workspace.output_folder("csv", "referrals")
    write_csv(referrals, output_dir)
    return read_csv(spark, [output_dir], referrals.schema)
