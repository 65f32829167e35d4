"""Write modes for loading cleaned batches into a table.

Each mode produces the same table regardless of the order in which files arrive or how they are
grouped into runs, so batch and streaming loads share them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.batches import (
    get_batch_date_ranges,
    join_later_date_ranges,
    get_latest_batches,
    merge_date_ranges,
)
from rollcall.operators.lookups import lookup
from rollcall.schemas import BATCH_KEY
from rollcall.session import run_concurrently
from rollcall.sinks.partitions import BY_SCHOOL, BY_SCHOOL_AND_MONTH, Layout
from rollcall.sinks.store import ROWS, Store, Written

ARCHIVE = "archive"
DATE_RANGES_TABLE = "spans"


class WriteMode:
    """Base class providing the default behavior for write modes."""

    has_table = True
    recreates_table = False
    layout: Layout = ()

    def staging_layout(self, store: Store) -> Layout:
        """Return the layout for staging cleaned rows. Matching the table's layout avoids a rewrite."""
        return self.layout

    def select(self, df: DataFrame, files: DataFrame) -> DataFrame:
        """Select the new raw rows to clean, given all valid files, both new and previously loaded."""
        return df

    def resolve(self, accepted: DataFrame) -> DataFrame:
        """Return the result of loading these cleaned rows into an empty table."""
        return accepted

    def record(self, store: Store, accepted: Written) -> None:
        """Store the metadata about newly cleaned rows that this merge and later ones need."""

    def merge(self, store: Store, accepted: Written, files: DataFrame) -> None:
        """Merge newly cleaned rows into the stored table, given the valid new files."""
        store.append(ROWS, accepted)


class Append(WriteMode):
    """Append every batch, keeping the full history."""


class ArchiveOnly(WriteMode):
    """Clean and archive batches without loading a table."""

    has_table = False

    def merge(self, store: Store, accepted: Written, files: DataFrame) -> None:
        """Do nothing, as this mode has no target table."""


class OverwriteSchool(WriteMode):
    """Overwrite each school with its latest batch, a full snapshot, even if all of its rows are rejected."""

    layout = BY_SCHOOL

    def select(self, df: DataFrame, files: DataFrame) -> DataFrame:
        return lookup(df, get_latest_batches(files), BATCH_KEY, "semi")

    def merge(self, store: Store, accepted: Written, files: DataFrame) -> None:
        latest_batches = get_latest_batches(files).withColumnRenamed(
            "run_date", "_latest"
        )
        is_outdated = F.col("run_date") < F.col("_latest")
        store.remove(
            ROWS,
            lambda existing_df, how: lookup(
                existing_df, latest_batches, ["school_id"], how, is_outdated
            ),
            near=files,
        )
        store.append(ROWS, accepted)


class FullRefresh(OverwriteSchool):
    """Rebuild the table on every run from each school's latest batch, ignoring the previous schema."""

    recreates_table = True
    layout = ()


class OverwriteDateRange(WriteMode):
    """Overwrite a school's rows across each batch's date range, including dates missing from the batch.

    Rows with a null date are never replaced. Every batch's date range is stored, so that a
    late-arriving older batch cannot restore rows that a newer one has deleted.
    """

    layout = BY_SCHOOL_AND_MONTH

    def staging_layout(self, store: Store) -> Layout:
        """Stage the initial load unpartitioned: it is usually a backfill of overlapping batches and is rewritten anyway."""
        return self.layout if store.has(ROWS) else ()

    def resolve(self, accepted: DataFrame) -> DataFrame:
        return join_later_date_ranges(accepted, get_batch_date_ranges(accepted), "anti")

    def record(self, store: Store, accepted: Written) -> None:
        store.append(DATE_RANGES_TABLE, get_batch_date_ranges(accepted.rows))

    def merge(self, store: Store, accepted: Written, files: DataFrame) -> None:
        date_ranges = merge_date_ranges(store.read(DATE_RANGES_TABLE))

        def delete_superseded_rows() -> None:
            changed_ranges = lookup(
                date_ranges, files.select(*BATCH_KEY), BATCH_KEY, "semi"
            )
            endpoints = changed_ranges.select(
                "school_id", F.explode(F.array("first_date", "last_date")).alias("date")
            )
            store.remove(
                ROWS,
                lambda existing_df, how: join_later_date_ranges(
                    existing_df, changed_ranges, how
                ),
                near=endpoints.dropna(),
            )

        def stage_current_rows() -> Written:
            if (
                accepted.layout == self.layout
                and join_later_date_ranges(accepted.rows, date_ranges, "semi").isEmpty()
            ):
                return accepted
            return store.write(
                join_later_date_ranges(accepted.rows, date_ranges, "anti"), self.layout
            )

        _, staged = run_concurrently(
            store.spark, delete_superseded_rows, stage_current_rows
        )
        store.append(ROWS, staged)
