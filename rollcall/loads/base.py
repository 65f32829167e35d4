"""Shared load pipeline: validate files, clean, quarantine, archive, merge and track processed files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.operators.batches import filter_by_batch_keys, find_new_files
from rollcall.operators.columns import (
    conform_to_schema,
    drop_empty_rows,
    drop_nulls,
    require_columns,
)
from rollcall.operators.fields import REJECTION
from rollcall.operators.headers import Header, validate_headers, extract_data_lines
from rollcall.operators.shares import repartition_by_row_count
from rollcall.schemas import (
    BATCH_KEY,
    FILE_KEY,
    LINEAGE_SCHEMA,
    extend_schema,
    report_columns,
)
from rollcall.session import run_concurrently, materialize, empty_dataframe
from rollcall.sinks.modes import ARCHIVE, WriteMode
from rollcall.sinks.quarantine import QUARANTINE, quarantine_rejected
from rollcall.sinks.store import ROWS, Store, WriteConflictError
from rollcall.workspace import Workspace

FILES_TABLE = "files"

# Store metadata key for tables written by a stream. Their files arrive in parts, so batch runs cannot detect new data.
FED_BY_STREAM = "fed_by_stream"

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Load:
    """Defines how a report is loaded into a warehouse table.

    Each load's store holds four tables that are committed atomically: ``rows``, ``quarantine``,
    ``archive`` (the cleaned batches as CSV, partitioned by run date) and ``files`` (every processed
    file, with a ``refusal`` reason if it was rejected).

    Attributes:
        name: Table name in the warehouse.
        reports: Report types to read.
        schema: Output schema. Stored rows also include their file, school and run date.
        clean: Transforms raw rows into the output columns, adding ``rejection`` if rows can fail validation.
        mode: Write mode for cleaned batches.
        columns: For a row-based report, the raw columns that ``clean`` requires. Input missing any of them
            is rejected, and only these columns are copied to the quarantine.
        header: Expected header of a text report whose columns are resolved by name.
        also_in: An additional raw table of lines that may contain the report.
    """

    name: str
    reports: tuple[str, ...]
    schema: StructType
    clean: Callable[[DataFrame, Workspace], DataFrame]
    mode: WriteMode
    columns: tuple[str, ...] = ()
    header: Header | None = None
    also_in: str | None = None

    @property
    def stored_schema(self) -> StructType:
        """The output schema, followed by any lineage columns it does not already include."""
        return extend_schema(self.schema, LINEAGE_SCHEMA)

    def raw_rows(self, work: Workspace) -> DataFrame:
        """Return all raw rows or lines for this load's reports."""
        rows = work.exports.report(*self.reports)
        if self._has_further_lines(work):
            return rows.union(
                work.exports.table(self.also_in).filter(
                    F.col("report_type").isin(*self.reports)
                )
            )
        return rows

    def new_files(self, work: Workspace, processed_df: DataFrame) -> DataFrame:
        """Return the unprocessed files, using the intake file listing if available to avoid scanning raw rows."""
        files_df = (
            None if self._has_further_lines(work) else work.exports.files(*self.reports)
        )
        return find_new_files(
            self.raw_rows(work) if files_df is None else files_df, processed_df
        )

    def table(self, work: Workspace, having: Sequence[str] = ()) -> DataFrame:
        """Update and return the warehouse table, or compute it from the exports if no warehouse is configured.

        Args:
            having: Keep only rows where the report provides a non-null value for these columns.
        """
        return (
            drop_nulls(self.run(work), *having)
            if work.settings.warehouse_dir
            else self.compute(work, having)
        )

    def student_days(self, work: Workspace, *columns: str) -> DataFrame:
        """Return the distinct ``school_id``, ``id``, ``date`` and ``columns`` of current rows with a non-null date.

        Without a warehouse, the exports are parsed once and batch overwrites are resolved after deduplication.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            """Drop duplicates, repartitioning first if extra columns make rows too unique for partial aggregation."""
            return (
                repartition_by_row_count(df, self.source_size(work), *df.columns)
                if columns
                else df
            ).distinct()

        selected_columns = ["id", "date", *columns]
        if work.settings.warehouse_dir:
            return deduplicate(
                self.table(work, having=["date"]).select("school_id", *selected_columns)
            )
        days_df = drop_nulls(self.accepted(work, keep_empty=True), "date").select(
            *BATCH_KEY, *selected_columns
        )
        return self.mode.resolve(materialize(deduplicate(days_df))).drop("run_date")

    def source_size(self, work: Workspace) -> int:
        """Count the stored rows, or the raw rows if no warehouse is configured, without parsing them."""
        return (
            self.read(work.store(self.name))
            if work.settings.warehouse_dir
            else self.raw_rows(work)
        ).count()

    def compute(self, work: Workspace, having: Sequence[str] = ()) -> DataFrame:
        """Compute the table from all exports without storing it."""
        # The empty-row check reads every column, and is redundant when a non-null filter is applied.
        valid_df = self.accepted(work, keep_empty=bool(having))
        return drop_nulls(self.mode.resolve(valid_df), *having).select(
            *self.schema.names
        )

    def accepted(
        self, work: Workspace, rows: DataFrame | None = None, keep_empty: bool = False
    ) -> DataFrame:
        """Clean ``rows`` (all exports by default) and return the valid rows with their lineage columns."""
        rows = self.raw_rows(work) if rows is None else rows
        files_df = self._files(rows)
        cleaned_df = self._clean(
            work,
            self.mode.select(rows, _filter_accepted_files(files_df)),
            files_df,
            keep_empty,
        )
        return conform_to_schema(
            cleaned_df.filter(F.col(REJECTION).isNull()), self.stored_schema
        )

    def rejections(self, work: Workspace) -> DataFrame:
        """Return the lineage and ``rejection`` reason of each rejected row or file; ``whole_file`` flags files."""
        if work.settings.warehouse_dir:
            self.run(work)
            store = work.store(self.name)
            files_df = store.read(FILES_TABLE)
            cleaned_df = store.read(QUARANTINE)
        else:
            rows = self.raw_rows(work)
            files_df = self._files(rows)
            cleaned_df = self._clean(
                work, self.mode.select(rows, _filter_accepted_files(files_df)), files_df
            )
        reasons_df = cleaned_df.select(
            *FILE_KEY, F.col(REJECTION).cast("string"), F.lit(False).alias("whole_file")
        )
        return drop_nulls(
            reasons_df.union(files_df.select(*FILE_KEY, "refusal", F.lit(True))),
            REJECTION,
        )

    def run(self, work: Workspace, rows: DataFrame | None = None) -> DataFrame:
        """Load unprocessed files atomically and return the stored table.

        A table written by a stream is read but not updated. An archive-only load recomputes its result from
        the current exports, because its archive holds each batch as it was first cleaned.

        Args:
            rows: Raw rows from complete files, used instead of the workspace's exports.
        """
        store = self.update(work, rows)
        return (
            self.read(store)
            if self.mode.has_table
            else self.accepted(work, rows).select(*self.schema.names)
        )

    def update(self, work: Workspace, rows: DataFrame | None = None) -> Store:
        """Stage and commit new files, retrying on write conflicts, and return the updated store."""
        while True:
            store = work.store(self.name)
            if store.notes.get(FED_BY_STREAM) or not self.stage_new_files(
                work, store, rows
            ):
                store.refresh_names()
                return store
            try:
                store.commit()
            except WriteConflictError:
                log.warning(
                    "%s: another run committed first; looking again for files to load",
                    self.name,
                )
            else:
                log.info(
                    "%s: committed version %d at %s",
                    self.name,
                    store.version,
                    store.path,
                )
                return store

    def read(self, store: Store) -> DataFrame:
        """Read the stored table's output columns, or return an empty DataFrame before the first commit."""
        return (
            store.read().select(*self.schema.names)
            if store.has()
            else empty_dataframe(store.spark, self.schema)
        )

    def stage_new_files(
        self, work: Workspace, store: Store, rows: DataFrame | None = None
    ) -> bool:
        """Stage a run's changes without committing, and return whether there is anything to commit."""
        if self.columns:
            require_columns(
                work.exports.as_written(*self.reports) if rows is None else rows,
                self.columns,
            )
        rows_provided = rows is not None
        rows = self.raw_rows(work) if rows is None else rows
        if self.mode.recreates_table:
            store.drop(ROWS)
            if not store.fits(ARCHIVE, self.stored_schema):
                store.rename(ARCHIVE, f"{ARCHIVE}_until_version_{store.version}")
        if not store.has(FILES_TABLE):
            self.stage(work, store, rows)
            return True

        processed_df = store.read(FILES_TABLE)
        new_df = filter_by_batch_keys(
            rows,
            (
                find_new_files(rows, processed_df)
                if rows_provided
                else self.new_files(work, processed_df)
            ),
        )
        if new_df is not None:
            self.stage(work, store, new_df)
        if self.mode.recreates_table:
            store.overwrite(ROWS, self.accepted(work, rows))
        return new_df is not None or self.mode.recreates_table

    def stage(self, work: Workspace, store: Store, rows: DataFrame) -> None:
        """Process new raw rows and stage the results in the store's four tables without committing."""
        staged_files = store.write(self._files(rows))
        store.append(FILES_TABLE, staged_files)
        accepted_files_df = _filter_accepted_files(store.read(FILES_TABLE))

        # Parse the text only once: a single pass writes valid and rejected rows separately for later steps to read.
        cleaned_df = self._clean(
            work, self.mode.select(rows, accepted_files_df), staged_files.rows
        )
        if self.columns:
            cleaned_df = cleaned_df.withColumns(
                {"line_no": F.lit(None), "line_text": F.to_json("_source")}
            )
        accepted = quarantine_rejected(
            store, cleaned_df, self.stored_schema, self.mode.staging_layout(store)
        )
        self.mode.record(store, accepted)
        run_concurrently(
            store.spark,
            lambda: self.mode.merge(
                store, accepted, _filter_accepted_files(staged_files.rows)
            ),
            lambda: store.append_csv(ARCHIVE, accepted.rows, "run_date"),
        )

    def _has_further_lines(self, work: Workspace) -> bool:
        return self.also_in is not None and work.exports.has(self.also_in)

    def _files(self, rows: DataFrame) -> DataFrame:
        if self.header:
            return validate_headers(rows, self.header)
        return (
            rows.select(*FILE_KEY)
            .distinct()
            .withColumn("refusal", F.lit(None).cast("string"))
        )

    def _clean(
        self,
        work: Workspace,
        rows: DataFrame,
        files_df: DataFrame,
        keep_empty: bool = False,
    ) -> DataFrame:
        if self.header:
            rows = extract_data_lines(rows, files_df, self.header)
        if self.columns:
            rows = (
                rows
                if keep_empty
                else drop_empty_rows(rows, report_columns(*self.reports))
            )
            rows = rows.withColumn("_source", F.struct(*self.columns))
        cleaned_df = self.clean(rows, work)
        return (
            cleaned_df
            if REJECTION in cleaned_df.columns
            else cleaned_df.withColumn(REJECTION, F.lit(None))
        )


def _filter_accepted_files(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("refusal").isNull())
