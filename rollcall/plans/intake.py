"""Ingest new CSV files from a drop folder into the raw tables that all other jobs read."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.columns import conform_to_schema, union_by_name
from rollcall.operators.lookups import lookup
from rollcall.schemas import (
    BATCH_KEY,
    FILE_KEY,
    NESTED_EXPORT,
    REPORT_COLUMNS,
    SCHEMAS,
    MANUAL_TOTALS_SCHEMA,
    parse_schema,
)
from rollcall.session import run_concurrently, materialize
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import Store
from rollcall.sources.drop_folder import (
    INVALID_PATH_REASON,
    normalize_lines,
    has_valid_path,
    list_files,
    reject_invalid_paths,
    new_files,
    read_lines,
)
from rollcall.sources.exports import FILE_MANIFEST, FILE_MANIFEST_SCHEMA
from rollcall.sources.row_reports import RowReports

CLERK_TOTALS_SCHEMA = parse_schema(
    "school_id bigint, run_date date, error_count bigint, percent_error double, grade string"
)


@dataclass(frozen=True, eq=False)
class Intake:
    """A single ingestion run over a drop folder, with the values that clerks entered manually for it.

    Attributes:
        week: A week label, such as ``W07``, for all files in this run, or a DataFrame of ``week_label`` per ``path``.
        clerk_totals: The data-quality scorecard totals, with the schema ``CLERK_TOTALS_SCHEMA``.
    """

    drop_dir: str
    week: str | DataFrame | None = None
    clerk_totals: DataFrame | None = None

    def run(self, spark: SparkSession, exports_dir: str) -> Store:
        """Append all files not yet ingested to the raw tables in a single commit, and return their store.

        The store's ``files`` table lists every file, with a ``refusal`` reason if it has an invalid path, is empty
        or has an invalid header. Its ``quarantine`` table holds the text of input that no load receives.
        """
        store = Store(spark, exports_dir)
        # Declare every table so that a report with no files yet reads as empty rather than missing.
        for name in ("drop_files", "report_lines", *REPORT_COLUMNS):
            store.declare(name, SCHEMAS[name])
        store.declare(FILE_MANIFEST, FILE_MANIFEST_SCHEMA)

        files = new_files(list_files(spark, self.drop_dir), store, FILE_MANIFEST)
        if files is not None:
            self._take_in(store, files.replace("exports", NESTED_EXPORT, "report_type"))
        if files is not None or not store.version:
            store.commit()
        return store

    def _take_in(self, store: Store, files: DataFrame) -> None:
        valid_files = files.filter(has_valid_path())
        is_row_report = F.col("report_type").isin(*REPORT_COLUMNS)
        text_lines = conform_to_schema(
            normalize_lines(
                read_lines(valid_files.filter(~is_row_report), self.drop_dir)
            ),
            SCHEMAS["report_lines"],
        )
        write_tasks = {
            "report_lines": partial(
                store.write, text_lines, ("report_type", "run_date")
            )
        }
        rejected_df = reject_invalid_paths(files)
        rejection_reason = F.when(~has_valid_path(), INVALID_PATH_REASON).when(
            F.col("file_size") == 0, "the file is empty"
        )

        if report_types := [
            report_type
            for (report_type,) in valid_files.filter(is_row_report)
            .select("report_type")
            .distinct()
            .collect()
        ]:
            raw_lines = read_lines(valid_files.filter(is_row_report), self.drop_dir)
            lines = materialize(
                raw_lines.select(*FILE_KEY, "line_no", "line_text", "report_type"),
                partition_by=["report_type"],
            )
            row_reports = RowReports(valid_files, lines, report_types)
            write_tasks |= {
                report_type: partial(
                    store.write, row_reports.rows(report_type), ("run_date",)
                )
                for report_type in report_types
            }
            rejected_df = rejected_df.union(row_reports.problems())
            files = lookup(
                files, row_reports.files.select("file_id", "refusal"), ["file_id"]
            )
            rejection_reason = F.coalesce(rejection_reason, "refusal")

        *write_results, _, _ = run_concurrently(
            store.spark,
            *write_tasks.values(),
            partial(store.append, QUARANTINE, rejected_df),
            partial(store.append, "drop_files", self._with_typed_values(valid_files)),
        )
        for name, result in zip(write_tasks, write_results, strict=True):
            store.append(name, result)
        files_with_rows = union_by_name(
            part.rows.select("file_id", F.lit(True).alias("has_rows"))
            for part in write_results
        ).distinct()
        manifest = (
            lookup(files, files_with_rows, ["file_id"])
            .withColumn("refusal", rejection_reason)
            .fillna({"has_rows": False})
        )
        store.append(FILE_MANIFEST, conform_to_schema(manifest, FILE_MANIFEST_SCHEMA))

    def _with_typed_values(self, files: DataFrame) -> DataFrame:
        if isinstance(self.week, DataFrame):
            files = lookup(
                files,
                self.week.groupBy("path").agg(F.max("week_label").alias("week_label")),
                ["path"],
            )
        else:
            files = files.withColumn("week_label", F.lit(self.week))
        if self.clerk_totals is None:
            files = files.withColumn("typed_totals", F.lit(None))
        else:
            totals = self.clerk_totals.groupBy(*BATCH_KEY).agg(
                F.max(F.struct(*MANUAL_TOTALS_SCHEMA.names)).alias("typed_totals")
            )
            files = lookup(
                files, totals, BATCH_KEY, also=F.col("report_type") == "data_quality"
            )
        return conform_to_schema(files, SCHEMAS["drop_files"])
