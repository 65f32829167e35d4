"""End-to-end pipeline that loads a drop folder into the output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.loads.base import FILES_TABLE, Load
from rollcall.operators.columns import union_by_name
from rollcall.operators.lookups import lookup
from rollcall.plans.groups import GROUPS, job_name, run_group
from rollcall.plans.intake import Intake
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.exports import FILE_MANIFEST
from rollcall.workspace import Workspace

GROUP = "drop_folder"


def run_drop_folder(
    spark: SparkSession, intake: Intake, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest new files, load the nine row reports and the hall sweeps, and summarize the results per school.

    Rejected files do not change any rows or block other files. A failed load does not stop the other
    loads; its error is raised after they have all finished.

    Returns:
        One row per ``job`` and ``school_id`` with a file for that job: ``files``, ``refused_files``, and the
        school's ``result_rows``, ``students``, ``first_date`` and ``last_date`` in the job's table.
    """
    manifest = (
        intake.run(spark, exports_dir)
        .read(FILE_MANIFEST)
        .dropna(subset=["school_id", "run_date"])
    )
    workspace = Workspace(spark, exports_dir, settings)
    if errors := run_group(workspace, GROUP).errors:
        raise RuntimeError(f"Some loads of the drop folder did not finish: {errors}")

    keys = ["job", "school_id"]
    grouped_files = union_by_name(
        _files(load, workspace, manifest) for load in GROUPS[GROUP]
    ).groupBy(*keys)
    grouped_rows = union_by_name(
        _rows(load, workspace) for load in GROUPS[GROUP]
    ).groupBy(*keys)
    file_stats = grouped_files.agg(
        F.count("*").alias("files"), F.count("refusal").alias("refused_files")
    )
    row_stats = grouped_rows.agg(
        F.count("*").alias("result_rows"),
        F.count_distinct("id").alias("students"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return lookup(file_stats, row_stats, keys).fillna(
        0, subset=["result_rows", "students"]
    )


def _files(load: Load, workspace: Workspace, manifest: DataFrame) -> DataFrame:
    """List files with rejection reasons from intake (row report headers) or the load (headers below title lines)."""
    files = manifest.filter(F.col("report_type").isin(*load.reports))
    store = workspace.store(load.name)
    if load.header and store.has(FILES_TABLE):
        header_checks = store.read(FILES_TABLE).select(
            "file_id", F.col("refusal").alias("header_refusal")
        )
        files = lookup(files, header_checks, ["file_id"]).withColumn(
            "refusal", F.coalesce("refusal", "header_refusal")
        )
    return files.select(F.lit(job_name(load)).alias("job"), "school_id", "refusal")


def _rows(load: Load, workspace: Workspace) -> DataFrame:
    df = (
        load.read(workspace.store(load.name))
        if load.mode.has_table
        else load.compute(workspace)
    )
    summary_columns = [
        name for name in ("school_id", "id", "date") if name in df.columns
    ]
    return df.select(F.lit(job_name(load)).alias("job"), *summary_columns)
