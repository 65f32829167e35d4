"""Read the CSV files in a drop folder as numbered lines. Source files are never modified.

Schools upload to ``<folder>/<school id>/<run date>/<report type>/``. Only files ending in ``.csv``
are read, so an upload should use a different extension until it is complete.

A file's lineage is its relative ``path`` and the columns derived from it: ``school_id``, ``run_date``,
the remaining ``file_path``, ``report_type``, and ``file_id`` (a hash of the path). School and run date
are null for a file that does not follow this layout.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.dates import to_iso_date
from rollcall.functions.numbers import to_integer
from rollcall.operators.columns import conform_to_schema, with_cells
from rollcall.operators.fields import REJECTION
from rollcall.operators.lookups import anti_join, lookup
from rollcall.schemas import QUARANTINE_SCHEMA
from rollcall.session import materialize
from rollcall.sinks.files import FileSystemClient
from rollcall.sinks.store import Store
from rollcall.sources.any_files import scan_splits, list_files_recursively

# By default, a file stream silently skips files more than a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"

INVALID_PATH_REASON = "the file is not under <school>/<run date>/<report>"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``.csv`` files, including hidden and empty ones, with lineage, ``file_size`` and ``arrived_at``."""
    return (
        list_files_recursively(spark, folder)
        .filter(F.col("path").endswith(".csv"))
        .withColumns(_parse_lineage(F.col("path")))
    )


def new_files(files: DataFrame, store: Store, manifest_table: str) -> DataFrame | None:
    """Materialize and return the files not yet in ``manifest_table``, or None if there are none."""
    unprocessed_files = materialize(
        anti_join(files, store.read(manifest_table), ["path"])
        if store.has(manifest_table)
        else files
    )
    return None if unprocessed_files.isEmpty() else unprocessed_files


def read_lines(files: DataFrame, folder: str) -> DataFrame:
    """Read the lines of the listed files, with a 1-based ``line_no`` and all columns of ``files``."""
    return _with_line_numbers(materialize(scan_splits(files, folder)), files, "file_id")


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each ``.csv`` file once and in full, regardless of age, unless it :func:`is_skipped_by_file_source`."""
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": "*.csv",
        "lineSep": "\n",
        "maxFileAge": MAX_FILE_AGE,
    }
    text_stream = (
        _listing_session(spark)
        .readStream.schema("value string")
        .options(**options)
        .text(folder)
    )
    lines = text_stream.selectExpr(
        "_metadata.file_path uri",
        "_metadata.file_block_start split_start",
        "value line_text",
    )
    # Pass the stream to the caller's session via a global temp view, so its listeners and active query list see it.
    view_name = f"dropped_lines_{uuid.uuid4().hex}"
    lines.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select(*lines.columns)
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def parse_micro_batch(batch_df: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the files (with lineage) and numbered lines in a micro-batch from :func:`stream_lines`."""
    lines = materialize(batch_df.withColumn("serial", F.monotonically_increasing_id()))
    paths = (
        lines.select("uri")
        .distinct()
        .withColumn("path", _relative_path(lines.sparkSession, folder))
    )
    files = materialize(paths.withColumns(_parse_lineage(F.col("path"))))
    return files, _with_line_numbers(lines, files, "uri")


def is_skipped_by_file_source() -> Column:
    """Return whether a listed file is empty or hidden, and therefore skipped by Spark's file sources."""
    return (F.col("file_size") == 0) | F.col("path").rlike(r"(\A|/)[._]")


def has_valid_path() -> Column:
    """Return whether a file is under ``<school id>/<run date>/<report type>/``."""
    return (
        F.col("school_id").isNotNull()
        & F.col("run_date").isNotNull()
        & F.col("file_path").contains("/")
    )


def reject_invalid_paths(files: DataFrame) -> DataFrame:
    """Return a quarantine row for each file with an invalid path."""
    rejection_columns = {
        "line_no": F.lit(None),
        REJECTION: F.lit(INVALID_PATH_REASON),
        "source_text": F.col("path"),
    }
    return conform_to_schema(
        files.filter(~has_valid_path()).withColumns(rejection_columns),
        QUARANTINE_SCHEMA,
    )


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Strip byte order marks and normalize line endings."""
    return normalize_line_endings(strip_byte_order_marks(lines))


def strip_byte_order_marks(lines: DataFrame) -> DataFrame:
    """Remove the byte order mark (BOM), if any, from the first line of each file."""
    text = F.col("line_text")
    has_bom = (F.col("line_no") == 1) & text.startswith("\N{BYTE ORDER MARK}")
    return lines.withColumn(
        "line_text", F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)
    )


def normalize_line_endings(records: DataFrame) -> DataFrame:
    """Strip a trailing CR and convert embedded CRLF to LF. Without a trailing CR, CRLF is preserved as data."""
    text = F.col("line_text")
    normalized_text = F.replace(
        F.left(text, F.length(text) - 1), F.lit("\r\n"), F.lit("\n")
    )
    return records.withColumn(
        "line_text", F.when(text.endswith("\r"), normalized_text).otherwise(text)
    )


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per physical line of every CSV file in a folder, with lineage, ``cells`` and ``cell_count``."""
    lines = normalize_lines(read_lines(materialize(list_files(spark, folder)), folder))
    return with_cells(lines).withColumn("cell_count", F.size("cells"))


def _listing_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned to list many small files with one task per core.

    A file stream lists its folder and then its new files using the config of the session that defined it.
    By default, each folder and file gets its own task, whose result is ten times the size of a file's entry.
    """
    session = spark.newSession()
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
    }
    for key, value in (
        listing_conf | spark.conf.getAll
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def _with_line_numbers(lines: DataFrame, files: DataFrame, file_key: str) -> DataFrame:
    """Add ``line_no`` from cumulative line counts per split. ``lines`` must be materialized, as it is read twice."""
    split_key = [file_key, "split_start"]
    cumulative_line_count = F.sum("lines").over(
        Window.partitionBy(file_key).orderBy("split_start")
    )
    split_offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .select(
            *split_key, (cumulative_line_count - F.col("last_serial")).alias("offset")
        )
    )
    joined_df = lookup(
        lines, materialize(lookup(split_offsets, files, [file_key])), split_key, "inner"
    )
    return joined_df.withColumn("line_no", F.col("serial") + F.col("offset")).drop(
        "split_start", "serial", "offset"
    )


def _relative_path(spark: SparkSession, folder: str) -> Column:
    depth = FileSystemClient(spark, folder).depth(folder)
    encoded_path = F.regexp_extract(
        "uri", rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/(.*)", 1
    )
    # Escape "+" first: it is literal in a path, but url_decode uses form decoding and would turn it into a space.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def _parse_lineage(path: Column) -> dict[str, Column]:
    parts = F.split(path, "/", 3)
    return {
        "file_id": F.xxhash64(path),
        "school_id": to_integer(F.get(parts, 0)),
        "run_date": to_iso_date(F.get(parts, 1)),
        "file_path": F.get(parts, 2),
        "report_type": F.substring_index(F.get(parts, 2), "/", 1),
    }
