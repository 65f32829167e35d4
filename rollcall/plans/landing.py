"""Land an external service's files from a drop folder in a raw zone, and export them back to files.

The raw zone has one table with a row per file and another with a row per line, so multiple tasks can copy a large
file in parallel. A file is rebuilt by joining its lines with line feeds, plus a trailing one if the source had one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.school import entry_id
from rollcall.operators.columns import conform_to_schema, union_by_name
from rollcall.operators.lookups import anti_join, lookup
from rollcall.schemas import BATCH_KEY, NESTED_EXPORT, parse_schema
from rollcall.session import materialize
from rollcall.sinks.files import FileSystemClient
from rollcall.sinks.named_files import write_named_files
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import Store
from rollcall.sources.any_files import list_files_recursively, with_sha256
from rollcall.sources.drop_folder import (
    has_valid_path,
    list_files,
    reject_invalid_paths,
    new_files,
    read_lines,
)

RAW_ZONE = "nested_exports"
SEEN = "seen"
LANDED_FILES = "files"
LANDED_LINES = "lines"
SOURCE_FILE_KEY = [*BATCH_KEY, "file_path"]

_SOURCE_COLUMNS = "school_id bigint, run_date date, file_path string"
LANDED_FILES_SCHEMA = parse_schema(
    f"{_SOURCE_COLUMNS}, line_count bigint, byte_count bigint, ends_in_line_feed boolean"
)
LANDED_LINES_SCHEMA = parse_schema(
    f"{_SOURCE_COLUMNS}, line_no bigint, line_text string"
)

# Only files exactly one folder below "exports" are landed.
LANDED_PATH_PATTERN = r"\Aexports/([^/]+)/([^/]*\.csv)\z"


def land_nested_exports(
    spark: SparkSession, drop_dir: str, warehouse_dir: str
) -> Store:
    """Copy each of the service's CSV files to the warehouse's raw zone exactly once, and return the zone's store.

    Empty files and file names starting with ``.`` or ``_`` are included. A file is quarantined if its school or
    run date cannot be parsed from its path.
    """
    store = Store(spark, f"{warehouse_dir}/{RAW_ZONE}")
    store.declare(LANDED_FILES, LANDED_FILES_SCHEMA)
    store.declare(LANDED_LINES, LANDED_LINES_SCHEMA)
    has_invalid_export_path = ~has_valid_path() & F.col("path").rlike(r"(\A|/)exports/")
    files = new_files(
        list_files(spark, drop_dir).filter(
            has_invalid_export_path | F.col("file_path").rlike(LANDED_PATH_PATTERN)
        ),
        store,
        SEEN,
    )
    if files is None:
        return store

    valid_files = files.filter(has_valid_path())
    written_lines = store.write(
        conform_to_schema(read_lines(valid_files, drop_dir), LANDED_LINES_SCHEMA)
    )
    file_sizes = written_lines.rows.groupBy(*SOURCE_FILE_KEY).agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line_text") + 1).alias("with_line_feeds"),
    )
    files_with_sizes = lookup(valid_files, file_sizes, SOURCE_FILE_KEY).fillna(
        0, subset=["line_count", "with_line_feeds"]
    )
    ends_in_line_feed = F.col("with_line_feeds") == F.col("file_size")
    derived_columns = {
        "ends_in_line_feed": ends_in_line_feed,
        "byte_count": F.col("with_line_feeds") - (~ends_in_line_feed).cast("int"),
    }

    store.append(LANDED_LINES, written_lines)
    store.append(
        LANDED_FILES,
        conform_to_schema(
            files_with_sizes.withColumns(derived_columns), LANDED_FILES_SCHEMA
        ),
    )
    store.append(QUARANTINE, reject_invalid_paths(files))
    store.append(SEEN, files.select("path"))
    store.commit()
    return store


def list_landed_files(store: Store, drop_files: DataFrame | None = None) -> DataFrame:
    """Return one row per file in the raw zone, with its date-prefixed name and its ``file_id`` from ``drop_files``."""
    files = _get_named_files(store, drop_files)
    return files.select(
        "school_id",
        "file_id",
        "file_path",
        "folder",
        "landed_name",
        "line_count",
        "byte_count",
    )


def export_landed_files(
    store: Store, output_dir: str, drop_files: DataFrame | None = None
) -> DataFrame:
    """Write each landed file, byte for byte, to ``<output_dir>/<school id>/<source folder>/<YYYYMMDD>_<name>``.

    Files written by an earlier run are not overwritten.

    Returns:
        A manifest whose ``byte_count`` and ``sha256`` are computed from the written files.
    """
    FileSystemClient(store.spark, output_dir).make_folder(output_dir)
    files = _get_named_files(store, drop_files).withColumn(
        "path", F.concat_ws("/", "school_id", "folder", "landed_name")
    )
    pending_files = materialize(
        anti_join(files, list_files_recursively(store.spark, output_dir), ["path"])
    )

    lines = lookup(store.read(LANDED_LINES), pending_files, SOURCE_FILE_KEY, "inner")
    line_ending = F.when(
        (F.col("line_no") < F.col("line_count")) | F.col("ends_in_line_feed"), "\n"
    ).otherwise("")
    chunks = lines.select(
        "path",
        F.col("line_no").alias("position"),
        F.concat("line_text", line_ending).alias("content"),
    )
    write_named_files(
        union_by_name([chunks, pending_files.filter("line_count = 0").select("path")]),
        output_dir,
    )

    exported_files = lookup(
        files, materialize(with_sha256(files, output_dir)), ["path"], "inner"
    )
    byte_count = F.col("file_size").alias("byte_count")
    return exported_files.select(
        "school_id", "file_id", "folder", "landed_name", byte_count, "sha256"
    )


def _get_named_files(store: Store, drop_files: DataFrame | None) -> DataFrame:
    def extract_path_group(index: int) -> Column:
        return F.regexp_extract("file_path", LANDED_PATH_PATTERN, index)

    name_columns = {
        "folder": extract_path_group(1),
        "landed_name": F.concat_ws("_", entry_id(), extract_path_group(2)),
    }
    files = store.read(LANDED_FILES).withColumns(name_columns)
    if drop_files is None:
        return files.withColumn("file_id", F.lit(None).cast("bigint"))
    nested_exports = drop_files.filter(F.col("report_type") == NESTED_EXPORT)
    return lookup(
        files, nested_exports.select(*SOURCE_FILE_KEY, "file_id"), SOURCE_FILE_KEY
    )
