"""Read the raw tables that store school uploads as text."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.columns import drop_nulls
from rollcall.operators.lookups import lookup
from rollcall.schemas import (
    LINEAGE_SCHEMA,
    REPORT_COLUMNS,
    SCHEMAS,
    extend_schema,
    parse_schema,
)
from rollcall.sinks.files import FileSystemClient
from rollcall.sinks.store import Store
from rollcall.sources.drop_folder import MAX_FILE_AGE

# The table in which the intake job records every file it has seen.
FILE_MANIFEST = "files"
FILE_MANIFEST_SCHEMA = extend_schema(
    LINEAGE_SCHEMA,
    parse_schema("report_type string, path string, refusal string, has_rows boolean"),
)


class Exports:
    """Reader for a folder of raw tables. Uses tables committed by intake, falling back to ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        self.spark = spark
        self.folder = folder
        self._as_of = as_of

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema. Columns missing from its files are null."""
        if self._store.has(name):
            df = self._store.read(name)
        else:
            df = self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))
        return self._visible(df)

    def _visible(self, df: DataFrame) -> DataFrame:
        if self._as_of and "run_date" in df.columns:
            return df.filter(F.col("run_date") <= F.lit(self._as_of))
        return df

    def has(self, name: str) -> bool:
        """Return whether the raw table exists in the folder."""
        return self._store.has(name) or FileSystemClient(
            self.spark, self.folder
        ).exists(self._path(name))

    def files(self, *report_types: str) -> DataFrame | None:
        """Return the lineage of files that contributed rows to these reports, or None if there is no file manifest."""
        if not self._store.has(FILE_MANIFEST):
            return None
        return (
            self._visible(self._store.read(FILE_MANIFEST))
            .filter("has_rows")
            .filter(F.col("report_type").isin(*report_types))
        )

    def as_written(self, name: str) -> DataFrame:
        """Read a raw table with its stored schema rather than the declared one."""
        return (
            self._store.read(name)
            if self._store.has(name)
            else self.spark.read.parquet(self._path(name))
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the Parquet files that another process adds to the folder ``<name>.parquet``."""
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .option("maxFileAge", MAX_FILE_AGE)
            .parquet(self._path(name))
        )

    def lines(self, *report_types: str) -> DataFrame:
        """Return the numbered lines of the given reports that are ingested as text."""
        return self.table("report_lines").filter(
            F.col("report_type").isin(*report_types)
        )

    def report(self, *report_types: str) -> DataFrame:
        """Return a report's own table if it has one, otherwise its text lines."""
        return (
            self.table(report_types[0])
            if report_types[0] in REPORT_COLUMNS
            else self.lines(*report_types)
        )

    def with_week(self, df: DataFrame) -> DataFrame:
        """Add ``week``, the clerk-assigned label of each row's source file; null if the file is not in ``drop_files``."""
        week_labels = self.table("drop_files").select(
            "file_id", F.col("week_label").alias("week")
        )
        return lookup(df, drop_nulls(week_labels, "week"), ["file_id"])
