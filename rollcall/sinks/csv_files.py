"""Read and write CSV files that round-trip and parse the same way in Spark and spreadsheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.sinks.files import FileSystemClient

# Spark's defaults would trim values, escape quotes with backslashes, drop NUL characters in
# quoted fields and split records on quoted newlines.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    compression: str = "none",
) -> None:
    """Write a DataFrame to a new folder of UTF-8 CSV files, each with a header."""
    writer = df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE, compression=compression
    )
    writer.option("zlib.compress.level", "BEST_SPEED").partitionBy(*partition_by).csv(
        folder
    )


def write_csv_lines(lines: DataFrame, folder: str) -> None:
    """Write preformatted CSV lines to a new folder, one file per partition."""
    lines.write.text(folder)
    fs = FileSystemClient(lines.sparkSession, folder)
    for name in fs.matching(folder, "part-*.txt"):
        fs.rename(f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.csv")


def read_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    base: str | None = None,
) -> DataFrame:
    """Read the output of :func:`write_csv`. Empty strings become null, and malformed records raise an error.

    Args:
        base: The common parent of several partitioned folders, used for partition discovery.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST")
    if base:
        reader = reader.option("basePath", base)
    return reader.csv(list(folders)).select(*[f"`{name}`" for name in schema.names])
