"""Commit protocol for files that tasks write directly to shared storage, in formats Spark has no writer for.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits the rows
of one attempt per task as the directory's index, so files from uncommitted attempts are never listed.
"""

import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

INDEX_DIR = "index"


def attempt_file_name(extension: str) -> str:
    """Return a unique file name for the current task attempt. Names sort by partition id."""
    return (
        f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}{extension}"
    )


def commit_index(entries: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and commit their output rows as the index. Fails if an index already exists."""
    entries.write.parquet(f"{folder}/{INDEX_DIR}")
    return read_index(entries.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of files written by committed task attempts."""
    return spark.read.parquet(f"{folder}/{INDEX_DIR}")
