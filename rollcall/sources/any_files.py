"""List and read files, including those that Spark's file sources skip.

Spark ignores files and folders whose names start with ``.`` or ``_``, and returns no rows for empty files.
Schools may upload either kind, so these functions list and read the files directly on the executors.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.tasks import (
    Columns,
    columns_of,
    to_qualified_uri,
    resolve_filesystem,
    map_partitions,
    open_file,
    iter_rows,
)

MAX_SPLIT_BYTES = 16 << 20

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 20
_LOOKAHEAD_BYTES = 1 << 16


def list_files_recursively(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's relative ``path``, ``file_size`` and ``arrived_at``, listing subfolders in parallel."""
    uri = to_qualified_uri(spark, folder)

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        yield [[entry.path for entry in fs.get_file_info(FileSelector(root))]]

    def list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        for row in iter_rows(batches):
            entry = fs.get_file_info(row["top"])
            entries = (
                [entry]
                if entry.is_file
                else fs.get_file_info(FileSelector(entry.path, True, recursive=True))
            )
            yield columns_of(
                (file.path[len(root) + 1 :], file.size, file.mtime)
                for file in entries
                if file.is_file
            )

    top_level_paths = map_partitions(
        spark.range(1, numPartitions=1), list_top_level, "top string"
    )
    repartitioned_df = top_level_paths.repartition(
        spark.sparkContext.defaultParallelism, "top"
    )
    return map_partitions(
        repartitioned_df,
        list_subtrees,
        "path string, file_size long, arrived_at timestamp",
    )


def scan_splits(files: DataFrame, folder: str) -> DataFrame:
    """Read the listed files as raw lines, stripping only the terminating line feeds.

    Large files are read as parallel splits. Each line belongs to the split in which it starts.

    Args:
        files: ``file_id``, ``path`` and ``file_size``. Data appended after a file was listed is not read.

    Returns:
        ``file_id``, ``split_start``, ``serial`` (the line's index within its split) and ``line_text``.
    """
    spark = files.sparkSession
    uri = to_qualified_uri(spark, folder)
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_SPLIT_BYTES,
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        buffered_splits, buffered_bytes = [], 0
        for row in iter_rows(batches):
            with fs.open_input_file(f"{root}/{row['path']}") as file:
                text = _read_split_lines(
                    file, row["start"], row["start"] + split_bytes, row["file_size"]
                )
            if text:
                buffered_splits.append(
                    (row["file_id"], row["start"], text.removesuffix(b"\n"))
                )
                buffered_bytes += len(text)
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _splits_to_batch(buffered_splits)
                buffered_splits, buffered_bytes = [], 0
        if buffered_splits:
            yield _splits_to_batch(buffered_splits)

    split_start = F.explode(
        F.sequence(F.lit(0), F.col("file_size") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = files.filter("file_size > 0").select(
        "file_id", "path", "file_size", split_start
    )
    (total_bytes,) = files.agg(F.zeroifnull(F.sum("file_size"))).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_bytes / (8 * split_bytes)),
    )
    schema = "file_id long, split_start long, serial long, line_text binary"
    lines = map_partitions(
        splits.repartition(num_partitions, "file_id", "start"), read_partition, schema
    )
    return lines.withColumn("line_text", F.col("line_text").cast("string"))


def with_sha256(files: DataFrame, folder: str) -> DataFrame:
    """Return the ``path``, ``file_size`` and hex ``sha256`` of the listed files, streaming each through one task."""
    uri = to_qualified_uri(files.sparkSession, folder)

    def hash_file(row: dict) -> tuple[str, int, str]:
        with open_file(uri, row["path"]) as file:
            return (
                row["path"],
                file.size(),
                hashlib.file_digest(file, "sha256").hexdigest(),
            )

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(
            columns_of, batched(map(hash_file, iter_rows(batches)), _ROWS_PER_BATCH)
        )

    repartitioned_df = files.select("path").repartition(
        files.sparkSession.sparkContext.defaultParallelism, "path"
    )
    return map_partitions(
        repartitioned_df, hash_files, "path string, file_size long, sha256 string"
    )


def _read_split_lines(
    file: pa.NativeFile, start: int, end: int, file_size: int
) -> bytes:
    def find_next_line_start(position: int) -> int:
        while 0 < position < file_size:
            newline_index = file.read_at(
                min(_LOOKAHEAD_BYTES, file_size - position), position - 1
            ).find(b"\n")
            if newline_index >= 0:
                return position + newline_index
            position += _LOOKAHEAD_BYTES
        return min(position, file_size)

    start = find_next_line_start(start)
    end = find_next_line_start(end)
    return file.read_at(end - start, start) if start < end else b""


def _splits_to_batch(splits: list[tuple[int, int, bytes]]) -> Columns:
    """Combine splits into one Arrow batch, since per-batch overhead exceeds the cost of reading a small file."""
    file_ids, starts, texts = columns_of(splits)
    lines = pc.split_pattern(pa.array(texts, pa.binary()), b"\n")
    split_indices = lines.value_parent_indices().to_numpy()
    line_indices = (
        np.arange(len(split_indices)) - lines.offsets.to_numpy()[split_indices]
    )
    return (
        np.array(file_ids)[split_indices],
        np.array(starts)[split_indices],
        line_indices,
        lines.flatten(),
    )
