"""Helpers for running Python on Arrow batches in Spark tasks, for the few steps with no built-in operator."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollcall.session import new_scratch_path
from rollcall.sinks.files import FileSystemClient

type Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_package = weakref.WeakSet()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply a function to each partition's Arrow batches and convert its output to ``schema``."""
    to_record_batch = _make_batch_converter(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(to_record_batch, func(batches))

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group rows by ``key`` and apply a function to each group. The caller must bound the group size."""
    to_record_batch = _make_batch_converter(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([to_record_batch(func(group))])

    return rows.groupBy(key).applyInArrow(process_group, schema)


def columns_of(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into columns."""
    return list(zip(*rows, strict=True))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over batches row by row. Intended for rows that each represent a large unit of work, such as a file."""
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def to_qualified_uri(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, so that Spark and task code resolve it to the same location."""
    return FileSystemClient(spark, folder).qualified(folder)


def resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a folder. Files on a locally mounted disk are memory-mapped."""
    if urlsplit(folder).scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), str(
            Path(folder.removeprefix("file:")).absolute()
        )
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def _make_batch_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _distribute_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(
                columns or [[]] * len(arrow_schema), arrow_schema, strict=True
            )
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return to_record_batch


def _distribute_package(spark: SparkSession) -> None:
    """Ship rollcall to the executors once per SparkContext, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = to_qualified_uri(spark, new_scratch_path(spark, package_dir.name))
    archive_name = f"{folder.rpartition('/')[2]}.zip"
    with create_file(folder, archive_name) as file:
        file.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(quote(f"{folder}/{archive_name}", safe=":/@"))
    _contexts_with_package.add(spark.sparkContext)
