"""Write files with names taken from the data, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileType
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sinks.files import FileSystemClient
from rollcall.tasks import Columns, to_qualified_uri, resolve_filesystem, map_partitions


def write_named_files(chunks: DataFrame, folder: str) -> None:
    """Write one file per ``path`` under a folder, concatenating its ``content`` chunks in ``position`` order.

    Null content is treated as empty, so a single null chunk produces an empty file. Spark sorts the
    chunks, and a single task streams each file. Files are created atomically and existing files are
    skipped, so task retries and reruns are idempotent.
    """
    uri = to_qualified_uri(chunks.sparkSession, folder)
    FileSystemClient(chunks.sparkSession, uri).make_folder(uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = resolve_filesystem(uri)
        for path, file_chunks in groupby(
            _concat_content_by_path(batches), key=itemgetter(0)
        ):
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"{path!r} is no plain path below {uri}.")
            target_path = f"{root}/{path}"
            if fs.get_file_info(target_path).type != FileType.NotFound:
                continue
            parent = target_path.rpartition("/")[0]
            temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as stream:
                for _, content in file_chunks:
                    stream.write(content.as_buffer())
            fs.move(temp_path, target_path)
        return iter(())

    content = F.coalesce(F.col("content").cast("binary"), F.lit(b"")).alias("content")
    sorted_chunks = (
        chunks.repartition("path")
        .sortWithinPartitions("path", "position")
        .select("path", content)
    )
    map_partitions(sorted_chunks, write_partition, "path string").write.format(
        "noop"
    ).mode("append").save()


def _concat_content_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.BinaryScalar]]:
    """Yield the path and concatenated content of consecutive rows that share a path within each batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        contents = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["content"].cast(pa.binary())
        )
        yield from zip(
            runs.values.to_pylist(), pc.binary_join(contents, b""), strict=True
        )
