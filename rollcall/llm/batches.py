"""Helpers for running vectorized code on size-bounded Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollcall.tasks import Columns, map_partitions

# Vectorized code uses tens of bytes per byte of text, so this limit bounds Python worker memory.
BATCH_BYTES = 2 << 20


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to Arrow batches containing about ``BATCH_BYTES`` of ``text`` column data."""
    return map_partitions(
        df, lambda batches: map(func, split_batches_by_bytes(batches, "text")), schema
    )


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with at most ``limit`` bytes of ``column`` plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*run_starts(sizes_to_offsets(sizes)[:-1] // limit), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Arrow's pool would otherwise retain memory freed for this slice, where NumPy and the JVM cannot use it.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets in that buffer."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(
    data: bytes | np.ndarray, offsets: Sequence[int] | np.ndarray
) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from a data buffer and byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
