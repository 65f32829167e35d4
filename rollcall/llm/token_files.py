"""Store token ids in Arrow IPC files, giving a trainer zero-copy random access to sequences with no decoding.

Documents are concatenated in ``doc_id`` order and packed into fixed-length rows:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false only for the padding at the end of a file;
- ``doc_ids`` and ``doc_offsets``: the documents that start in the row, and their offsets within it.

All batches in a file except the last have the same row count, so a row can be located from its index.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import split_batches_by_bytes, to_binary_array, to_list_array
from rollcall.llm.frames import compute_num_partitions, select_document_texts
from rollcall.llm.task_files import attempt_file_name, commit_index, read_index
from rollcall.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from rollcall.tasks import (
    Columns,
    create_file,
    to_qualified_uri,
    map_partitions,
    open_file,
    iter_rows,
)

IDS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 64 << 20,
) -> DataFrame:
    """Tokenize each document in full, append the EOS token, and write files range-partitioned by ``doc_id``.

    A null or empty text produces only the EOS token. A document may span any number of rows but never
    multiple files. Empty input writes no files, and extra columns are ignored. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the maximum text.

    Returns:
        The folder's index: ``file``, ``first_doc_id``, ``n_documents``, ``n_tokens`` and ``n_sequences``.
    """
    docs, folder = select_document_texts(docs), to_qualified_uri(
        docs.sparkSession, folder
    )
    (text_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    num_files = compute_num_partitions(
        docs.sparkSession, text_bytes, text_bytes_per_file
    )
    id_dtype = np.uint16 if vocabulary.largest_id < 1 << 16 else np.uint32

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        batches = split_batches_by_bytes(batches, "text")
        if (first_batch := next(batches, None)) is None:
            return
        name = attempt_file_name(".arrow")
        first_doc_id = first_batch["doc_id"][0].as_py()
        num_docs = 0
        num_tokens = 0
        with create_file(folder, name) as file:
            writer = _SequenceWriter(file, id_dtype, sequence_length, vocabulary.end_id)
            for batch in chain([first_batch], batches):
                ids, offsets = vocabulary.encode(batch["text"])
                writer.add(ids, batch["doc_id"].to_numpy(), offsets[:-1])
                num_docs, num_tokens = num_docs + len(batch), num_tokens + len(ids)
            writer.finish()
        yield [name], [first_doc_id], [num_docs], [num_tokens], [
            -(-num_tokens // sequence_length)
        ]

    sorted_docs = docs.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    schema = "file string, first_doc_id long, n_documents long, n_tokens long, n_sequences long"
    return commit_index(map_partitions(sorted_docs, write_partition, schema), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and its token ``ids`` as binary."""
    folder = to_qualified_uri(spark, folder)
    index = read_index(spark, folder)
    token_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    files = index.select("file", token_offset.alias("start")).repartition(
        max(1, index.count())
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in iter_rows(batches):
            with TokenFile(folder, entry["file"]) as file:
                start = entry["start"]
                for doc_ids, ids, offsets in file.documents():
                    yield doc_ids, start + offsets[:-1], to_binary_array(
                        ids.astype(TOKEN_ID_DTYPE), offsets * TOKEN_ID_DTYPE.itemsize
                    )
                    start += len(ids)

    return map_partitions(files, read_partition, "doc_id long, start long, ids binary")


class TokenFile:
    """Random-access reader over the rows of one token file, for data loaders. Does not require a Spark session."""

    def __init__(self, folder: str, name: str):
        self._file = open_file(folder, name)
        self._reader = pa.ipc.open_file(self._file)
        self._rows_per_batch = int(self._reader.schema.metadata[b"rows_per_batch"])
        self.sequence_length: int = self._reader.schema.field(
            "input_ids"
        ).type.list_size
        last_batch_idx = self._reader.num_record_batches - 1
        self._rows = last_batch_idx * self._rows_per_batch + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __enter__(self) -> "TokenFile":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a row's token ids and attention mask as zero-copy views of the file."""
        batch_idx, row_idx = divmod(range(self._rows)[number], self._rows_per_batch)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of complete documents as (document ids, concatenated token ids, document offsets)."""
        pending_doc_id = np.empty(0, np.int64)
        buffered = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            ids = (
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            rows = batch["doc_offsets"].value_parent_indices().to_numpy()
            starts = (
                rows * self.sequence_length + batch["doc_offsets"].flatten().to_numpy()
            )
            if len(starts):
                doc_ids = np.concatenate([pending_doc_id, batch["doc_ids"].flatten()])
                offsets = np.concatenate(
                    [np.zeros_like(pending_doc_id), starts + sum(map(len, buffered))]
                )
                yield doc_ids[:-1], np.concatenate(
                    [*buffered, ids[: starts[-1]]]
                ), offsets
                pending_doc_id = doc_ids[-1:]
                buffered = [ids[starts[-1] :]]
            else:
                buffered.append(ids)
        yield pending_doc_id, np.concatenate(buffered), np.array(
            [0, sum(map(len, buffered))]
        )


class _SequenceWriter:
    """Packs a stream of token ids into batches of fixed-length rows, buffering less than one batch between calls."""

    def __init__(
        self, file: pa.NativeFile, id_dtype: type, sequence_length: int, padding_id: int
    ):
        self._length = sequence_length
        self._rows_per_batch = max(1, IDS_PER_BATCH // sequence_length)
        self._padding_id = padding_id
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_dtype), sequence_length),
                "attention_mask": pa.list_(pa.bool_(), sequence_length),
                "doc_ids": pa.list_(pa.int64()),
                "doc_offsets": pa.list_(pa.int32()),
            },
            metadata={"rows_per_batch": str(self._rows_per_batch)},
        )
        self._writer = pa.ipc.new_file(file, self._schema)
        self._ids = np.empty(0, id_dtype)
        self._doc_ids = np.empty(0, np.int64)
        self._starts = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray) -> None:
        self._starts = np.concatenate([self._starts, starts + len(self._ids)])
        self._doc_ids = np.concatenate([self._doc_ids, doc_ids])
        self._ids = np.concatenate([self._ids, ids.astype(self._ids.dtype)])
        while len(self._ids) >= (
            tokens_per_batch := self._rows_per_batch * self._length
        ):
            self._write(tokens_per_batch)

    def finish(self) -> None:
        if len(self._ids):
            self._write(len(self._ids))
        self._writer.close()

    def _write(self, num_tokens: int) -> None:
        ids = np.pad(
            self._ids[:num_tokens],
            (0, -num_tokens % self._length),
            constant_values=self._padding_id,
        )
        row_offsets = np.searchsorted(
            self._starts, np.arange(0, len(ids) + 1, self._length)
        )
        num_docs = row_offsets[-1]
        columns = [
            pa.FixedSizeListArray.from_arrays(ids, self._length),
            pa.FixedSizeListArray.from_arrays(
                np.arange(len(ids)) < num_tokens, self._length
            ),
            to_list_array(self._doc_ids[:num_docs], row_offsets),
            to_list_array(
                (self._starts[:num_docs] % self._length).astype(np.int32), row_offsets
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self._ids = self._ids[num_tokens:]
        self._doc_ids, self._starts = (
            self._doc_ids[num_docs:],
            self._starts[num_docs:] - num_tokens,
        )
