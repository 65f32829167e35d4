"""Read and write ``.warc.zst`` web archives: WARC 1.1 records compressed individually with a shared dictionary.

Markup repeats across a site's pages, and headers repeat across records. A dictionary trained on both
makes per-record compression nearly as effective as solid compression while preserving random access.
Each file's dictionary is trained on its first records and stored in a leading skippable frame.
"""

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.batches import BATCH_BYTES, split_batches_by_bytes
from rollcall.llm.frames import (
    join_with_auto_broadcast,
    deduplicate_by_key,
    sanitize_text,
)
from rollcall.llm.task_files import attempt_file_name, commit_index, read_index
from rollcall.operators.lookups import lookup
from rollcall.session import materialize
from rollcall.tasks import (
    Columns,
    columns_of,
    create_file,
    to_qualified_uri,
    map_partitions,
    open_file,
    iter_rows,
)

RESPONSE, REVISIT = "response", "revisit"

# Defined by the spec: the dictionary frame's magic number and the identical-payload revisit profile URI.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 110 << 10
TRAINING_BYTES = 2 << 20

_FRAME_HEADER = struct.Struct("<II")
_SAMPLE_BYTES = 16 << 10
_MIN_SAMPLES = 16
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORD_END = b"\r\n\r\n"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no payload; its ``original_id`` references the record that does."""

    record_id: str
    page_id: int
    record_type: str
    url: str
    payload_digest: str
    original_id: str | None
    payload: bytes | None


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    level: int = 3,
) -> DataFrame:
    """Write pages to one WARC file per partition, with the full UTF-8 encoded ``html`` as each payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated across all files: the page with the lowest
    ``page_id`` is written as a response and the rest as revisits. Null HTML becomes an empty payload. A null
    or empty ``url`` becomes ``about:blank``, and characters not allowed in a header are percent-encoded.
    Empty input produces no files, and extra columns are ignored. Pages with a null id are dropped, and
    for duplicate ids the row whose HTML sorts last is kept.

    Returns:
        The folder's index: ``page_id``, ``file``, and the ``offset`` and ``length`` of the record's frame.
    """
    pages = deduplicate_by_key(
        pages.select(F.col("page_id").cast("long"), "url", "html"), ["page_id"], "html"
    )
    pages = pages.select(
        "page_id",
        sanitize_text("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    pages_to_write = join_with_auto_broadcast(
        pages, _find_revisits(pages, min_revisit_bytes), ["page_id"]
    )
    folder = to_qualified_uri(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    archive_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{folder}#{date}")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = iter_rows(split_batches_by_bytes(batches, "payload"))
        records = (
            (row["page_id"], _serialize_record(archive_id, date, **row)) for row in rows
        )
        return map(columns_of, batched(_write_file(folder, records, level), 10_000))

    return commit_index(
        map_partitions(
            pages_to_write,
            write_partition,
            "page_id long, file string, offset long, length long",
        ),
        folder,
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexed files into a DataFrame with the ``Record`` fields. Fails on a digest mismatch."""
    folder = to_qualified_uri(spark, folder)
    files = materialize(read_index(spark, folder).select("file").distinct())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in iter_rows(batches):
            with open_file(folder, row["file"]) as file:
                stream = io.BufferedReader(
                    _load_decompressor(file).stream_reader(
                        file, read_across_frames=True
                    )
                )
                records, buffered_bytes = [], 0
                while stream.peek(1):
                    records.append(_parse_record(stream))
                    buffered_bytes += len(records[-1].url) + len(
                        records[-1].payload or b""
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield columns_of(records)
                        records, buffered_bytes = [], 0
                yield columns_of(records)

    schema = (
        "record_id string, page_id long, record_type string, url string, payload_digest string, "
        "original_id string, payload binary"
    )
    return map_partitions(
        files.repartition(max(1, files.count())), read_partition, schema
    )


def read_record(folder: str, file: str, offset: int, length: int) -> Record:
    """Read a single record at its indexed offset without scanning the file. Does not require a Spark session."""
    with open_file(folder, file) as archive:
        return _parse_record(
            io.BytesIO(
                _load_decompressor(archive).decompress(archive.read_at(length, offset))
            )
        )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its original response, and add that response's page id as ``refers_to``."""
    records = materialize(records)
    responses, revisits = (
        records.filter(F.col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    )
    return responses.unionByName(
        lookup(revisits.drop(*columns), originals, ["original_id"]),
        allowMissingColumns=True,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``original`` for the duplicate pages to store as revisits.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    eligible_pages = pages.filter(F.length("payload") >= min_bytes)
    digests = materialize(
        eligible_pages.select(
            "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup(digests, originals.filter("pages > 1"), ["digest"], "inner")
    return duplicates.filter("page_id != original").select("page_id", "original")


def _serialize_record(
    archive_id: uuid.UUID,
    date: str,
    page_id: int,
    url: str,
    payload: bytes,
    original: int | None,
) -> bytes:
    block = _HTTP_HEADER % len(payload)
    fields = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": f"<{uuid.uuid5(archive_id, str(page_id)).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": _payload_digest(payload),
        "WARC-Page-ID": page_id,
    }
    if original is None:
        block += payload
    else:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.uuid5(archive_id, str(original)).urn}>",
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END


def _parse_record(stream: BinaryIO) -> Record:
    if stream.readline() != b"WARC/1.1\r\n":
        raise ValueError("A record does not begin with WARC/1.1.")
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    record_id = fields["WARC-Record-ID"]
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"]
    block = stream.read(int(fields["Content-Length"]))
    payload = block.partition(_RECORD_END)[2] if record_type == RESPONSE else None
    if stream.read(len(_RECORD_END)) != _RECORD_END or (
        payload is not None and _payload_digest(payload) != digest
    ):
        raise ValueError(f"The record {record_id} is damaged.")
    page_id = int(fields["WARC-Page-ID"])
    url = fields["WARC-Target-URI"]
    return Record(
        record_id,
        page_id,
        record_type,
        url,
        digest,
        fields.get("WARC-Refers-To"),
        payload,
    )


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _write_file(
    folder: str, records: Iterator[tuple[int, bytes]], level: int
) -> Iterator[tuple[int, str, int, int]]:
    training_records, buffered_bytes = [], 0
    while buffered_bytes < TRAINING_BYTES and (entry := next(records, None)):
        training_records.append(entry)
        buffered_bytes += len(entry[1])
    if not training_records:
        return
    dictionary = _train_dictionary([record for _, record in training_records], level)
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )

    file_name = attempt_file_name(".warc.zst")
    with create_file(folder, file_name) as file:
        offset = file.write(
            _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
        for page_id, record in chain(training_records, records):
            length = file.write(compressor.compress(record))
            yield page_id, file_name, offset, length
            offset += length


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [
        record[i : i + _SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), _SAMPLE_BYTES)
    ]
    dict_size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 16))
    # Training fails with too few samples, so repeat a small file's samples to reach the minimum.
    samples *= -(-_MIN_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _load_decompressor(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading dictionary frame, leaving the file positioned at its first record."""
    magic, frame_size = _FRAME_HEADER.unpack(file.read(_FRAME_HEADER.size))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("The archive does not begin with a dictionary.")
    dict_bytes = file.read(frame_size)
    if dict_bytes.startswith(zstandard.FRAME_HEADER):
        dict_bytes = zstandard.decompress(dict_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_bytes)
    )
