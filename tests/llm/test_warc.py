"""Tests for reading and writing WARC files. All pages and URLs are synthetic."""

import base64
import hashlib
import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark import TaskContext

from rollcall.llm.__main__ import main
from rollcall.llm.warc import read_record, read_warc, resolve_revisits, write_warc
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.samples import make_df

NOON = datetime(2026, 1, 2, 12, tzinfo=UTC)


def make_pages_df(spark, rows, partitions=3):
    return with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows).repartition(
            partitions
        )
    )


def reference_records(
    html_by_id: dict[int, str | None], min_dedup_bytes: int = 0
) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, html in sorted(html_by_id.items()):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= min_dedup_bytes
            else page_id
        )
        records.append(
            (
                page_id,
                payload,
                *(
                    ("response", None)
                    if original_id == page_id
                    else ("revisit", original_id)
                ),
            )
        )
    return records


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_round_trip_preserves_payloads(crowded, tmp_path, least_bytes):
    warc_like_payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    html_by_id = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, warc_like_payload, "<p>" * 1_000_000, *EDGE_CASE_TEXTS],
            start=-3,
        )
    )
    rows = [
        (page_id, f"https://site.example/{page_id}", html)
        for page_id, html in html_by_id.items()
    ]
    write_warc(
        make_pages_df(crowded, [*rows, rows[4], (None, None, "no id")]),
        str(tmp_path),
        NOON,
        least_bytes,
    )

    records_df = resolve_revisits(read_warc(crowded, str(tmp_path)), "payload")
    result_df = records_df.select("page_id", "payload", "record_type", "refers_to")
    assert_same_rows(result_df, reference_records(html_by_id, least_bytes))


def test_sanitizes_urls_to_prevent_header_injection(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, "", "b"),
        (3, "http://a.example/é x\r\nWARC-Type: revisit", "c"),
        (4, "a:%20?b", "d"),
    ]
    write_warc(make_pages_df(spark, rows, partitions=4), str(tmp_path), NOON)
    encoded_url = "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    expected = [
        (1, "about:blank"),
        (2, "about:blank"),
        (3, encoded_url),
        (4, "a:%20?b"),
    ]
    assert_same_rows(read_warc(spark, str(tmp_path)).select("page_id", "url"), expected)


def test_file_contains_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    rng = random.Random(1)
    template = f"<html><nav>{random_text(rng, 150)}</nav><p>{{}}</p></html>"
    rows = [
        (
            page_id,
            f"https://site.example/{page_id}",
            template.format(random_text(rng, 20)),
        )
        for page_id in range(300)
    ]
    index = (
        write_warc(make_pages_df(spark, rows, partitions=1), str(tmp_path), NOON)
        .orderBy("offset")
        .collect()
    )
    content = (tmp_path / index[0].file).read_bytes()

    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    assert (magic, index[0].offset, index[-1].offset + index[-1].length) == (
        0x184D2A5D,
        8 + size,
        len(content),
    )
    size_without_dictionary = 0
    for entry in index:
        compressed = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(compressed).dict_id
            == dictionary.dict_id()
            != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2026-01-02T12:00:00Z\r\n" in record
        )
        assert record.endswith(f"\r\n\r\n{rows[entry.page_id][2]}\r\n\r\n".encode())
        size_without_dictionary += len(zstandard.compress(record))
    assert len(content) < size_without_dictionary / 2
    assert (
        read_record(str(tmp_path), *index[77][1:]).payload.decode()
        == rows[index[77].page_id][2]
    )


def test_corrupt_record_raises_error(spark, tmp_path):
    (entry,) = write_warc(
        make_pages_df(spark, [(1, "a:b", "<p>text</p>")]), str(tmp_path), NOON
    ).collect()
    path = Path(tmp_path, entry.file)
    # Deliberately corrupt the last byte.
    path.write_bytes(path.read_bytes()[:-1] + bytes([path.read_bytes()[-1] ^ 1]))
    with pytest.raises(zstandard.ZstdError):
        read_record(str(tmp_path), *entry[1:])


def test_ignores_orphan_file_from_failed_task_attempt(spark, tmp_path):
    def generate_pages_failing_once(batches):
        for batch in batches:
            ids = batch["id"].to_pylist()
            if 1500 in ids and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail")
            yield pa.record_batch(
                {
                    "page_id": ids,
                    "url": ["a:b"] * len(ids),
                    "html": [f"{n} " * 2000 for n in ids],
                }
            )

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    flaky_df = session.range(1600, numPartitions=1).mapInArrow(
        generate_pages_failing_once, "page_id long, url string, html string"
    )
    write_warc(flaky_df, str(tmp_path), NOON)
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("page_id"),
        [(page_id,) for page_id in range(1600)],
    )
    assert len(list(tmp_path.glob("*.warc.zst"))) == 2


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    write_warc(make_pages_df(spark, []), str(tmp_path), NOON)
    assert (
        not list(tmp_path.glob("*.zst")) and read_warc(spark, str(tmp_path)).isEmpty()
    )


def test_job_lists_every_page(spark, sample_dir, tmp_path):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pydict()
    expected = [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *rest,
        )
        for page_id, payload, *rest in reference_records(
            dict(zip(pages["page_id"], pages["html"], strict=True))
        )
    ]
    main(
        [
            "archived_pages",
            "--corpus",
            sample_dir,
            "--output",
            f"{tmp_path}/list",
            "--files",
            f"{tmp_path}/warc",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/list"), expected)
    assert list(tmp_path.glob("warc/*.warc.zst"))
