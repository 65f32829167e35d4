import json
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from rollcall.llm.jobs import token_file_contents
from rollcall.llm.token_files import (
    IDS_PER_BATCH,
    TokenFile,
    read_token_files,
    write_token_files,
)
from rollcall.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary, vocabulary_file
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
TEXT_FRAGMENTS = list("  \n\r\t\x1c\x85\xa0\u1680\u2003\u2028\u3000\ufeff\u0301")
TEXT_FRAGMENTS += [
    "a",
    "The",
    "'s",
    "'",
    "ll",
    "7",
    "42",
    ".",
    "é",
    "Σ",
    "日",
    "\0",
    "<|endoftext|>",
]


def encode_to_lists(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(vocabulary):
    rng = random.Random(1)
    encoder = Encoder(Path(vocabulary_file(vocabulary)).read_text(encoding="utf-8"))
    assert encoder.by_word
    fuzz_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)]
        for _ in range(2)
    ]
    for texts in [
        [""],
        [" \n\n", "next"],
        *fuzz_batches,
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS,
    ]:
        assert encode_to_lists(encoder, texts) == [
            ids[:-1] for ids in reference_token_ids(vocabulary, texts, 0)
        ]


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(vocabulary_file(BYTE_BPE)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "one\ntwo three"
    assert not encoder.by_word
    assert encode_to_lists(encoder, [text]) == [
        Tokenizer.from_str(json.dumps(config)).encode(text).ids
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(1, np.uint16), (70_000, np.uint32)])
def test_token_files_round_trip_and_support_random_access(
    crowded, tmp_path, end_id, id_type
):
    rng = random.Random(2)
    multi_batch_text = "7 " * (2 * IDS_PER_BATCH + 5)
    texts = [
        *EDGE_CASE_TEXTS,
        multi_batch_text,
        *(random_text(rng, rng.randrange(90)) for _ in range(80)),
    ]
    texts = {3 * i - 20: text for i, text in enumerate(texts)}
    folder = str(tmp_path / "token files")
    vocabulary = Vocabulary(crowded, vocabulary_file(WORD_BPE), end_id)
    index = (
        write_token_files(documents(crowded, texts), folder, vocabulary, 64)
        .orderBy("first_doc_id")
        .collect()
    )
    # Simulate an orphan file from a failed task attempt, which is not listed in the index.
    Path(folder, "part-0000000-lost.arrow").write_bytes(b"ARROW1")

    ids = reference_token_ids(WORD_BPE, list(texts.values()), end_id)
    expected = zip(
        texts,
        accumulate(map(len, ids), initial=0),
        (np.array(tokens, TOKEN_ID_DTYPE).tobytes() for tokens in ids),
    )
    assert sorted(map(tuple, read_token_files(crowded, folder).collect())) == list(
        expected
    )

    token_stream = []
    assert len(index) > 1 and [entry.file for entry in index] == sorted(
        entry.file for entry in index
    )
    for entry in index:
        with TokenFile(folder, entry.file) as file:
            allocated_before = pa.total_allocated_bytes()
            row, mask = file[-1]
            assert (
                pa.total_allocated_bytes() <= allocated_before and not row.flags.owndata
            )
            assert (len(file), len(row), len(mask), row.dtype) == (
                entry.n_sequences,
                64,
                64,
                id_type,
            )
            token_stream += [
                token for row, mask in file for token in row[: mask.true_count].tolist()
            ]
    assert token_stream == [token for tokens in ids for token in tokens]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    vocabulary = Vocabulary(spark, vocabulary_file(WORD_BPE), 1)
    assert write_token_files(documents(spark, {}), str(tmp_path), vocabulary).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_job_output_matches_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = reference_token_ids(WORD_BPE, docs["text"], 1)
    checksums = [zlib.crc32(np.array(tokens, TOKEN_ID_DTYPE)) for tokens in ids]
    expected = zip(
        docs["doc_id"], accumulate(map(len, ids), initial=0), map(len, ids), checksums
    )
    assert_same_rows(token_file_contents(spark, sample_dir), expected)
