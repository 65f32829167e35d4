import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from rollcall.llm.exact_dedup import ChunkingConfig, find_exact_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, random_text

SMALL_CHUNK_OPTIONS = {"least_bytes": 16, "spacing": 32, "most_bytes": 200}


def reference_duplicates(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return [
        (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for _, doc_id in group
    ]


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(**SMALL_CHUNK_OPTIONS),
        ChunkingConfig(**SMALL_CHUNK_OPTIONS, fingerprint_bits=1),
    ],
    ids=["usual", "small chunks", "fingerprints collide"],
)
def test_duplicate_groups_match_brute_force(crowded, chunking):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x" * 70_001, "é  é", "é é"]
    for _ in range(15):
        text = random_text(rng, rng.choice([3, 40, 2000]))
        head = text[: len(text) // 2]
        tail = text[len(text) // 2 :]
        texts += [
            text,
            text,
            text.replace(" ", "\r\n"),
            text.upper(),
            tail + head,
            apply_random_edits(rng, text, 1),
        ]
    rng.shuffle(texts)
    texts = dict(enumerate(texts, start=-5))
    assert_same_rows(
        find_exact_duplicates(documents(crowded, texts), chunking=chunking),
        reference_duplicates(texts),
    )


def test_supports_whitespace_sensitive_deduplication(spark):
    result_df = find_exact_duplicates(
        documents(spark, {1: "a b", 2: "ab", 3: "a b"}), ignored=b""
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 1)])


def test_insertion_changes_only_nearby_chunks():
    def split_into_chunks(text: bytes) -> list[bytes]:
        (end_offsets,) = ChunkingConfig(**SMALL_CHUNK_OPTIONS).cuts(
            text, np.array([0, len(text)])
        )
        return [text[start:end] for start, end in zip([0, *end_offsets], end_offsets)]

    text = random_text(random.Random(2), 2000).encode()
    before = split_into_chunks(text)
    after = split_into_chunks(b"a new beginning " + text)
    assert b"".join(before) == text and all(
        16 <= len(chunk) <= 200 for chunk in before[:-1]
    )
    assert len(before) > 100 and len(set(before) - set(after)) <= 3


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, {})).isEmpty()
