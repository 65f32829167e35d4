import random
import re

import numpy as np
import pytest

from rollcall.llm import wu_manber
from rollcall.llm.decontamination import find_contamination
from rollcall.llm.words import hash_sequences
from rollcall.llm.wu_manber import WuManber
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(
    texts: dict[int, str | None], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        rows.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_item_ids)),
            )
        )
    return rows


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )


@pytest.mark.parametrize("hash_mask", [2**64 - 1, 3], ids=["good hash", "poor hash"])
@pytest.mark.parametrize("length", [1, 2, 3, 7, 300])
def test_search_finds_all_matches_without_false_positives(
    monkeypatch, length, hash_mask
):
    monkeypatch.setattr(
        wu_manber,
        "hash_sequences",
        lambda columns: hash_sequences(columns) & np.uint64(hash_mask),
    )
    rng = np.random.default_rng(length)
    text = rng.integers(3, size=3000)
    symbols = np.concatenate([text[500 : 520 + length], rng.integers(4, size=20)])
    pattern_starts = {
        tuple(symbols[start : start + length]): start
        for start in range(len(symbols) - length + 1)
    }
    pattern_ids = {
        pattern: pattern_id for pattern_id, pattern in enumerate(pattern_starts)
    }
    searcher = WuManber(symbols, np.array(list(pattern_starts.values())), length)

    windows = [
        tuple(text[start : start + length]) for start in range(len(text) - length + 1)
    ]
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert sorted(zip(*searcher.search(text))) == expected
    assert len(searcher.search(text[: length - 1])[0]) == 0


def test_search_skips_most_positions_in_unrelated_text(monkeypatch):
    searcher = WuManber(np.arange(100), np.arange(91), 10)
    hash_counts = []

    def hash_and_count(columns):
        hashes = hash_sequences(columns)
        hash_counts.append(len(hashes))
        return hashes

    monkeypatch.setattr(wu_manber, "hash_sequences", hash_and_count)
    searcher.search(np.arange(1000, 101_000))
    assert sum(hash_counts) < 20_000


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 900], ids=["one block", "several blocks"]
)
def test_contamination_matches_brute_force(crowded, block_bytes):
    rng = random.Random(1)
    long_texts = [random_text(rng, rng.randint(10, 30)) for _ in range(12)]
    items = [
        *enumerate(long_texts),
        (20, long_texts[0]),
        (1, long_texts[1]),
        (1, "second text of one"),
        (None, "no id here"),
    ]
    items += [
        (21, "Two, words!"),
        (22, "école"),
        (23, None),
        (24, " ?! "),
        (25, "again " * 12),
    ]

    texts = [
        *EDGE_CASE_TEXTS,
        "NO ID_here",
        "the second-text\nof ONE",
        " ".join(long_texts),
    ]
    for item_text in long_texts:
        words = item_text.split()
        texts += [
            f"{random_text(rng, 9)} {', '.join(words[-count:]).upper()} {random_text(rng, 9)}"
            for count in (9, 10, 14)
        ]
        texts += [" ".join(words[:5]), " ".join(words[5:10])] * 2
    texts = dict(enumerate(texts))
    result_df = find_contamination(
        documents(crowded, texts),
        make_benchmark_df(crowded, items),
        block_bytes=block_bytes,
    )
    assert_same_rows(result_df, reference_contamination(texts, items, 10))


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = make_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (2, "c d"), (3, "b c")]
    ).coalesce(1)
    result_df = find_contamination(docs_df, make_benchmark_df(spark, [(7, "b c")]))
    assert_same_rows(result_df, [(1, 2, [], []), (2, 2, [], []), (3, 2, [0, 1], ["7"])])


def test_empty_inputs_return_no_matches(spark):
    assert_same_rows(
        find_contamination(documents(spark, {1: "a b"}), make_benchmark_df(spark, [])),
        [(1, 2, [], [])],
    )
    assert find_contamination(
        documents(spark, {}), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
