import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.batches import split_batches_by_bytes
from rollcall.llm.frames import drop_ids, deduplicate_by_key, select_document_texts
from rollcall.llm.words import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    compute_shingle_sets,
    split_words,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.samples import make_df

SHORT_TEXTS = st.lists(
    st.none() | st.text("aB1 \n\0,_é\N{NO-BREAK SPACE}", max_size=12),
    min_size=1,
    max_size=6,
)


def test_deduplication_keeps_row_with_max_text_per_id(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, "c"),
        (2, "c"),
        (3, None),
        (3, None),
        (4, "d"),
        (None, "e"),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated_df = deduplicate_by_key(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "b"), (2, "c"), (3, None), (4, "d")],
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The string deliberately contains 0xFF, which is invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert_same_rows(
        select_document_texts(docs_df), [(1, "a\N{REPLACEMENT CHARACTER}b")]
    )


def test_ids_are_broadcast_only_within_threshold(spark, crowded, capsys):
    for session, expect_broadcast in [(spark, True), (crowded, False)]:
        remaining_df = drop_ids(session.range(6), session.range(4))
        remaining_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == expect_broadcast
        assert_same_rows(remaining_df, [(4,), (5,)])


def test_splits_batches_by_bytes_without_losing_rows():
    texts = ["x" * size for size in (3, 0, 9, 50, 1, 1, 8, 2)] + [None]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], "text", 10
        )
    ]
    assert sum(batches, []) == texts
    assert all(sum(map(len, batch[:-1])) < 10 for batch in batches)


@pytest.mark.parametrize(
    ("separators", "word"),
    [
        (WHITESPACE, rb"[^\x20\x09-\x0D]+"),
        (NON_ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@given(texts=SHORT_TEXTS)
@settings(deadline=None, database=None)
def test_split_words_matches_reference_regex(separators, word, texts):
    words = split_words(pa.array(["skipped", *texts], pa.string()).slice(1), separators)
    actual = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(word, (text or "").encode().lower()) for text in texts]


@pytest.mark.parametrize("width", [1, 4])
def test_shingle_set_is_independent_of_other_texts_in_batch(width):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(1), 50)]
    batch_shingle_sets = compute_shingle_sets(pa.array(texts), width)
    for text, shingles in zip(texts, batch_shingle_sets, strict=True):
        assert (
            shingles.tolist()
            == compute_shingle_sets(pa.array([text], pa.string()), width)[0].tolist()
        )
