"""Tests for toxicity scoring. All texts and toxic words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollcall.llm import text_cnn
from rollcall.llm.frames import select_document_texts
from rollcall.llm.jobs import read_table, toxicity_scores
from rollcall.llm.text_cnn import HashedTexts, TextCnn
from rollcall.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    classify_toxicity,
    fit_language_thresholds,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import make_df

TOXIC_WORDS = ("grumph", "blartz", "snivvel")


def make_labels_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


def wrap_in_random_text(rng: random.Random, text: str) -> str:
    return f"{random_text(rng, rng.randint(1, 30))} {text} {random_text(rng, rng.randint(1, 30))}"


def fit_text_cnn(texts: list[str], labels: list[int]) -> TextCnn:
    hashed = HashedTexts.of(pa.array(texts))
    return TextCnn.fit(
        np.split(hashed.buckets[hashed.words], hashed.bounds[1:-1]),
        np.array(labels),
        40,
        seed=0,
    )


def test_wide_filters_learn_word_order(monkeypatch):
    rng = random.Random(1)
    labels = [i % 2 for i in range(1200)]
    texts = [
        f"{random_text(rng, 2)} {'sour plum' if toxic else 'plum sour'} {random_text(rng, 2)}"
        for toxic in labels
    ]
    model = fit_text_cnn(texts[:1000], labels[:1000])
    scores = model.score(pa.array(texts[1000:]))
    assert np.mean((scores >= 0.5) == labels[1000:]) > 0.95

    unbatched_scores = [model.score(pa.array([text]))[0] for text in texts[1000:1020]]
    monkeypatch.setattr(text_cnn, "_WORDS_PER_PASS", 5)
    assert model.score(pa.array(texts[1000:])) == pytest.approx(scores, abs=1e-5)
    assert unbatched_scores == pytest.approx(scores[:20], abs=1e-5)


def test_detects_single_toxic_word_at_any_position(crowded):
    rng = random.Random(2)
    labels = {doc_id: int(doc_id % 5 == 0) for doc_id in range(500)}
    texts = {
        doc_id: wrap_in_random_text(rng, rng.choice(TOXIC_WORDS) * label)
        for doc_id, label in labels.items()
    }
    texts |= {
        500: f"{random_text(rng, 60_000)} «GRUMPH»!",
        501: random_text(rng, 60_000),
        502: wrap_in_random_text(rng, "snivvelling"),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS, start=600))
    label_rows = [
        *list(labels.items())[:400],
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
    ]

    rows = classify_toxicity(
        documents(crowded, texts), make_labels_df(crowded, label_rows)
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert {row.doc_id for row in rows if row.rejected} == {
        doc_id for doc_id in labels if labels[doc_id]
    } | {500, 502}
    assert all(0 <= row.score <= 1 and row.trained for row in rows)


def test_training_sample_respects_document_and_word_limits(spark, monkeypatch):
    rng, samples = random.Random(3), []
    monkeypatch.setattr(
        TextCnn, "fit", lambda texts, labels, *_: samples.append((texts, labels))
    )
    docs_df = select_document_texts(
        documents(spark, {doc_id: random_text(rng, 10) for doc_id in range(300)})
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, toxic int",
        [(doc_id, doc_id % 2) for doc_id in range(300)],
    )
    fit_toxicity(docs_df, labels_df, TrainingConfig(max_documents=30))
    fit_toxicity(docs_df, labels_df, TrainingConfig(max_words=255))
    assert [len(texts) for texts, _ in samples] == [30, 25] and samples[0][
        1
    ].sum() == 10


def test_fits_threshold_per_language(spark):
    scores = {"calm": (0.1, 0.9), "harsh": (0.705, 0.9), None: (0.1, 0.305)}
    rows = [
        (lang, score, toxic)
        for lang, pair in scores.items()
        for toxic, score in enumerate(pair)
    ] * 5
    rows += [("rare", 0.8, 0), ("rare", 0.9, 1), ("harsh", 0.6, 1)]
    result_df = fit_language_thresholds(
        make_df(spark, "lang string, score double, toxic int", rows)
    )
    assert_same_rows(result_df, [("calm", 0.5), ("harsh", 0.71), (None, 0.3)])


@pytest.mark.parametrize("known", [[], [(1, 1)]], ids=["no labels", "one class"])
def test_rejects_nothing_without_labels_for_both_classes(spark, known):
    result_df = classify_toxicity(
        documents(spark, {1: "some text"}), make_labels_df(spark, known)
    )
    assert_same_rows(result_df, [(1, None, 0.0, 0.5, False, False)])


def test_job_accuracy_and_auc_on_held_out_documents(spark, sample_dir):
    result_df = (
        toxicity_scores(spark, sample_dir)
        .filter("held_out")
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
    )
    scores, is_correct, labels = np.array(
        result_df.select(
            "score", F.col("predicted") == F.col("toxic"), "toxic"
        ).collect()
    ).T
    assert (
        is_correct.mean() > 0.95
        and np.mean(scores[labels == 1][:, None] > scores[labels == 0]) > 0.97
    )
