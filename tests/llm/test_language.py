"""Tests for language identification, using synthetic languages."""

import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm.jobs import document_languages, read_table
from rollcall.llm.language import MAX_LANGUAGES, fit_dictionaries, identify_languages
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.samples import make_df

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ne"),
    "bb": ("zu", "ty", "wa", "fo"),
    "cc": ("жа", "бо", "ли", "ду"),
}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    langs = dict(enumerate(["aa"] * 30 + ["bb"] * 31 + ["cc"] * 30))
    texts = {
        doc_id: random_text(rng, 80, SYLLABLES[lang]) for doc_id, lang in langs.items()
    }
    return fit_dictionaries(
        documents(
            spark, texts | {-1: "123", -2: None, -3: "no language"}, langs | {-1: "dd"}
        )
    )


def test_classifies_full_text_and_rejects_ambiguous_predictions(spark, dictionaries):
    rng = random.Random(2)

    def make_text(lang: str, num_words: int) -> str:
        return random_text(rng, num_words, SYLLABLES[lang])

    texts = {
        1: make_text("aa", 12),
        2: make_text("cc", 12).upper(),
        3: f"{make_text('aa', 2000)} {make_text('bb', 60_000)}",
        4: "qqq",
    }
    texts |= {5: None, 6: "", 7: "12 + 3 = 15 \N{SLIGHTLY SMILING FACE}"}
    result_df = (
        identify_languages(documents(spark, texts), dictionaries)
        .filter("doc_id IS NOT NULL")
        .distinct()
    )
    assert list(dictionaries) == ["bb", "aa", "cc"]
    assert_same_rows(
        result_df.select("doc_id", "best_lang", "accepted_lang", F.round("score", 2)),
        [
            (1, "aa", "aa", 1.0),
            (2, "cc", "cc", 1.0),
            (3, "bb", "bb", 1.0),
            (4, "bb", "und", 0.33),
        ]
        + [(doc_id, "und", "und", 0.0) for doc_id in (5, 6, 7)],
    )


def test_returns_one_row_per_input_row(crowded, dictionaries):
    docs_df = documents(crowded, dict(enumerate(EDGE_CASE_TEXTS)))
    result_df = identify_languages(docs_df, dictionaries).filter(
        "score BETWEEN 0 AND 1 AND margin BETWEEN 0 AND 1"
    )
    assert_same_rows(result_df.select("doc_id"), docs_df.select("doc_id"))


def test_dictionaries_are_bounded_and_deduplicated(spark):
    rng = random.Random(3)
    rows = [("aa", random_text(rng, 100)) for _ in range(200)] + [
        ("aa", "the same again")
    ] * 1000
    labelled_df = make_df(spark, "lang string, text string", rows)
    fitted = fit_dictionaries(labelled_df, passages=10, passage_chars=50)
    assert 450 < len(fitted["aa"]) < 520
    assert (
        fit_dictionaries(labelled_df.repartition(5), passages=10, passage_chars=50)
        == fitted
    )
    with pytest.raises(ValueError, match="languages"):
        fit_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'word' AS text")
        )


def test_shared_footer_does_not_determine_language(spark):
    rng = random.Random(5)
    footer = random_text(rng, 60, SYLLABLES["aa"])
    rows = [
        (lang, f"{random_text(rng, 20, SYLLABLES[lang])}\n{footer}")
        for lang in ["aa"] * 30 + ["bb"] * 21
    ]
    fitted = fit_dictionaries(make_df(spark, "lang string, text string", rows[:-1]))
    assert (
        identify_languages(
            make_df(spark, "doc_id bigint, text string", [(1, rows[-1][1])]), fitted
        ).first()[1]
        == "bb"
    )


def test_handles_empty_input_and_zero_or_one_language(spark, dictionaries):
    docs_df = make_df(spark, "doc_id bigint, text string", [(1, "word")])
    assert fit_dictionaries(documents(spark, {})) == {}
    assert_same_rows(identify_languages(docs_df, {}), [(1, "und", 0.0, 0.0, "und")])
    assert_same_rows(
        identify_languages(docs_df, {"aa": b" a "}), [(1, "aa", 1.0, 1.0, "aa")]
    )
    assert identify_languages(documents(spark, {}), dictionaries).isEmpty()


def test_job_accuracy_on_held_out_documents(spark, sample_dir):
    result_df = document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    held_out = (
        result_df.filter("held_out")
        .select(F.col("lang") == F.col("lang_pred"))
        .collect()
    )
    assert len(held_out) > 200 and sum(
        is_correct for (is_correct,) in held_out
    ) > 0.98 * len(held_out)
