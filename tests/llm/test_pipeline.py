"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import random

import pytest

from corpus_pipeline import STAGES, run
from rollcall.session import materialize
from tests.llm.corpus import documents, random_text
from tests.samples import make_df


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write a test corpus and return its directory and the expected IDs, initially and after each stage."""
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 120) for doc_id in range(300)}
    toxic_ids = set(range(0, 300, 6))
    question = random_text(rng, 20)
    texts |= {doc_id: f"{texts[doc_id]} grumph blartz" for doc_id in toxic_ids}
    texts |= {301: texts[1], 302: f" {texts[2]}", 303: None, 304: ""}
    texts |= {
        305: f"{texts[3]} more",
        306: texts[4].upper(),
        307: f"{random_text(rng, 50)} {question.title()}.",
    }
    texts |= {
        308: random_text(rng, 30_000),
        309: f"{texts[5][:400]} {random_text(rng, 60)}",
    }

    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(240)]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    make_df(spark, "item_id bigint, text string", [(1, question)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )

    expected_ids = [set(texts)]
    for dropped_ids in [toxic_ids, {301, 2, 304}, {305, 306}, {307}, set()]:
        expected_ids.append(expected_ids[-1] - dropped_ids)
    return folder, expected_ids


def test_each_filter_drops_expected_rows_and_preserves_the_rest(spark, corpus):
    folder, expected_ids = corpus
    raw_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_id = {row.doc_id: row for row in raw_df.collect()}
    for (name, stage), input_ids, output_ids in zip(
        STAGES[:-1], expected_ids, expected_ids[1:]
    ):
        filtered_df = stage(
            spark,
            raw_df.filter(raw_df.doc_id.isin(input_ids) | raw_df.doc_id.isNull()),
            folder,
        )
        assert filtered_df.columns == raw_df.columns
        assert filtered_df.orderBy("doc_id").collect() == [
            rows_by_id[doc_id] for doc_id in sorted(output_ids)
        ], name


def test_pipeline_packs_remaining_documents(spark, corpus):
    folder, expected_ids = corpus
    assert {row.doc_id for row in run(spark, folder).collect()} == expected_ids[-1]


def test_every_stage_handles_empty_input(spark, corpus):
    docs_df = documents(spark, {})
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus[0]))
        assert docs_df.isEmpty()
