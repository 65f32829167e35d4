"""Filter and deduplicate raw documents, then build a sequence packing plan for training.

Each stage consumes the output of the previous one. The four filter stages return retained rows unchanged,
with all their columns, and empty input produces empty output. Rows with a null ``doc_id`` are dropped, and
duplicate IDs are resolved by keeping the row with the maximum text value. Null text is treated as empty,
and long text is evaluated without truncation.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.exact_dedup import find_exact_duplicates
from rollcall.llm.frames import drop_ids, deduplicate_by_key
from rollcall.llm.jaccard_join import JaccardJoin
from rollcall.llm.jobs import build_packing_plan, read_table
from rollcall.llm.toxicity import classify_toxicity
from rollcall.session import build_session, materialize, passing_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return _exclude_documents(
        docs,
        classify_toxicity(docs, read_table(spark, sf_dir, "labels")).filter("rejected"),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the longest (the first on ties)."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 80%.
    """
    return _exclude_documents(
        docs,
        JaccardJoin(docs, words=5, percent=80)
        .components()
        .filter("doc_id != component_id"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with an item in the ``benchmark`` table."""
    return _exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            "size(hit_words) > 0"
        ),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per document chunk."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and retained until the next stage's output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(passing_table(stage(spark, docs, sf_dir)))
        return materialize(final_stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return drop_ids(deduplicate_by_key(docs), excluded_docs.select("doc_id"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
