"""Score documents for toxicity with a convolutional classifier and reject them using per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import to_binary_array, map_text_batches
from rollcall.llm.frames import (
    join_with_auto_broadcast,
    keep_ids,
    select_document_texts,
)
from rollcall.llm.text_cnn import FORMS_PER_WORD, HashedTexts, TextCnn
from rollcall.operators.lookups import lookup
from rollcall.session import materialize, passing_table
from rollcall.tasks import Columns

# Candidate thresholds are multiples of 1 / THRESHOLD_STEPS.
THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings and size limits for the labelled sample. Sampled documents are never truncated.

    Attributes:
        max_documents: Maximum number of documents, sampled by a hash of their ids. Up to a third may be toxic.
        max_words: Maximum total number of words in the sample; each uses about 25 bytes of memory.
    """

    max_documents: int = 9_000
    max_words: int = 4_000_000
    epochs: int = 4
    seed: int = 0


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the labels, score each document in full, and compare each score with its language's threshold.

    Scores depend only on the text. Null and empty texts are scored normally, and a null language is
    its own group. Labels other than 0 and 1 are ignored, and conflicting labels for a document resolve
    to toxic. Training requires labelled documents from both classes; otherwise ``trained`` is false and
    every score is 0. Scores at or above the threshold are rejected. Empty input returns no rows, and
    extra columns are ignored. Rows with a null id are dropped, and duplicate ids are deduplicated by
    keeping the maximum text.

    Args:
        docs: ``doc_id``, ``text`` and ``lang``.
        labels: ``doc_id`` and ``toxic``, for any subset of the documents.

    Returns:
        One row per document: ``doc_id``, ``lang``, ``score``, ``threshold``, ``rejected`` and ``trained``.
    """
    docs = select_document_texts(docs, "lang")
    toxic = F.col("toxic").cast("int")
    labels = materialize(
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    model = fit_toxicity(docs, labels, config)
    scores = materialize(score_toxicity(docs, model))

    with_thresholds = join_with_auto_broadcast(
        scores,
        fit_language_thresholds(lookup(scores, labels, ["doc_id"], "inner")),
        ["lang"],
    )
    threshold = F.coalesce("threshold", F.lit(0.5))
    return with_thresholds.withColumns(
        {
            "threshold": threshold,
            "rejected": F.col("score") >= threshold,
            "trained": F.lit(model is not None),
        }
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextCnn | None:
    """Fit the classifier on a bounded, deduplicated sample. Return None if the sample is missing a class."""
    texts, targets = _sample_training_data(docs, labels, config)
    return (
        TextCnn.fit(texts, targets, config.epochs, config.seed)
        if len(set(targets)) == 2
        else None
    )


def score_toxicity(docs: DataFrame, model: TextCnn | None) -> DataFrame:
    """Return ``doc_id``, ``lang`` and ``score`` for each row. The sample limits also cap the broadcast model's size."""
    if model is None:
        return docs.select(
            "doc_id", F.col("lang").cast("string"), F.lit(0.0).alias("score")
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["lang"],
            broadcast_model.value.score(batch["text"]),
        )

    return map_text_batches(
        docs.select("doc_id", "lang", "text"),
        score_batch,
        "doc_id long, lang string, score double",
    )


def fit_language_thresholds(labelled: DataFrame, min_per_class: int = 5) -> DataFrame:
    """Return the ``threshold`` on ``score`` for each ``lang`` that minimizes errors across all its labelled rows.

    Ties are broken by choosing the threshold closest to 0.5. Languages with fewer than
    ``min_per_class`` rows in either class are omitted.
    """
    score_bin = F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    counts = labelled.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    histograms = counts.groupBy("lang").agg(
        F.collect_list(F.struct("step", "toxic", "clean")).alias("histogram"),
        F.least(F.sum("toxic"), F.sum("clean")).alias("smaller_class"),
    )
    candidates = histograms.filter(F.col("smaller_class") >= min_per_class).withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
    )
    cutoff = F.col("cut")
    errors = F.aggregate(
        "histogram",
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.when(x.step < cutoff, x.toxic).otherwise(x.clean),
    )
    best_cutoff = F.min_by(
        cutoff, F.struct(errors, F.abs(2 * cutoff - THRESHOLD_STEPS), cutoff)
    )
    return candidates.groupBy("lang").agg(
        (best_cutoff / THRESHOLD_STEPS).alias("threshold")
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    matched_labels = lookup(labels, docs.select("doc_id"), ["doc_id"], "semi")
    candidates = matched_labels.withColumn(
        "draw", F.xxhash64("doc_id", F.lit(config.seed))
    )
    class_limits = {
        1: config.max_documents // 3,
        0: config.max_documents - config.max_documents // 3,
    }
    toxic, clean = (
        candidates.filter(F.col("toxic") == label).orderBy("draw").limit(n)
        for label, n in class_limits.items()
    )
    sampled_docs = join_with_auto_broadcast(
        docs, toxic.union(clean), ["doc_id"], "inner"
    )

    schema = "draw long, toxic int, buckets binary"
    with passing_table(
        map_text_batches(
            sampled_docs.select("draw", "toxic", "text"), _hash_batch_words, schema
        )
    ) as hashed:
        # The sample's row count is already capped, so a single-partition window is safe.
        word_counts = hashed.select(
            "draw", (F.length("buckets") / (4 * FORMS_PER_WORD)).alias("words")
        )
        running_total = F.sum("words").over(Window.orderBy(F.xxhash64("draw")))
        within_budget = (
            word_counts.withColumn("words", running_total)
            .filter(F.col("words") <= config.max_words)
            .select("draw")
        )
        sample = sorted(
            {
                (bytes(row.buckets), row.toxic)
                for row in keep_ids(hashed, within_budget).toLocalIterator()
            }
        )
    texts = [
        np.frombuffer(buckets, np.uint32).reshape(-1, FORMS_PER_WORD)
        for buckets, _ in sample
    ]
    return texts, np.array([label for _, label in sample], int)


def _hash_batch_words(batch: pa.RecordBatch) -> Columns:
    hashed = HashedTexts.of(batch["text"])
    return (
        batch["draw"],
        batch["toxic"],
        to_binary_array(
            hashed.buckets[hashed.words].ravel(), hashed.bounds * 4 * FORMS_PER_WORD
        ),
    )
