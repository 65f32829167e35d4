"""Jobs that run each operator with production settings on a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Jobs
return a compact row per input row, with digests in place of texts and token ids.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.decontamination import find_contamination
from rollcall.llm.exact_dedup import find_exact_duplicates
from rollcall.llm.jaccard_join import JaccardJoin
from rollcall.llm.language import fit_dictionaries, identify_languages
from rollcall.llm.packing import tokenize_and_split, pack_pieces
from rollcall.llm.token_files import read_token_files, write_token_files
from rollcall.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, vocabulary_file
from rollcall.llm.toxicity import classify_toxicity
from rollcall.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    extract_host_and_path,
)
from rollcall.llm.warc import read_warc, resolve_revisits, write_warc
from rollcall.operators.lookups import lookup
from rollcall.session import new_scratch_path

SEQUENCE_LENGTH = 2048

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to host reputation.

    Pages are joined to document labels on the id at the end of the URL path. A page is labelled only if
    its document is, and is marked bad if the document is toxic or low quality.
    """
    _, path = extract_host_and_path(F.col("url"))
    doc_id = F.regexp_extract(path, r"/([0-9]+)(/|\.html)?$", 1).try_cast("long")
    pages = read_table(spark, corpus_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = read_table(spark, corpus_dir, "labels").dropna(subset=["doc_id"])
    doc_labels = labels.groupBy("doc_id").agg(
        (F.max(F.greatest("toxic", 1 - F.col("quality"))) == 1).alias("bad")
    )
    return filter_urls(lookup(pages, doc_labels, ["doc_id"]), URL_RULES)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from dictionary fitting."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = _assign_fold(4) == 2
    predictions = identify_languages(docs, fit_dictionaries(docs.filter(~held_out)))
    lang_pred = F.col("best_lang").alias("lang_pred")
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        lang_pred,
        "score",
        "margin",
        "accepted_lang",
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the documents are ``held_out`` from training and calibration."""
    held_out = _assign_fold(5) == 0
    labels = read_table(spark, corpus_dir, "labels").filter(~held_out)
    scored = classify_toxicity(read_table(spark, corpus_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
        "trained",
    )


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack all documents into training sequences; see ``build_packing_plan``."""
    return build_packing_plan(read_table(spark, corpus_dir, "documents"))


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset assigned to each document piece, with the CRC-32 of its token ids."""
    vocabulary = Vocabulary(
        docs.sparkSession, vocabulary_file("byte_bpe_50k.json", tokenizer_dir), end_id=0
    )
    pieces = tokenize_and_split(docs, vocabulary, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, at 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(
        read_table(spark, corpus_dir, "documents"), words=4, percent=85
    ).components()


def token_file_contents(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents as token files (to a scratch path by default), then read them back and summarize them."""
    folder = folder or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(spark, vocabulary_file("word_bpe_49k.json"), end_id=1)
    write_token_files(
        read_table(spark, corpus_dir, "documents"), folder, vocabulary, SEQUENCE_LENGTH
    )
    n_tokens = (
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents that are identical ignoring whitespace, and select one to keep from each group."""
    return find_exact_duplicates(read_table(spark, corpus_dir, "documents"))


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items, based on shared word 10-grams."""
    contamination = find_contamination(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC files (to a scratch path by default), then read them back and summarize them."""
    folder = folder or new_scratch_path(spark, "warc")
    write_warc(
        read_table(spark, corpus_dir, "pages"), folder, captured_at=datetime.now(UTC)
    )
    payload_bytes = F.length("payload").cast("long").alias("payload_bytes")
    unprefixed_digest = F.substring_index("payload_digest", ":", -1).alias(
        "payload_digest"
    )
    records = read_warc(spark, folder).select(
        "record_id",
        "original_id",
        "page_id",
        payload_bytes,
        unprefixed_digest,
        "record_type",
    )
    return resolve_revisits(records, "payload_bytes").drop("record_id", "original_id")


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
