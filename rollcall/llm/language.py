"""Language identification based on which language's Zstandard dictionary compresses a text best.

Case, ASCII punctuation and digits carry little language signal, so texts and dictionaries are normalized to remove them.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.batches import split_batches_by_bytes
from rollcall.llm.frames import sanitize_text
from rollcall.tasks import Columns, map_partitions

UNDETERMINED = "und"

# Together with the dictionary size limit, this caps how much data is collected and broadcast.
MAX_LANGUAGES = 500

# Compress blocks independently: in a long text, the preceding content outperforms any dictionary.
BLOCK_BYTES = 2048

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\n\r\t", b"   ")
_IGNORED_BYTES = (string.punctuation + string.digits).encode()
_ZSTD_PARAMETERS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 4,
    "search_log": 2,
    "hash_log": 17,
    "window_log": 20,
}


def fit_dictionaries(
    labelled_docs: DataFrame, passages: int = 128, passage_chars: int = 1024
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending row count.

    Each dictionary is a bounded sample of one passage from each of up to ``passages`` texts. Both the
    texts and the passage offsets are selected by hash. Rows with a null language or no letters are not
    sampled, and lines are deduplicated within a dictionary. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text()
    ).filter(F.col("lang").isNotNull())
    language_counts = (
        valid_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    text_hash = F.xxhash64("text")
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1)))
        + 1
    )
    passage = F.substring("text", start.cast("int"), passage_chars)
    candidates = valid_docs.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", text_hash.alias("draw"), passage.alias("passage")
    )

    # Keep one text per hash bucket, which allows map-side aggregation; duplicate texts fill at most one bucket.
    bucket_samples = candidates.groupBy(
        "lang", F.pmod("draw", F.lit(4 * passages))
    ).agg(F.min("draw").alias("draw"), F.min_by("passage", "draw").alias("passage"))
    ranked = bucket_samples.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    lines_by_lang = defaultdict(dict)
    for lang, _, text in sorted(
        ranked.filter(F.col("rank") <= passages)
        .select("lang", "rank", "passage")
        .collect()
    ):
        lines_by_lang[lang] |= dict.fromkeys(text.split("\n"))
    return {
        lang: _normalize_texts(pa.array([" ".join(lines_by_lang[lang])]))[0]
        for lang, _ in language_counts
        if lang in lines_by_lang
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Compress each full ``text`` with every dictionary and predict the language with the smallest output.

    Returns one row per input row, including duplicates and rows with a null id. Ties go to the first
    dictionary. Null texts and texts without letters are labelled ``und`` with score and margin 0, as are
    all texts if there are no dictionaries. Empty input returns no rows, and extra columns are ignored.

    Returns:
        ``doc_id``; ``best_lang``; ``score``, its normalized weight, where each extra compressed byte halves
        a language's weight; ``margin``, the relative size reduction over the second-best language, or 1 if
        there is only one; and ``accepted_lang``, which is ``und`` if the margin is below ``min_margin``.
    """
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries) or {UNDETERMINED: b""}
    )

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        languages = np.array(list(broadcast_dicts.value), object)
        compressors = [
            _build_compressor(content) for content in broadcast_dicts.value.values()
        ]
        for batch in split_batches_by_bytes(batches, "text"):
            texts = _normalize_texts(batch["text"])
            sizes = np.array(
                [
                    [_compressed_size(text, compressor) for text in texts]
                    for compressor in compressors
                ]
            ).T
            sorted_sizes = np.sort(sizes, axis=1)
            margins = (
                1 - sorted_sizes[:, 0] / np.maximum(sorted_sizes[:, 1], 1)
                if len(languages) > 1
                else np.ones(len(texts))
            )
            scores = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
            yield batch["doc_id"], languages[
                sizes.argmin(axis=1)
            ], scores, margins, batch["has_letter"]

    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "has_letter", F.col("text").rlike(r"\p{L}")
    )
    predictions = map_partitions(
        texts,
        classify,
        "doc_id long, lang string, score double, margin double, has_letter boolean",
    )
    is_classifiable = F.col("has_letter") & F.lit(bool(dictionaries))
    return predictions.select(
        "doc_id",
        F.when(is_classifiable, F.col("lang"))
        .otherwise(UNDETERMINED)
        .alias("best_lang"),
        F.when(is_classifiable, F.col("score")).otherwise(0.0).alias("score"),
        F.when(is_classifiable, F.col("margin")).otherwise(0.0).alias("margin"),
        F.when(is_classifiable & (F.col("margin") >= min_margin), F.col("lang"))
        .otherwise(UNDETERMINED)
        .alias("accepted_lang"),
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercase_texts = pc.utf8_lower(texts).cast(pa.binary()).to_numpy(False)
    return [
        b" %b " % text.translate(_WHITESPACE_TO_SPACES, _IGNORED_BYTES)
        for text in lowercase_texts
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        5, dict_size=len(content), **_ZSTD_PARAMETERS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return sum(
        len(compressor.compress(text[offset : offset + BLOCK_BYTES]))
        for offset in range(0, len(text), BLOCK_BYTES)
    )
