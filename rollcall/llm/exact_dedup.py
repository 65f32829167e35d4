"""Exact document deduplication by comparing recipes, the ordered lists of each document's chunk IDs.

Texts are split with content-defined chunking and written once. Only chunks with duplicate fingerprints
are compared byte for byte, and later stages shuffle just a few numbers per chunk. Hash collisions
never cause false matches.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from rollcall.llm.batches import to_binary_array, map_text_batches, sizes_to_offsets
from rollcall.llm.frames import (
    join_with_auto_broadcast,
    keep_ids,
    select_document_texts,
)
from rollcall.llm.words import WHITESPACE
from rollcall.operators.lookups import lookup
from rollcall.session import materialize, passing_table
from rollcall.tasks import Columns

WINDOW_BYTES = 16

_GEAR_TABLE = np.array(
    [xxh32_intdigest(bytes([code])) for code in range(256)], np.uint32
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for splitting text where the gear hash is below a threshold, as in Xia et al., "FastCDC" (2016).

    Attributes:
        spacing: Mean distance in bytes between candidate chunk boundaries.
        fingerprint_bits: Fingerprint width. Fewer bits cause more collisions but do not affect results.
    """

    least_bytes: int = 512
    spacing: int = 2048
    most_bytes: int = 16_384
    fingerprint_bits: int = 64

    def __post_init__(self):
        if not WINDOW_BYTES <= self.least_bytes <= self.most_bytes:
            raise ValueError(
                f"least_bytes must lie between {WINDOW_BYTES} and most_bytes."
            )

    def cuts(self, data: bytes, offsets: np.ndarray) -> list[list[int]]:
        """Return the chunk end offsets for each text in a concatenated buffer. Empty text yields one empty chunk."""
        hashes = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
        for exponent in range(WINDOW_BYTES.bit_length() - 1):
            span = 1 << exponent
            hashes[span:] += hashes[:-span] << span
        cut_points = [
            *(np.flatnonzero(hashes < 2**32 // self.spacing) + 1).tolist(),
            len(data),
        ]

        ends_by_text = []
        for pos, end in pairwise(offsets.tolist()):
            chunk_ends = []
            while pos + self.least_bytes < end:
                pos = min(
                    cut_points[bisect_left(cut_points, pos + self.least_bytes)],
                    pos + self.most_bytes,
                )
                if pos < end:
                    chunk_ends.append(pos)
            ends_by_text.append([*chunk_ends, end])
        return ends_by_text


def find_exact_duplicates(
    docs: DataFrame,
    ignored: bytes = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Group documents whose full texts are identical after removing the ``ignored`` ASCII characters.

    Each group keeps the document with the most code points in its original text, breaking ties by
    lowest ID. Texts that are null, empty or contain only ignored characters form one group. Empty input
    yields no rows, and extra columns are ignored. Documents with a null ID are dropped, and for
    duplicate IDs the lexicographically greatest text is kept.

    Returns:
        One row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
        (the digest of the text after removing ignored characters).
    """
    with passing_table(split_into_chunks(docs, ignored, chunking)) as chunks:
        recipes_df = materialize(build_chunk_recipes(chunks))
    keep_id = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id"))
    groups_df = recipes_df.groupBy("recipe").agg(
        keep_id.alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return lookup(recipes_df, groups_df, ["recipe"]).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
    )


def split_into_chunks(
    docs: DataFrame,
    ignored: bytes = WHITESPACE,
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Return one row per chunk with ``doc_id``, ``position``, ``chunk`` and ``fingerprint``.

    ``n_chars`` and ``text_sha256`` are populated only at position 0.
    """

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        texts = [
            text.translate(None, ignored)
            for text in batch["text"].cast(pa.binary()).to_numpy(False)
        ]
        data = b"".join(texts)
        ends_by_text = chunking.cuts(
            data, sizes_to_offsets([len(text) for text in texts])
        )
        chunk_counts = [len(chunk_ends) for chunk_ends in ends_by_text]
        doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
        positions = (
            np.arange(len(doc_indices)) - sizes_to_offsets(chunk_counts)[doc_indices]
        )
        first_chunk_doc_indices = pa.array(doc_indices, mask=positions > 0)
        return (
            batch["doc_id"].take(doc_indices),
            positions,
            to_binary_array(data, np.concatenate([[0], *ends_by_text])),
            pc.utf8_length(batch["text"]).take(first_chunk_doc_indices),
            pa.array([hashlib.sha256(text).hexdigest() for text in texts]).take(
                first_chunk_doc_indices
            ),
        )

    chunks = map_text_batches(
        select_document_texts(docs),
        chunk_batch,
        "doc_id long, position int, chunk binary, n_chars long, text_sha256 string",
    )
    return chunks.withColumn(
        "fingerprint", F.shiftright(F.xxhash64("chunk"), 64 - chunking.fingerprint_bits)
    )


def build_chunk_recipes(chunks: DataFrame) -> DataFrame:
    """Return each document's ``recipe`` (its ordered chunk IDs), ``n_chars`` and ``text_sha256``.

    A chunk ID is a fingerprint plus a variant number that resolves fingerprint collisions, so two
    chunks have the same ID if and only if their bytes are identical.
    """
    duplicate_keys_df = (
        chunks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    candidates_df = keep_ids(
        chunks.select("fingerprint", "chunk"), duplicate_keys_df
    ).distinct()
    variant = (
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    )
    collisions_df = materialize(
        candidates_df.withColumn("variant", variant).filter("variant > 0")
    )

    if collisions_df.count():
        variants_df = lookup(
            keep_ids(chunks, collisions_df.select("fingerprint")),
            collisions_df,
            ["fingerprint", "chunk"],
            "inner",
        )
        chunks = join_with_auto_broadcast(
            chunks,
            variants_df.select("doc_id", "position", "variant"),
            ["doc_id", "position"],
        )
    else:
        chunks = chunks.withColumn("variant", F.lit(0))

    chunk_id = F.struct(
        "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    ).alias("identifier")
    return chunks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("position", chunk_id)))[
            "identifier"
        ].alias("recipe"),
        F.max("n_chars").alias("n_chars"),
        F.max("text_sha256").alias("text_sha256"),
    )
