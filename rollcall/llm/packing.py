"""Pack documents into training sequences, splitting only those that exceed the sequence length.

The splitting rule follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import to_binary_array, map_text_batches, sizes_to_offsets
from rollcall.llm.bin_completion import pack_with_bin_completion
from rollcall.llm.frames import select_document_texts
from rollcall.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from rollcall.operators.lookups import lookup
from rollcall.session import materialize
from rollcall.tasks import Columns, map_groups

PIECE_KEY = ["doc_id", "piece"]

# Minimum search budget per shard, enough to solve most small instances optimally.
MIN_SEARCH_STEPS = 200_000


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append the EOS token, and split documents that are longer than a sequence.

    The first piece of a split document holds the remainder, and all later pieces have exactly ``capacity``
    tokens. A null or empty text yields one piece containing only the EOS token. Empty input returns no
    rows, and extra columns are ignored. Documents with a null id are dropped, and duplicate ids are
    resolved by keeping the greatest text.

    Returns:
        ``doc_id``, the zero-based ``piece`` index, ``start`` within the document, ``length`` and the binary ``ids``.
    """

    def split_documents(batch: pa.RecordBatch) -> Columns:
        token_ids, doc_offsets = vocabulary.encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_idx = np.arange(len(doc_idx)) - sizes_to_offsets(piece_counts)[doc_idx]
        piece_offsets = np.concatenate(
            [
                [0],
                doc_offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            ]
        )
        starts = piece_offsets[:-1] - doc_offsets[doc_idx]
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            starts,
            np.diff(piece_offsets),
            to_binary_array(token_ids, piece_offsets * TOKEN_ID_DTYPE.itemsize),
        )

    return map_text_batches(
        select_document_texts(docs),
        split_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_shard: int = 40_000,
    steps_per_piece: int = 50,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, minimizing the sequence count within the search budget.

    Pieces are hash-partitioned into shards by key, so shards have the same length distribution regardless
    of sources or duplicates. Each shard is packed by best fit and then improved by bin completion until it
    reaches its lower bound or exhausts its step budget. Pieces of equal length are placed in key order, so
    the result does not depend on input partitioning. Empty input returns no rows.

    Args:
        pieces: The key columns ``doc_id`` and ``piece``, a ``length`` from 1 to ``capacity``, and any passthrough columns.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    n_pieces, n_invalid = pieces.agg(
        F.count("*"), F.count_if(~has_valid_length)
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} pieces do not have a length from 1 to {capacity}."
        )
    n_shards = max(1, math.ceil(n_pieces / pieces_per_shard))

    def pack_shard(shard: pa.Table) -> Columns:
        shard = shard.sort_by([(name, "ascending") for name in ["length", *PIECE_KEY]])
        bins = pack_with_bin_completion(
            shard["length"].to_pylist(),
            capacity,
            MIN_SEARCH_STEPS + steps_per_piece * len(shard),
        )
        sizes = np.concatenate(bins)
        bin_ids = np.repeat(
            np.arange(len(bins)), [len(bin_items) for bin_items in bins]
        )
        offsets = (
            sizes_to_offsets(sizes)[:-1]
            - sizes_to_offsets([sum(bin_items) for bin_items in bins])[bin_ids]
        )
        order = np.argsort(sizes, kind="stable")
        sequence_ids = bin_ids[order] * n_shards + shard["shard"][0].as_py()
        return (
            *(shard[name].combine_chunks() for name in PIECE_KEY),
            sequence_ids,
            offsets[order],
        )

    lengths = pieces.select(
        *PIECE_KEY,
        "length",
        F.pmod(F.xxhash64(*PIECE_KEY), F.lit(n_shards)).alias("shard"),
    )
    assignments = map_groups(
        lengths,
        "shard",
        pack_shard,
        "doc_id long, piece int, sequence_id long, offset long",
    )
    return lookup(pieces, assignments, PIECE_KEY, "inner")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return the concatenated binary ``ids`` of each ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    doc_ids = F.col("pieces.doc_id").alias("doc_ids")
    offsets = F.col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", token_ids.alias("ids"), doc_ids, offsets)
