import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from rollcall.llm.bin_completion import (
    best_fit_decreasing,
    pack_with_bin_completion,
    bin_count_lower_bound,
)
from rollcall.llm.jobs import packed_pieces
from rollcall.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from rollcall.llm.tokens import TOKEN_ID_DTYPE, Vocabulary, vocabulary_file
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)
from tests.samples import make_df

VOCABULARY = "byte_bpe_50k.json"


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the minimum bin count, using bitmask dynamic programming to cover every item order."""
    best = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        prev_states = [
            (*best[mask ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if mask >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in prev_states
            )
        )
    return best[-1][0]


def reference_chunks(
    ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    bounds = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
    spans = enumerate(zip(bounds, bounds[1:]))
    return [
        (piece, start, end - start, np.array(ids[start:end], TOKEN_ID_DTYPE).tobytes())
        for piece, (start, end) in spans
    ]


def validate_and_group_sequences(rows: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, end = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and end <= capacity
    return sequences


def test_completed_search_is_optimal():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 21, 100])
        min_size, max_size = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(1, 11))]
        bins = pack_with_bin_completion(sizes, capacity, steps=10**7)
        assert (
            sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == optimal_bin_count(sizes, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 5


@pytest.mark.parametrize("steps", [0, 1_000, 500_000])
def test_step_limited_search_packs_all_items(steps):
    rng = random.Random(2)
    sizes = [rng.randint(400, 900) for _ in range(3000)]
    bins = pack_with_bin_completion(sizes, 2048, steps)
    incumbent = best_fit_decreasing(sizes, 2048)
    assert (
        sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
        and max(map(sum, bins)) <= 2048
    )
    assert len(bins) <= len(incumbent)
    if steps > 1_000:
        assert len(incumbent) - len(bins) > len(bins) - bin_count_lower_bound(
            sizes, 2048
        )


def test_pieces_and_sequences_contain_each_token_exactly_once(crowded):
    rng, capacity = random.Random(3), 32
    boundary_texts = ["a" + " a" * extra for extra in (29, 30, 31, 62, 63)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *(random_text(rng, rng.randrange(20)) for _ in range(200)),
            ]
        )
    )
    vocabulary = Vocabulary(crowded, vocabulary_file(VOCABULARY), end_id=0)
    packed_df = pack_pieces(
        tokenize_and_split(documents(crowded, texts), vocabulary, capacity),
        capacity,
        150,
    )

    rows = packed_df.collect()
    ids = reference_token_ids(VOCABULARY, list(texts.values()), 0)
    expected = [
        (doc_id, *piece)
        for doc_id in texts
        for piece in reference_chunks(ids[doc_id], capacity)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert_same_rows(
        assemble_sequences(packed_df),
        [
            (
                sequence_id,
                b"".join(row.ids for row in pieces),
                [row.doc_id for row in pieces],
                [row.offset for row in pieces],
            )
            for sequence_id, pieces in validate_and_group_sequences(
                rows, capacity
            ).items()
        ],
    )
    assert_same_rows(pack_pieces(packed_df.repartition(5), capacity, 150), rows)


def test_accepts_empty_input_and_rejects_oversized_or_null_lengths(spark):
    schema_ddl = "doc_id bigint, piece int, length bigint"
    assert pack_pieces(make_df(spark, schema_ddl, []), 8).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, schema_ddl, [(1, 0, 9), (2, 0, None), (3, 0, 8)]), 8)


def test_job_wastes_less_than_two_sequences_of_capacity(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = packed_pieces(spark, sample_dir).collect()
    expected = [
        (doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc_id, ids in zip(
            docs["doc_id"],
            reference_token_ids(VOCABULARY, docs["text"], 0),
            strict=True,
        )
        for piece in reference_chunks(ids, 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    assert (
        len(validate_and_group_sequences(rows, 2048))
        < sum(row.length for row in rows) / 2048 + 2
    )
