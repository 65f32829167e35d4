"""Detect benchmark contamination in documents using word n-gram overlap."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollcall.llm.batches import to_list_array, map_text_batches
from rollcall.llm.frames import select_document_texts, sanitize_text
from rollcall.llm.words import NON_ALPHANUMERIC, split_words
from rollcall.llm.wu_manber import WuManber
from rollcall.session import materialize
from rollcall.tasks import Columns


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, block_bytes: int = 8 << 20
) -> DataFrame:
    """Search the full text of each document for all benchmark n-grams of ``window`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Items shorter
    than the window are matched in full, and null or empty text has no words. Duplicate items count
    once; items with a null ID contribute to ``hit_words`` but not ``item_ids``. An empty benchmark yields
    no matches, empty ``docs`` yields no rows, and extra columns are ignored. Documents with a null ID are
    dropped, and for duplicate IDs the lexicographically greatest text is kept.

    Documents are never shuffled. The benchmark is broadcast in blocks of at most ``block_bytes`` of
    text plus one item, and each block requires one pass over the documents.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``hit_words`` (sorted zero-based positions of
        matched words) and ``item_ids`` (sorted IDs of matched items, as strings).
    """
    docs = select_document_texts(docs)
    block_dfs = []
    for items, is_last in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            WindowIndex(items, window)
        )
        hits_df = map_text_batches(
            docs,
            lambda batch, index=broadcast_index: (
                batch["doc_id"],
                *index.value.search(batch["text"]),
            ),
            "doc_id long, n_words long, hit_words array<int>, item_ids array<string>",
        )
        block_dfs.append(hits_df if is_last else materialize(hits_df))
        if not is_last:
            broadcast_index.unpersist()
    if len(block_dfs) == 1:
        return block_dfs[0]

    def union_arrays(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(name)))).alias(
            name
        )

    all_hits_df = reduce(DataFrame.union, block_dfs)
    return all_hits_df.groupBy("doc_id", "n_words").agg(
        union_arrays("hit_words"), union_arrays("item_ids")
    )


class WindowIndex:
    """Inverted index from n-grams, encoded as exact token ID sequences, to the benchmark items containing them."""

    def __init__(self, items: Sequence[Row], window: int):
        ids = pa.array([item.item_id for item in items], pa.string())
        self._item_ids = ids.drop_null().unique().sort()
        ranks = pc.index_in(ids, value_set=self._item_ids).fill_null(-1).to_numpy()

        words = split_words(
            pa.array([item.text for item in items], pa.large_string()), NON_ALPHANUMERIC
        )
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        token_ids = encoded.indices.to_numpy()

        starts_by_length = defaultdict(list)
        for start, count in zip(words.bounds, np.diff(words.bounds)):
            if length := int(min(count, window)):
                starts_by_length[length].append(
                    np.arange(start, start + count - length + 1, dtype=np.int32)
                )

        # Build one matcher per pattern length, since the shortest pattern limits the Wu-Manber shift distance.
        self._searches = []
        for length, item_starts in starts_by_length.items():
            starts, run_offsets = _sort_windows(
                token_ids, np.concatenate(item_starts), length
            )
            postings = to_list_array(
                ranks[np.searchsorted(words.bounds, starts, "right") - 1],
                [*run_offsets, len(starts)],
            )
            self._searches.append(
                (WuManber(token_ids, starts[run_offsets], length), postings)
            )

    def search(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = split_words(texts, NON_ALPHANUMERIC)
        token_ids = (
            pc.index_in(words.values, value_set=self._vocabulary)
            .fill_null(len(self._vocabulary))
            .to_numpy()
        )
        is_hit = np.zeros(len(token_ids), bool)
        ranks_by_text = [set() for _ in range(len(texts))]

        for matcher, postings in self._searches:
            match_starts, patterns = matcher.search(token_ids)
            text_indices = np.searchsorted(words.bounds, match_starts, "right") - 1
            in_bounds = match_starts + matcher.length <= words.bounds[text_indices + 1]
            for offset in range(matcher.length):
                is_hit[match_starts[in_bounds] + offset] = True
            matches = pa.table(
                {"text": text_indices[in_bounds], "pattern": patterns[in_bounds]}
            )
            per_text = matches.group_by("text", use_threads=False).aggregate(
                [("pattern", "distinct")]
            )
            for text_index, pattern_ids in zip(
                per_text["text"].to_pylist(), per_text["pattern_distinct"], strict=True
            ):
                ranks_by_text[text_index].update(
                    postings.take(pattern_ids.values).flatten().unique().to_pylist()
                )

        hit_indices = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hit_indices, words.bounds)
        positions = to_list_array(
            hit_indices - np.repeat(words.bounds[:-1], np.diff(hit_offsets)),
            hit_offsets,
        )
        ranks = pa.array(
            [sorted(item_ranks - {-1}) for item_ranks in ranks_by_text],
            pa.list_(pa.int32()),
        )
        return (
            np.diff(words.bounds),
            positions,
            to_list_array(self._item_ids.take(ranks.values), ranks.offsets),
        )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[list[Row], bool]]:
    """Yield ``(items, is_last)`` for each benchmark block. Always yields at least one block."""
    block, size = [], 0
    for item in (
        benchmark.select(F.col("item_id").cast("string"), sanitize_text())
        .filter("text != ''")
        .toLocalIterator()
    ):
        if size >= block_bytes:
            yield block, False
            block, size = [], 0
        block.append(item)
        size += len(item.text.encode())
    yield block, True


def _sort_windows(
    token_ids: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window starts sorted so that identical n-grams are adjacent, and the offset of each such run."""
    starts = starts[
        np.lexsort([token_ids[starts + offset] for offset in range(length)])
    ]
    is_run_start = np.arange(len(starts)) == 0
    for offset in range(length):
        is_run_start[1:] |= np.diff(token_ids[starts + offset]) != 0
    return starts, np.flatnonzero(is_run_start)
