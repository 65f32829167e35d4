"""Word tokenization and shingling for batches of texts, using flat arrays."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from rollcall.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    run_starts,
    get_bytes_and_offsets,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The odd number nearest to 2^64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened in order. Text ``i`` spans ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on the given ASCII separators and lowercase ASCII letters. A null text yields no words."""
    data, text_offsets = get_bytes_and_offsets(texts)
    text_bytes = data.tobytes()
    in_word = np.frombuffer(
        text_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1

    word_bytes = text_bytes.translate(bytes(range(256)).lower(), separators)
    return Words(
        to_binary_array(word_bytes, sizes_to_offsets(ends - starts)),
        np.searchsorted(starts, text_offsets),
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxh3_64_intdigest, values.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
        len(values),
    )


def hash_sequences(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each sequence, where column ``i`` holds element ``i`` of every sequence."""
    state = np.uint64(1)
    for column in columns:
        state = (state + column.astype(np.uint64, copy=False)) * _MULTIPLIER
        state ^= state >> np.uint64(32)
    return state


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``shingle_size`` whitespace-separated words.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    words = split_words(texts, WHITESPACE)
    encoded = words.values.dictionary_encode()
    word_counts = np.diff(words.bounds)
    padding = np.maximum(shingle_size - word_counts, 0)
    word_hashes = np.insert(
        hash_strings(encoded.dictionary)[encoded.indices],
        np.repeat(words.bounds[1:], padding),
        0,
    )
    shingles = hash_sequences(
        np.lib.stride_tricks.sliding_window_view(word_hashes, shingle_size).T
    )

    shingle_counts = np.where(
        word_counts > 0, word_counts + padding - shingle_size + 1, 0
    )
    sorted_hashes = (
        np.sort(shingles[start : start + n])
        for start, n in zip(sizes_to_offsets(word_counts + padding), shingle_counts)
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]
