"""Multi-pattern matching based on Wu and Manber, "A Fast Algorithm for Multi-Pattern
Searching" (1994). Symbols are integers, such as word ids.
"""

import numpy as np

from rollcall.llm.words import hash_sequences

# Number of symbols scanned by each cursor. All cursors advance together in vectorized steps.
LANE_SIZE = 256

_HALF_WORD_BITS = np.uint64(32)


class WuManber:
    """A matcher for distinct, equal-length patterns; pattern ``i`` is ``symbols[starts[i]:][:length]``.

    The shift table maps the hash of a window's suffix block to the distance the window can advance
    before that block could be part of a match. When the shift is zero, the same hash selects the
    bucket of patterns with that suffix, a hash of the prefix before the block filters the bucket,
    and the remaining candidates are verified symbol by symbol.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._symbols = symbols
        self._starts = starts
        self._block = min(3, (length + 1) // 2)

        max_shift = min(length - self._block + 1, 255)
        self._shifts = np.full(
            1 << (8 * min(len(symbols), length * len(starts))).bit_length(),
            max_shift,
            np.uint8,
        )
        for shift in reversed(range(max_shift)):
            self._shifts[self._suffix_hash(symbols, starts - shift)] = shift

        keys = self._keys(symbols, starts)
        self._bucket_order = np.argsort(keys).astype(np.int32)
        self._bucket_keys = keys[self._bucket_order]

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches, including overlapping ones."""
        window_starts = self._unskippable(text)
        keys = self._keys(text, window_starts)
        bucket_pos = np.searchsorted(self._bucket_keys, keys)
        bucket_end = np.searchsorted(self._bucket_keys, keys, "right")

        match_starts = [np.empty(0, int)]
        pattern_ids = [np.empty(0, int)]
        while (is_active := bucket_pos < bucket_end).any():
            window_starts = window_starts[is_active]
            bucket_pos = bucket_pos[is_active]
            bucket_end = bucket_end[is_active]
            candidate_ids = self._bucket_order[bucket_pos]
            is_match = np.ones(len(window_starts), bool)
            for i in range(self.length):
                is_match &= (
                    text[window_starts + i]
                    == self._symbols[self._starts[candidate_ids] + i]
                )
            match_starts.append(window_starts[is_match])
            pattern_ids.append(candidate_ids[is_match])
            bucket_pos = bucket_pos + 1
        return np.concatenate(match_starts), np.concatenate(pattern_ids)

    def _unskippable(self, text: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows, i.e. those with a shift of zero."""
        window_count = len(text) - self.length + 1
        cursors = np.arange(0, window_count, LANE_SIZE)
        lane_ends = np.minimum(cursors + LANE_SIZE, window_count)
        candidate_starts = [np.empty(0, int)]
        while len(cursors):
            shifts = self._shifts[self._suffix_hash(text, cursors)]
            candidate_starts.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_starts)

    def _suffix_hash(
        self, symbols: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        hashes = hash_sequences(
            symbols[window_starts + i]
            for i in range(self.length - self._block, self.length)
        )
        return hashes & np.uint64(len(self._shifts) - 1)

    def _keys(self, symbols: np.ndarray, window_starts: np.ndarray) -> np.ndarray:
        prefix_hash = hash_sequences(
            symbols[window_starts + i] for i in range(self.length - self._block)
        )
        return (
            self._suffix_hash(symbols, window_starts) << _HALF_WORD_BITS
            | prefix_hash >> _HALF_WORD_BITS
        )
