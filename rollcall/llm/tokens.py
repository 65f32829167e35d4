"""Tokenize texts without truncation, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rollcall.llm.batches import to_binary_array, get_bytes_and_offsets

# Operators serialize token ids to binary as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 2048

# CLIP's pre-tokenizer regex. Its matches never contain whitespace.
_CLIP_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# In UTF-8, non-ASCII whitespace starts with byte C2, E1, E2 or E3.
_IS_NON_SPACE_BYTE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A tokenizer definition, read once and broadcast to the executors, and the EOS token id that ends a document.

    Special token strings are encoded as ordinary text, so a document cannot inject special tokens.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS appended to each text, and the offsets of the texts."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class Encoder:
    """Caching tokenizer wrapper that produces identical ids while encoding each distinct word only once.

    Texts are split just before the last space or newline preceding a word, provided the tokenizer never
    looks across that boundary; otherwise they are encoded whole. Each worker caches the token ids
    of the first words it sees, up to a fixed size in bytes.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = _supports_per_word_encoding(json.loads(definition))
        self._words = pa.chunked_array([[]], pa.binary())
        self._ids = pa.chunked_array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the texts within them."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.by_word:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            is_boundary[
                separators[
                    _IS_NON_SPACE_BYTE[data[separators + 1]]
                    & ~is_boundary[separators + 1]
                ]
            ] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary.cast(pa.binary())).take(words.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(word_offsets, offsets)
        ].astype(np.int64)

    def _ids_of(self, words: pa.BinaryArray) -> pa.ListArray:
        matches = pc.index_in(self._words, value_set=words)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_ids = list(self._tokenize(new_words))

        ids = pa.chunked_array(
            [*self._ids.filter(matches.is_valid()).chunks, *new_ids], self._ids.type
        ).combine_chunks()
        if (
            self.by_word
            and new_ids
            and self._words.nbytes + self._ids.nbytes < _MAX_CACHE_BYTES
        ):
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, pa.concat_arrays(new_ids)])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _tokenize(self, words: pa.BinaryArray) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            strings = (
                words.slice(start, _WORDS_PER_CALL)
                .cast(pa.string())
                .to_numpy(False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            yield pa.array([encoding.ids for encoding in encodings], self._ids.type)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether the tokenizer uses GPT-2 or CLIP pre-tokenization and has no added tokens that could span words."""
    normalizers = _steps(definition["normalizer"], "normalizers")
    pre_tokenizers = _steps(definition["pre_tokenizer"], "pretokenizers")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalizers
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel"},
        ]:
            is_word_local = all(
                step["type"] in ("NFC", "Lowercase") or step == collapse_whitespace
                for step in normalizers
            )
            is_supported = is_word_local and pattern == _CLIP_PATTERN
        case _:
            is_supported = False
    return is_supported and all(
        token["special"] for token in definition["added_tokens"]
    )


def _steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []
