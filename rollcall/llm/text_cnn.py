"""A small convolutional text classifier in numpy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).

Each word is hashed along with its prefixes, so inflected forms share features with their stem. Each hash
bucket has a learned embedding and a fixed target encoding, the positive rate of the texts that contain
it. Filters of several widths are convolved over the words, and k-max pooling passes each filter's top two
activations across the whole text to a logistic output layer. An insult therefore has the same weight
regardless of text length, and the model can learn to flag an ambiguous word only when another co-occurs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import sizes_to_offsets
from rollcall.llm.words import NON_ALPHANUMERIC, hash_strings, split_words

STEM_LENGTHS = (3, 5, 7)
FORMS_PER_WORD = 1 + len(STEM_LENGTHS)
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOL_TOP_K = 2

# Pseudo-count used to smooth each bucket's positive rate toward the overall positive rate.
PRIOR_TEXTS = 10
MIN_TEXTS_PER_BUCKET = 2

BATCH_SIZE = 32
MIN_TRAINING_STEPS = 600
LEARNING_RATE = 0.03
EMBEDDING_LEARNING_RATE = 0.3
WEIGHT_DECAY = 1e-4

_UNICODE_SEPARATORS = "¡¿«»‹›‘’‚“”„…–—\N{NO-BREAK SPACE}"
_PADDING = max(FILTER_WIDTHS) - 1
_WORDS_PER_PASS = 1 << 14


@dataclass(frozen=True)
class HashedTexts:
    """Feature-hashed texts: text ``i`` is ``buckets[words[bounds[i]:bounds[i + 1]]]``, with one column per word form."""

    buckets: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "HashedTexts":
        """Hash every word into 2^32 buckets, ignoring case and punctuation."""
        words = split_words(texts, NON_ALPHANUMERIC)
        encoded = words.values.dictionary_encode()
        normalized = pc.utf8_lower(
            pc.utf8_trim(
                encoded.dictionary.cast(pa.large_string()), _UNICODE_SEPARATORS
            )
        )
        forms = [
            normalized,
            *(
                pc.utf8_slice_codeunits(normalized, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
        columns = []
        for form_idx, form in enumerate(forms):
            distinct = form.dictionary_encode()
            columns.append(
                (hash_strings(distinct.dictionary) + np.uint64(form_idx)).astype(
                    np.uint32
                )[distinct.indices]
            )
        return cls(np.stack(columns, axis=1), encoded.indices.to_numpy(), words.bounds)


@dataclass
class TextCnn:
    """Model weights. Only buckets seen in training have a row; unknown buckets map to row 0, which is all zeros.

    Attributes:
        buckets: Sorted hash buckets, corresponding to rows 1 onward.
        evidence: Target encoding for each row: its positive rate minus the overall positive rate.
        filters: One array of shape (width, filters, inputs) per filter width.
        output: Output layer weights, one per pooled activation of each filter, followed by the intercept.
    """

    buckets: np.ndarray
    evidence: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: np.ndarray
    output: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability. A text with no words scores like one with only unknown words."""
        hashed = HashedTexts.of(texts)
        rows = np.vstack(
            [
                np.zeros((1, FORMS_PER_WORD), np.int32),
                _lookup_bucket_rows(self.buckets, hashed.buckets),
            ]
        )
        vectors = self._vectors(rows, self.evidence[rows])
        words, starts = _pad_texts(hashed.words + 1, hashed.bounds)

        # Convolve in fixed-size chunks to bound memory use regardless of text length.
        pooled = np.full(
            (len(starts), POOL_TOP_K, len(self.biases)), -np.inf, np.float32
        )
        for offset in range(0, len(words) - _PADDING, _WORDS_PER_PASS):
            activations = self._convolve(
                vectors.take(
                    words[offset : offset + _WORDS_PER_PASS + _PADDING], axis=0
                )
            )
            first, end = np.searchsorted(
                starts, [offset, offset + activations.shape[1] - 1], "right"
            ) - [1, 0]
            chunk_pooled, _ = _max_pool(
                activations, np.maximum(starts[first:end] - offset, 0)
            )
            pooled[first:end] = -np.sort(
                -np.hstack([pooled[first:end], chunk_pooled]), axis=1
            )[:, :POOL_TOP_K]
        return self._probability(
            np.maximum(pooled + self.biases, 0).reshape(len(pooled), -1)
        )

    @classmethod
    def fit(
        cls, texts: list[np.ndarray], labels: np.ndarray, epochs: int, seed: int
    ) -> "TextCnn":
        """Train on hashed texts (bucket arrays with one row per word) and their 0/1 labels.

        Empties ``texts`` in place to avoid keeping two copies of the training data in memory.
        """
        rng = np.random.default_rng(seed)
        buckets, doc_freq, pos_freq = _count_texts_per_bucket(texts, labels)
        base_rate = labels.mean()

        def target_encode(excluded_pos: int, excluded_docs: int) -> np.ndarray:
            pos_rate = (pos_freq - excluded_pos + PRIOR_TEXTS * base_rate) / (
                doc_freq - excluded_docs + PRIOR_TEXTS
            )
            return np.concatenate([[0], pos_rate - base_rate]).astype(np.float32)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
        filters = [
            init_weights(width, FILTERS_PER_WIDTH, FORMS_PER_WORD + EMBEDDING_DIM)
            for width in FILTER_WIDTHS
        ]
        embeddings = np.zeros((len(buckets) + 1, EMBEDDING_DIM), np.float32)
        biases = np.zeros(num_filters, np.float32)
        output = init_weights(POOL_TOP_K * num_filters + 1)
        model = cls(buckets, target_encode(0, 0), embeddings, filters, biases, output)

        # Train with leave-one-out encoding so that, as at inference, a text's own label never leaks into its features.
        leave_one_out = np.stack([target_encode(0, 1), target_encode(1, 1)])
        rows = [_lookup_bucket_rows(buckets, texts.pop()) for _ in labels][::-1]
        optimizer = _Adam([*model.filters, model.biases, model.output])
        num_steps = max(MIN_TRAINING_STEPS, epochs * len(rows) // BATCH_SIZE)
        for step in range(num_steps):
            batch_idx = rng.integers(len(rows), size=BATCH_SIZE)
            model._learn(
                [rows[i] for i in batch_idx],
                labels[batch_idx],
                leave_one_out,
                optimizer,
                1 - step / num_steps,
            )
        return model

    def _vectors(self, rows: np.ndarray, target_encodings: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                target_encodings,
                sum(self.embeddings.take(form, axis=0) for form in rows.T),
            ]
        )

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Return each filter's activation per position. The last ``_PADDING`` words are only context for wider filters."""
        out_len = len(vectors) - _PADDING
        return np.vstack(
            [
                sum(
                    tap @ vectors[shift : shift + out_len].T
                    for shift, tap in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def _probability(self, features: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(
            (features.astype(np.float64) @ self.output[:-1] + self.output[-1]) / 2
        )

    def _learn(
        self,
        texts: list[np.ndarray],
        labels: np.ndarray,
        target_encodings: np.ndarray,
        optimizer: "_Adam",
        lr_scale: float,
    ) -> None:
        """Run one gradient descent step on the log loss. Gradients flow only through the max-pooled positions."""
        rows, starts = _pad_texts(
            np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
        )
        word_labels = np.repeat(labels, np.diff([*starts, len(rows)]))
        vectors = self._vectors(rows, target_encodings[word_labels[:, None], rows])
        pooled, positions = _max_pool(self._convolve(vectors), starts)
        features = np.maximum(pooled + self.biases, 0).reshape(len(texts), -1)

        errors = (self._probability(features) - labels) / len(labels)
        pooled_grads = (np.outer(errors, self.output[:-1]) * (features > 0)).reshape(
            -1, len(self.biases)
        )
        by_width = [
            np.hsplit(array, len(FILTER_WIDTHS))
            for array in (positions.reshape(pooled_grads.shape), pooled_grads)
        ]
        filter_grads = []
        for kernel, position, grad in zip(self.filters, *by_width, strict=True):
            windows = position + np.arange(len(kernel))[:, None, None]
            filter_grads.append(np.einsum("pf,wpfi->wfi", grad, vectors[windows]))
            update = np.einsum(
                "pf,wfi->wpfi",
                -lr_scale * EMBEDDING_LEARNING_RATE * grad,
                kernel[:, :, FORMS_PER_WORD:],
            )
            np.add.at(
                self.embeddings, rows[windows], update[:, :, :, None].astype(np.float32)
            )
        self.embeddings[0] = 0
        optimizer.step(
            [
                *filter_grads,
                pooled_grads.sum(axis=0),
                np.append(errors @ features, errors.sum()),
            ],
            lr_scale,
        )


class _Adam:
    """Adam optimizer (Kingma and Ba) with the default betas and epsilon. Updates weights in place."""

    def __init__(self, weights: list[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], lr_scale: float) -> None:
        self._steps += 1
        step_size = (
            lr_scale
            * LEARNING_RATE
            * (1 - 0.999**self._steps) ** 0.5
            / (1 - 0.9**self._steps)
        )
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            gradient = gradient + WEIGHT_DECAY * param
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _max_pool(
    activations: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k activations and their positions, indexed by (text, rank, filter).

    Overwrites the selected entries of ``activations`` with ``-inf``.
    """
    filters = np.arange(len(activations))
    pooled = []
    positions = []
    for _ in range(POOL_TOP_K):
        max_idx = (
            np.stack(
                [
                    text.argmax(axis=1)
                    for text in np.split(activations, starts[1:], axis=1)
                ]
            )
            + starts[:, None]
        )
        pooled.append(activations[filters, max_idx])
        positions.append(max_idx)
        activations[filters, max_idx] = -np.inf
    return np.stack(pooled, axis=1), np.stack(positions, axis=1)


def _count_texts_per_bucket(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted buckets that meet ``MIN_TEXTS_PER_BUCKET``, with their total and positive document frequencies."""
    per_form = []
    for form in range(FORMS_PER_WORD):
        text_buckets = [np.unique(text[:, form]) for text in texts]
        buckets, doc_freq = np.unique(np.concatenate(text_buckets), return_counts=True)
        pos_buckets = np.concatenate(
            [text for text, label in zip(text_buckets, labels, strict=True) if label]
        )
        pos_freq = np.bincount(
            np.searchsorted(buckets, pos_buckets), minlength=len(buckets)
        )
        per_form.append(
            [
                column[doc_freq >= MIN_TEXTS_PER_BUCKET]
                for column in (buckets, doc_freq, pos_freq)
            ]
        )
    buckets, doc_freq, pos_freq = map(np.concatenate, zip(*per_form))
    order = np.argsort(buckets)
    return buckets[order], doc_freq[order], pos_freq[order]


def _lookup_bucket_rows(known_buckets: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    rows = np.searchsorted(known_buckets, buckets, "right").astype(np.int32)
    return rows * (known_buckets[rows - 1] == buckets) if len(known_buckets) else rows


def _pad_texts(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each text so that no filter spans two texts. Return the padded words and the new start offsets."""
    pad_positions = np.concatenate(
        [np.repeat(offsets[1:], 2 * _PADDING), np.repeat(offsets[:-1], _PADDING)]
    )
    return np.insert(words, pad_positions, 0, axis=0), offsets[
        :-1
    ] + 3 * _PADDING * np.arange(len(offsets) - 1)
