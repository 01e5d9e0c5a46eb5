"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, implemented in NumPy.

Filters of several widths are convolved over the word embeddings, followed by global max pooling. An offending phrase
therefore has the same effect regardless of text length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from platemart.llm.batches import slice_batch, lengths_to_offsets, concat_ranges
from platemart.llm.training import Adam, minibatches, prior_logit, sigmoid
from platemart.llm.words import (
    ALPHANUMERIC_CLASSES,
    RangeHasher,
    Words,
    hashes_to_buckets,
)

_STEM_BYTES = 6
_BATCH_SIZE = 32
# Limits how much convolution output is held in memory for very long texts.
_POSITIONS_PER_CHUNK = 2**14


@dataclass(frozen=True)
class NetworkConfig:
    """Network and training hyperparameters. The embedding table has ``2 ** hash_bits`` rows for any corpus."""

    hash_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    seed: int = 0


class TextCnn:
    """A text CNN that embeds each word as the sum of three table rows. Two are hashed from the whole word, so that no
    single collision makes two words identical. The third is hashed from its prefix, which its inflected forms share.
    """

    def __init__(self, config: NetworkConfig):
        self.shape = config
        rng = np.random.default_rng(config.seed)
        widths = np.repeat(config.widths, config.filters_per_width)
        # All filters are zero-padded to the maximum width.
        self._reach = max(config.widths)
        self._mask = (
            np.arange(self._reach * config.dimensions)
            < widths[:, None] * config.dimensions
        )
        self.embeddings = np.zeros((2**config.hash_bits, config.dimensions), np.float32)
        self.filters = (rng.normal(0, 0.3, self._mask.shape) * self._mask).astype(
            np.float32
        )
        self.filter_biases = np.zeros(len(widths), np.float32)
        self.weights = np.zeros(len(widths), np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        words = Words.of(texts, ALPHANUMERIC_CLASSES)
        windows, positions, offsets = self._windows(self._rows(words), words.counts)
        pooled = np.full((len(texts), len(self.filters)), -np.inf, np.float32)
        for start in range(0, len(positions), _POSITIONS_PER_CHUNK):
            conv_out = (
                self.filters
                @ windows[positions[start : start + _POSITIONS_PER_CHUNK]].T
            )
            in_chunk = slice(
                offsets.searchsorted(start, "right") - 1,
                offsets.searchsorted(start + conv_out.shape[1]),
            )
            chunk_max = np.maximum.reduceat(
                conv_out, np.maximum(offsets[in_chunk] - start, 0), axis=1
            )
            np.maximum(pooled[in_chunk], chunk_max.T, out=pooled[in_chunk])
        return sigmoid(
            self._hidden(pooled).astype(np.float64) @ self.weights + self.bias
        )

    def fit(self, texts: pa.Array, labels: np.ndarray) -> TextCnn:
        """Train all weights by minibatch gradient descent on the log loss."""
        examples = []
        for chunk in slice_batch(texts):
            words = Words.of(chunk, ALPHANUMERIC_CLASSES)
            examples += np.split(
                self._rows(words).astype(np.int32), words.offsets[1:-1], axis=1
            )
        rng = np.random.default_rng(self.shape.seed)
        self._initialise(examples, labels, rng)
        optimiser = Adam(
            [self.filters, self.filter_biases, self.weights, self.bias], rate=0.02
        )
        for batch_indices in minibatches(
            len(examples), _BATCH_SIZE, self.shape.steps, rng
        ):
            optimiser.step(
                self._learn([examples[i] for i in batch_indices], labels[batch_indices])
            )
        return self

    def _rows(self, words: Words) -> np.ndarray:
        hasher = RangeHasher(words.data)
        hashes = hasher(words.starts, words.ends)
        stem_hashes = hasher(
            words.starts, np.minimum(words.ends, words.starts + _STEM_BYTES)
        )
        return hashes_to_buckets(
            np.stack([hashes, hashes << np.uint64(32), ~stem_hashes]),
            self.shape.hash_bits,
        )

    def _windows(
        self, rows: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sliding windows over the embeddings, the valid window positions, and each text's offset into those.

        Each text is zero-padded so that no window crosses into the next. Its positions include one all-zero window.
        """
        offsets = lengths_to_offsets(counts + self._reach)
        dimensions = self.shape.dimensions
        vectors = np.zeros((offsets[-1], dimensions), np.float32)
        vectors[concat_ranges(offsets[:-1], counts)] = sum(
            self.embeddings.take(row, axis=0) for row in rows
        )
        windows = sliding_window_view(vectors.ravel(), self._reach * dimensions)[
            ::dimensions
        ]
        return (
            windows,
            concat_ranges(offsets[:-1], counts + 1),
            lengths_to_offsets(counts + 1),
        )

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def _initialise(
        self, examples: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Initialise the output bias and the embeddings from label statistics.

        Max pooling backpropagates to only one position per filter, so random initialisation rarely finds one
        predictive word among thousands. The first dimension is therefore set to each row's association with label 1,
        weighted by its significance after correcting for multiple comparisons.
        """
        self.bias[:] = prior_logit(labels)
        doc_freqs = np.zeros((2, len(self.embeddings)), np.int32)
        for rows, label in zip(examples, labels):
            # Duplicate indices are only incremented once.
            doc_freqs[label, rows.ravel()] += 1
        repeated_rows = np.flatnonzero(doc_freqs.sum(axis=0) > 1)
        self.embeddings[repeated_rows] = rng.normal(
            0, 0.02, (len(repeated_rows), self.shape.dimensions)
        )

        counts = doc_freqs[:, repeated_rows]
        prior = sigmoid(self.bias)[0]
        label_rates = counts / counts.sum(axis=0)
        log_likelihood_ratio = (
            counts * np.log(np.maximum(label_rates, 1e-9) / [[1 - prior], [prior]])
        ).sum(axis=0)
        confidence = sigmoid(log_likelihood_ratio - np.log(max(len(repeated_rows), 1)))
        self.embeddings[repeated_rows, 0] = confidence * (label_rates[1] - prior)

    def _learn(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Update the embeddings selected by max pooling, and return the gradients of all other weights."""
        rows = np.concatenate(examples, axis=1)
        counts = np.array([example.shape[1] for example in examples])
        windows, positions, offsets = self._windows(rows, counts)
        conv_out = self.filters @ windows[positions].T
        argmax = np.stack(
            [
                start + conv_out[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        hidden = self._hidden(conv_out[np.arange(len(self.filters)), argmax])
        max_positions = positions[argmax]
        grad_logits = (
            (sigmoid(hidden @ self.weights + self.bias) - labels) / len(labels)
        ).astype(np.float32)
        grad_pooled = grad_logits[:, None] * self.weights * (hidden > 0)

        position_to_word = np.full(len(windows) + self._reach, -1)
        position_to_word[concat_ranges(positions[offsets[:-1]], counts)] = np.arange(
            rows.shape[1]
        )
        word_indices = position_to_word[
            max_positions[..., None] + np.arange(self._reach)
        ].ravel()
        grad_words = (grad_pooled[..., None] * self.filters).reshape(
            len(word_indices), -1
        )
        np.subtract.at(
            self.embeddings,
            rows[:, word_indices[word_indices >= 0]],
            0.1 * grad_words[word_indices >= 0],
        )

        grad_filters = (
            np.einsum("tf,tfw->fw", grad_pooled, windows[max_positions]) * self._mask
        )
        return [
            grad_filters,
            grad_pooled.sum(axis=0),
            grad_logits @ hidden,
            grad_logits.sum(keepdims=True),
        ]
