"""NumPy implementation of a factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from platemart.llm.batches import lengths_to_offsets, concat_ranges, segment_sums
from platemart.llm.training import minibatches, prior_logit, sigmoid

_BATCH_SIZE = 32
_LEARNING_RATE = 0.2
_DECAY = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix in CSR format. Row ``r``'s unique features and their values are at ``offsets[r]:offsets[r + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, blocks: Sequence[SparseRows]) -> SparseRows:
        """Stack one or more blocks vertically, preserving row order."""
        lengths, features, values = zip(
            *(
                (np.diff(block.offsets), block.features, block.values)
                for block in blocks
            )
        )
        return cls(
            lengths_to_offsets(np.concatenate(lengths)),
            np.concatenate(features),
            np.concatenate(values),
        )

    def take(self, indices: np.ndarray) -> SparseRows:
        """Select rows by index."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entry_idx = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_idx],
            self.values[entry_idx],
        )


class FactorisationMachine:
    """Linear model with pairwise feature interactions, weighted by the dot products of low-rank latent vectors.

    The interaction term equals half of (square of the sum - sum of the squares), so scoring a row takes linear time.
    """

    def __init__(self, n_features: int, rank: int):
        self.bias = 0.0
        self.weights = np.zeros(n_features, np.float32)
        self.factors = np.zeros((n_features, rank), np.float32)

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        return self._forward(rows)[0]

    def fit(self, rows: SparseRows, labels: np.ndarray, steps: int, seed: int) -> None:
        """Minimise log loss with AdaGrad. Features unseen in training have no effect on predictions."""
        rng = np.random.default_rng(seed)
        seen_features = np.flatnonzero(np.bincount(rows.features))
        self.bias = prior_logit(labels)
        self.factors[seen_features] = rng.normal(
            0, 0.02, (len(seen_features), self.factors.shape[1])
        )
        grad_sq_sums = np.ones(
            (len(self.weights), 1 + self.factors.shape[1]), np.float32
        )
        for batch_idx in minibatches(len(labels), _BATCH_SIZE, steps, rng):
            features, gradients = self._gradients(
                rows.take(batch_idx), labels[batch_idx]
            )
            grad_sq_sums[features] += gradients * gradients
            updates = _LEARNING_RATE * gradients / np.sqrt(grad_sq_sums[features])
            self.weights[features] -= updates[:, 0]
            self.factors[features] -= updates[:, 1:]

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=0) * rows.values[:, None]
        sums = segment_sums(terms, rows.offsets)
        entry_scores = self.weights[rows.features] * rows.values - 0.5 * np.einsum(
            "ef,ef->e", terms, terms
        )
        return (
            self.bias
            + segment_sums(entry_scores, rows.offsets)
            + 0.5 * (sums * sums).sum(axis=1),
            terms,
            sums,
        )

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch's unique features and their gradients: the weight in column 0, then the latent factors."""
        logits, terms, sums = self._forward(rows)
        row_idx = np.repeat(np.arange(len(labels)), np.diff(rows.offsets))
        weight_grads = (
            (sigmoid(logits) - labels).astype(np.float32)[row_idx] * rows.values
        )[:, None]
        entry_grads = np.hstack([weight_grads, weight_grads * (sums[row_idx] - terms)])
        order = np.argsort(rows.features)
        group_starts = np.flatnonzero(np.diff(rows.features[order], prepend=-1))
        features = rows.features[order[group_starts]]
        params = np.column_stack([self.weights[features], self.factors[features]])
        return (
            features,
            np.add.reduceat(entry_grads[order], group_starts) + _DECAY * params,
        )
