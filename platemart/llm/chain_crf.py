"""NumPy implementation of a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches. Their tokens are concatenated, with ``offsets`` marking the boundaries, and each
time step is vectorised over all sequences long enough to reach it. State 0 is the "outside" tag, which also serves
as the start and end state of every sequence.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from platemart.llm.batches import lengths_to_offsets
from platemart.llm.training import Adam

OUTSIDE = 0


class ChainCrf:
    """Linear-chain CRF where ``weights[f, s]`` scores feature f in state s and ``transitions[r, s]`` scores r -> s.

    Features are passed as multiple arrays, each holding one feature index per token.
    """

    def __init__(self, n_features: int, n_states: int):
        self.weights = np.zeros((n_features, n_states), np.float32)
        self.transitions = np.zeros((n_states, n_states), np.float32)

    def fit(
        self,
        features: Sequence[np.ndarray],
        states: np.ndarray,
        offsets: np.ndarray,
        steps: int,
        decay: float,
    ) -> None:
        """Maximise the log-likelihood of ``states`` with an L2 penalty of ``decay / 2`` times the squared weights."""
        n_features, n_states = self.weights.shape
        one_hot = np.eye(n_states)[states]
        padded_states = np.insert(states, np.unique(offsets), OUTSIDE)
        observed_counts = np.zeros((n_states, n_states))
        np.add.at(observed_counts, (padded_states[:-1], padded_states[1:]), 1)
        feature_ids = np.concatenate(features)
        optimiser = Adam([self.weights, self.transitions], rate=0.2)
        for _ in range(steps):
            marginals, expected_counts = self.expectations(
                self.emissions(features), offsets
            )
            grads = [
                np.bincount(feature_ids, np.tile(error, len(features)), n_features)
                for error in (marginals - one_hot).T
            ]
            optimiser.step(
                [
                    np.transpose(grads) + decay * self.weights,
                    expected_counts - observed_counts + decay * self.transitions,
                ]
            )

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute the emission score for each token and state."""
        features = iter(features)
        scores = self.weights.take(next(features), axis=0)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def expectations(
        self, emissions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts with the forward-backward algorithm."""
        unary = np.exp(
            emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
        )
        pairwise = np.exp(self.transitions, dtype=np.float64)
        steps = _steps(offsets)
        # alpha and beta are the forward and backward messages. prev_alpha is the previous token's forward message.
        prev_alpha = np.zeros_like(unary)
        alpha = np.zeros_like(unary)
        beta = np.tile(pairwise[:, OUTSIDE], (len(unary), 1))
        prev_alpha[:, OUTSIDE] = 1
        for step, tokens in enumerate(steps):
            if step:
                prev_alpha[tokens] = alpha[tokens - 1]
            alpha[tokens] = _normalise_rows(
                prev_alpha[tokens] @ pairwise * unary[tokens]
            )
        for tokens in reversed(steps[1:]):
            beta[tokens - 1] = _normalise_rows(
                (unary[tokens] * beta[tokens]) @ pairwise.T
            )

        weighted_beta = unary * beta
        weighted_beta /= (prev_alpha @ pairwise * weighted_beta).sum(
            axis=1, keepdims=True
        )
        marginals = prev_alpha @ pairwise * weighted_beta
        expected_counts = pairwise * (prev_alpha.T @ weighted_beta)
        expected_counts[:, OUTSIDE] += marginals[np.unique(offsets)[1:] - 1].sum(axis=0)
        return marginals, expected_counts

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely state path for each sequence.

        Most tokens favour "outside" by more than their two adjacent transitions can offset, so every optimal path
        assigns them that state. Running Viterbi only on the spans between those tokens gives the same paths.
        """
        transitions = self.transitions
        max_gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        is_candidate = np.zeros(len(emissions), bool)
        for state in range(1, len(transitions)):
            is_candidate |= (
                emissions[:, state] + max_gain[state] > emissions[:, OUTSIDE]
            )
        tokens = np.flatnonzero(is_candidate)
        is_span_start = (np.diff(tokens, prepend=-2) > 1) | np.isin(tokens, offsets)
        states = np.zeros(len(emissions), np.int64)
        states[tokens] = self._viterbi(
            emissions[tokens], np.append(np.flatnonzero(is_span_start), len(tokens))
        )
        return states

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps = _steps(offsets)
        scores = emissions + self.transitions[OUTSIDE]
        for tokens in steps[1:]:
            scores[tokens] = emissions[tokens] + (
                scores[tokens - 1].T[:, :, None] + self.transitions[:, None]
            ).max(axis=0)
        # This is only correct for the last token of each sequence. Backtracking overwrites the rest.
        states = (scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for tokens in reversed(steps[1:]):
            states[tokens - 1] = (
                scores[tokens - 1] + self.transitions.T[states[tokens]]
            ).argmax(axis=1)
        return states


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by time step: entry t indexes token t of every sequence that has one."""
    lengths = np.diff(offsets)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - lengths_to_offsets(np.bincount(lengths))[1:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
