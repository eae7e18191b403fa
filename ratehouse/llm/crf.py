"""A linear-chain conditional random field in NumPy, vectorised over batches of sequences.

Sequences are concatenated into arrays with one row per token. They are processed longest first, so the active
sequences at any time step form a prefix of the batch and no padding is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_SEQUENCE_BATCH_SIZE = 4096


class Sequences(NamedTuple):
    """Concatenated non-empty sequences: a type id per token, binary ``features`` per type, and boundary offsets."""

    types: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    def neighbours(self, radius: int) -> list[np.ndarray]:
        """Return each token's neighbour type id at each offset from ``-radius`` to ``radius``; -1 outside its sequence."""
        lengths = np.diff(self.bounds)
        positions = np.arange(len(self.types)) + radius * np.repeat(
            np.arange(1, len(lengths) + 1), lengths
        )
        padded = np.full(len(self.types) + radius * len(self.bounds), -1)
        padded[positions] = self.types
        return [padded[positions + offset] for offset in range(-radius, radius + 1)]


def _token_indices_by_step(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices of the active sequences at each time step. ``lengths`` must be in descending order."""
    n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
    return [starts[:n] + step for step, n in enumerate(n_active)]


def _batch_sequences(bounds: np.ndarray) -> list[list[np.ndarray]]:
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    batches = (
        order[start : start + _SEQUENCE_BATCH_SIZE]
        for start in range(0, len(order), _SEQUENCE_BATCH_SIZE)
    )
    return [_token_indices_by_step(bounds[batch], lengths[batch]) for batch in batches]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each token's label on the highest-scoring path through its sequence."""
    labels = np.zeros(len(emissions), np.intp)
    incoming_transitions = transitions.T.copy()
    for steps in _batch_sequences(bounds):
        trellis = [emissions[steps[0]].T]
        for tokens in steps[1:]:
            scores = (
                trellis[-1][:, None, : len(tokens)] + transitions[:, :, None]
            ).max(axis=0) + emissions[tokens].T
            trellis.append(scores - scores[0])
        next_labels = np.empty(0, np.intp)
        for tokens, scores in zip(reversed(steps), reversed(trellis)):
            scores[:, : len(next_labels)] += incoming_transitions[next_labels].T
            labels[tokens] = next_labels = scores.argmax(axis=0)
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_potentials = np.exp(transitions)
    forward = potentials / potentials.sum(axis=1, keepdims=True)
    backward = np.ones_like(potentials)
    norms = np.ones((len(potentials), 1))
    transition_sums = np.zeros_like(transition_potentials)
    for steps in _batch_sequences(bounds):
        for tokens in steps[1:]:
            unnormalised = (
                forward[tokens - 1] @ transition_potentials * potentials[tokens]
            )
            norms[tokens] = unnormalised.sum(axis=1, keepdims=True)
            forward[tokens] = unnormalised / norms[tokens]
        for tokens in reversed(steps[1:]):
            weighted_backward = potentials[tokens] * backward[tokens] / norms[tokens]
            backward[tokens - 1] = weighted_backward @ transition_potentials.T
            transition_sums += forward[tokens - 1].T @ weighted_backward
    return forward * backward, transition_sums * transition_potentials


@dataclass(frozen=True)
class Crf:
    """CRF parameters: ``weights`` indexed by (neighbour offset, feature, label), ``transitions`` by (label, next label).

    The last feature indicates a position outside the sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(
        self, features: np.ndarray, neighbours: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Compute each token's emission score per label. Weights are summed once per type rather than per token."""
        type_scores = np.concatenate(
            [features @ self.weights[:, :-1], self.weights[:, -1:]], axis=1
        )
        scores = type_scores[0].take(neighbours[0], axis=0)
        for table, types in zip(type_scores[1:], neighbours[1:]):
            scores += table.take(types, axis=0)
        return scores

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return the most likely labels using Viterbi decoding."""
        emissions = self.emissions(
            sequences.features, sequences.neighbours(len(self.weights) // 2)
        )
        return viterbi(emissions, self.transitions, sequences.bounds)


def train_crf(
    sequences: Sequences,
    labels: np.ndarray,
    n_labels: int,
    radius: int,
    l2: float,
    n_steps: int,
) -> Crf:
    """Maximise the L2-regularised conditional log-likelihood of ``labels`` with full-batch Adam."""
    neighbours, (n_types, n_features) = (
        sequences.neighbours(radius),
        sequences.features.shape,
    )
    bin_indices = [
        ((types % (n_types + 1))[:, None] * n_labels + np.arange(n_labels)).ravel()
        for types in neighbours
    ]
    observed = np.eye(n_labels)[labels]
    non_initial_tokens = np.setdiff1d(np.arange(len(labels)), sequences.bounds)
    observed_transitions = (
        observed[non_initial_tokens - 1].T @ observed[non_initial_tokens]
    )

    model = Crf(
        np.zeros((2 * radius + 1, n_features + 1, n_labels)),
        np.zeros((n_labels, n_labels)),
    )
    adam_states = [
        (params, np.zeros_like(params), np.zeros_like(params))
        for params in (model.weights, model.transitions)
    ]
    for step in range(n_steps):
        emissions = model.emissions(sequences.features, neighbours)
        expected, expected_transitions = forward_backward(
            emissions, model.transitions, sequences.bounds
        )
        errors = (expected - observed).ravel()
        type_grads = np.stack(
            [
                np.bincount(bins, errors, (n_types + 1) * n_labels).reshape(
                    -1, n_labels
                )
                for bins in bin_indices
            ]
        )
        weight_grads = np.concatenate(
            [sequences.features.T @ type_grads[:, :-1], type_grads[:, -1:]], axis=1
        )
        for (params, first_moment, second_moment), loss_grad in zip(
            adam_states, (weight_grads, expected_transitions - observed_transitions)
        ):
            grad = loss_grad + l2 * params
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.1 * (grad**2 - second_moment)
            params -= (
                0.3
                * (1 - step / n_steps)
                * first_moment
                / (np.sqrt(second_moment) + 1e-9)
            )
    return Crf(model.weights.astype(np.float32), model.transitions.astype(np.float32))
