"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised across sequences.

Label 0 is the background label, which also serves as the start and end state of every sequence. Each token has one
feature per template, so a batch is a matrix of feature IDs with one row per template, plus the sequence offsets.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

BACKGROUND_LABEL = 0

_EPOCHS = 80
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.1

# Without clipping, the large initial gradients of frequent features would shrink their later AdaGrad steps to near zero.
_MAX_GRADIENT = 5.0


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission scores `weights[feature, label]` and transition scores `transitions[label, next_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        return sum(self.weights.take(template, axis=0) for template in features)

    def decode(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels for each sequence.

        If a token's emission score favours the background by more than its two transitions can offset, the best path
        must label it as background. Viterbi therefore runs only on the spans between such tokens and is still exact.
        """
        scores = self.emissions(features)
        two_step_scores = self.transitions[:, :, None] + self.transitions[None, :, :]
        max_transition_gain = (
            two_step_scores - two_step_scores[:, [BACKGROUND_LABEL], :]
        ).max(axis=(0, 2))
        is_candidate = np.zeros(len(scores), bool)
        for label in range(1, len(max_transition_gain)):
            is_candidate |= (
                scores[:, label] + max_transition_gain[label]
                >= scores[:, BACKGROUND_LABEL]
            )
        candidates = np.flatnonzero(is_candidate)
        is_span_start = (np.diff(candidates, prepend=-2) > 1) | np.isin(
            candidates, offsets
        )
        labels = np.full(len(scores), BACKGROUND_LABEL, np.int8)
        labels[candidates] = self._viterbi(
            scores[candidates],
            np.append(np.flatnonzero(is_span_start), len(candidates)),
        )
        return labels

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.emissions(features)
        exp_transitions = np.exp(self.transitions)
        steps = _indices_by_timestep(offsets)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        forward = np.tile(
            np.eye(len(exp_transitions))[BACKGROUND_LABEL], (len(scores), 1)
        )
        for indices in steps[1:]:
            forward[indices] = _normalise_rows(
                forward[indices - 1] @ exp_transitions * potentials[indices - 1]
            )
        backward = potentials * exp_transitions[:, BACKGROUND_LABEL]
        for indices in reversed(steps[1:]):
            backward[indices - 1] = _normalise_rows(
                backward[indices] @ exp_transitions.T * potentials[indices - 1]
            )
        backward /= (forward @ exp_transitions * backward).sum(axis=1, keepdims=True)
        marginals = forward @ exp_transitions * backward
        transition_counts = forward.T @ backward * exp_transitions
        transition_counts[:, BACKGROUND_LABEL] += marginals[
            _last_token_indices(offsets)
        ].sum(axis=0)
        return marginals, transition_counts

    def _viterbi(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        steps = _indices_by_timestep(offsets)[1:]
        best_scores = scores + self.transitions[BACKGROUND_LABEL]
        backpointers = np.zeros(scores.shape, np.int8)
        for indices in steps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices], best_scores[indices] = (
                path_scores.argmax(axis=1),
                path_scores.max(axis=1) + scores[indices],
            )
        labels = (best_scores + self.transitions[:, BACKGROUND_LABEL]).argmax(axis=1)
        for indices in reversed(steps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    feature_count: int,
    label_count: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch AdaGrad."""
    model = LinearChainCRF(
        np.zeros((feature_count, label_count)), np.zeros((label_count, label_count))
    )
    padded_labels = np.insert(labels, np.unique(offsets), BACKGROUND_LABEL)
    one_hot_labels = np.eye(label_count)[labels]
    observed_transitions = np.zeros_like(model.transitions)
    np.add.at(observed_transitions, (padded_labels[:-1], padded_labels[1:]), 1)
    parameters = model.weights, model.transitions
    accumulators = [np.full_like(param, 1e-8) for param in parameters]
    for _ in range(_EPOCHS):
        marginals, expected_transitions = model.expectations(features, offsets)
        errors = np.ascontiguousarray((one_hot_labels - marginals).T)
        weight_grads = [
            sum(np.bincount(template, error, feature_count) for template in features)
            for error in errors
        ]
        gradients = (
            np.stack(weight_grads, axis=1),
            observed_transitions - expected_transitions,
        )
        for param, gradient, accumulator in zip(parameters, gradients, accumulators):
            gradient = (
                gradient.clip(-_MAX_GRADIENT, _MAX_GRADIENT) - _L2_PENALTY * param
            )
            accumulator += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return LinearChainCRF(model.weights.astype(np.float32), model.transitions)


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every sequence, then the second, and so on."""
    indices = offsets[:-1]
    ends = offsets[1:]
    steps = []
    while (active := indices < ends).any():
        steps.append(indices[active])
        indices, ends = indices[active] + 1, ends[active]
    return steps


def _last_token_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[1:][np.diff(offsets) > 0] - 1


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
