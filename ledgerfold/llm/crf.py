"""A linear-chain conditional random field (CRF) with binary labels."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_TRAINING_STEPS = 200
_LEARNING_RATE = 1.0
_MOMENTUM = 0.9


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary linear-chain CRF.

    ``weights`` are the emission weights for label 1 relative to label 0. ``transitions[a, b]`` is the score for a
    transition from label a to label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1e-4
    ) -> LinearChainCRF:
        """Maximise the L2-regularised conditional likelihood of equal-length sequences.

        ``features`` is indexed by sequence, position and feature, and ``labels`` by sequence and position. With no
        training data, all parameters are 0.
        """
        parameters = np.zeros(features.shape[2] + 4)
        model = cls(parameters[:-4], parameters[-4:].reshape(2, 2))
        observed_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        velocity = np.zeros_like(parameters)
        for _ in range(_TRAINING_STEPS if labels.size else 0):
            probs, expected_counts = model.marginals(features)
            gradient = np.concatenate(
                [
                    np.tensordot(labels - probs, features),
                    observed_counts - expected_counts.ravel(),
                ]
            )
            velocity = (
                _MOMENTUM * velocity + gradient / labels.size - l2_penalty * parameters
            )
            parameters += _LEARNING_RATE * velocity
        return model

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each position's probability of label 1 and the expected transition counts using forward-backward."""
        odds = np.exp(np.clip(features @ self.weights, -50, 50)).T
        emissions = np.stack([np.ones_like(odds), odds], axis=2)
        transition_factors = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for step in range(1, len(odds)):
            forward[step] = _normalize(
                forward[step - 1] @ transition_factors * emissions[step]
            )
            backward[-step - 1] = _normalize(
                backward[-step] * emissions[-step] @ transition_factors.T
            )
        suffix = (backward * emissions)[1:]
        prefix = forward[:-1] / (forward[:-1] @ transition_factors * suffix).sum(
            axis=2, keepdims=True
        )
        return (
            _normalize(forward * backward)[..., 1].T,
            prefix.reshape(-1, 2).T @ suffix.reshape(-1, 2) * transition_factors,
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the most likely labels of concatenated sequences split at ``offsets``. Ties go to label 1."""
        emissions = (features @ self.weights).tolist()
        labels = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            best_0 = 0.0
            best_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                backpointers.append(
                    (
                        best_1 + trans_10 >= best_0 + trans_00,
                        best_1 + trans_11 >= best_0 + trans_01,
                    )
                )
                best_0, best_1 = (
                    max(best_0 + trans_00, best_1 + trans_10),
                    max(best_0 + trans_01, best_1 + trans_11) + emission,
                )
            path = [best_1 >= best_0]
            for previous_labels in reversed(backpointers):
                path.append(previous_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)


def _normalize(scores: np.ndarray) -> np.ndarray:
    return scores / (scores[..., :1] + scores[..., 1:])
