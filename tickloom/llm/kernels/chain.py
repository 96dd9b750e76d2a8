"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

FeatureSequence = Sequence[Sequence[str]]

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.5


def compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on padded sequences (columns). Return P(label 1) per item and expected transition counts."""
    emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
    emissions = np.exp(emissions - emissions.max(axis=-1, keepdims=True))
    factors = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for t in range(1, len(scores)):
        forward[t] *= forward[t - 1] @ factors
        forward[t] /= forward[t].sum(axis=-1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(scores) - 1, 0, -1):
        active = np.flatnonzero(mask[t])
        prev_alpha = forward[t - 1, active]
        weighted_beta = emissions[t, active] * backward[t, active]
        prev_beta = weighted_beta @ factors.T
        expected += factors * (
            prev_alpha.T
            @ (weighted_beta / (prev_alpha * prev_beta).sum(axis=-1, keepdims=True))
        )
        backward[t - 1, active] = prev_beta / prev_beta.sum(axis=-1, keepdims=True)
    joint = forward * backward
    return joint[..., 1] / joint.sum(axis=-1), expected


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. Feature `weights` score label 1 against label 0, and `moves[a][b]` scores the transition a to b."""

    weights: Mapping[str, float]
    moves: Sequence[Sequence[float]] = ((0.0, 0.0), (0.0, 0.0))

    def fitted(
        self,
        sequences: Sequence[FeatureSequence],
        labels: Sequence[Sequence[bool]],
        l2_penalty: Callable[[str], float],
    ) -> Self:
        """Return a model fitted with AdaGrad to maximize the mean conditional log-likelihood.

        Each weight is regularized towards its value in this model, with a per-feature strength given by `l2_penalty`.
        """
        if not sequences:
            return self
        names = sorted(
            {
                *self.weights,
                *(name for sequence in sequences for item in sequence for name in item),
            }
        )
        name_to_id = {name: index for index, name in enumerate(names)}
        mask = np.arange(max(map(len, sequences)))[:, None] < list(map(len, sequences))
        targets = np.zeros(mask.shape, np.int64)
        targets.T[mask.T] = np.concatenate(labels)
        observed = np.bincount((2 * targets[:-1] + targets[1:])[mask[1:]], minlength=4)
        positions = np.arange(mask.size).reshape(mask.shape).T[mask.T]
        feature_positions = np.repeat(
            positions, [len(item) for sequence in sequences for item in sequence]
        )
        feature_ids = np.array(
            [
                name_to_id[name]
                for sequence in sequences
                for item in sequence
                for name in item
            ],
            np.int64,
        )

        prior = np.append([self.weights.get(name, 0.0) for name in names], self.moves)
        penalties = np.array([*map(l2_penalty, names), *[l2_penalty("move")] * 4])
        params = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-8)
        for _ in range(_TRAINING_STEPS):
            scores = np.bincount(
                feature_positions, params[feature_ids], mask.size
            ).reshape(mask.shape)
            marginals, expected = compute_marginals(
                scores, mask, params[-4:].reshape(2, 2)
            )
            errors = np.bincount(
                feature_ids,
                (marginals - targets).ravel()[feature_positions],
                len(names),
            )
            gradient = np.append(errors, expected.ravel() - observed) / len(
                positions
            ) + penalties * (params - prior)
            grad_sq_sum += gradient**2
            params -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return type(self)(
            dict(zip(names, params[:-4].tolist(), strict=True)),
            params[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, sequence: FeatureSequence) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties go to label 0."""
        scores = [
            sum([self.weights.get(name, 0.0) for name in item]) for item in sequence
        ]
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.moves
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            backpointers.append(
                (
                    best_1 + trans_10 > best_0 + trans_00,
                    best_1 + trans_11 > best_0 + trans_01,
                )
            )
            best_0, best_1 = (
                max(best_0 + trans_00, best_1 + trans_10),
                max(best_0 + trans_01, best_1 + trans_11) + score,
            )
        labels = [best_1 > best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return labels[::-1]
