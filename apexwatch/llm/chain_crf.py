"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np

from apexwatch.llm.learning import minimize_adam

# Training is vectorized across sequences at each position, so longer sequences are split into chunks of this length.
_MAX_CHUNK_LENGTH = 128

Example = tuple[Sequence[Sequence[str]], Sequence[bool]]


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: feature weights for the True label, and scores indexed as ``transitions[label][next_label]``."""

    weights: dict[str, float]
    transitions: list[list[float]]

    def decode(self, sequence: Sequence[Sequence[str]]) -> list[bool]:
        """Return the most likely labels for a sequence of feature lists, using the Viterbi algorithm."""
        (t00, t01), (t10, t11) = self.transitions
        emissions = [
            sum(self.weights.get(name, 0.0) for name in features)
            for features in sequence
        ]
        if not emissions:
            return []
        score0 = 0.0
        score1 = emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            backpointers.append(
                (score1 + t10 > score0 + t00, score1 + t11 > score0 + t01)
            )
            score0, score1 = (
                max(score0 + t00, score1 + t10),
                max(score0 + t01, score1 + t11) + emission,
            )
        labels = [score1 > score0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[Example], l2_penalty: float = 1.0, steps: int = 120
) -> ChainCrf:
    """Fit a CRF by maximizing L2-regularized conditional log-likelihood. With no examples, it always predicts False."""
    chunks = [
        chunk
        for example in examples
        for chunk in batched(zip(*example, strict=True), _MAX_CHUNK_LENGTH)
    ]
    if not chunks:
        return ChainCrf({}, [[0.0, 0.0], [0.0, 0.0]])
    items = [item for chunk in chunks for item in chunk]
    vocabulary = {
        name: index
        for index, name in enumerate(
            sorted({name for names, _ in items for name in names})
        )
    }
    feature_ids = np.array([vocabulary[name] for names, _ in items for name in names])
    item_ids = np.repeat(np.arange(len(items)), [len(names) for names, _ in items])
    labels = np.array([label for _, label in items], float)
    positions = np.concatenate([np.arange(len(chunk)) for chunk in chunks])
    indices_by_position = [
        np.flatnonzero(positions == position)
        for position in range(1, positions.max() + 1)
    ]
    observed_counts = np.zeros((2, 2))
    for chunk in chunks:
        for (_, label), (_, next_label) in pairwise(chunk):
            observed_counts[int(label), int(next_label)] += 1

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        emissions = np.bincount(item_ids, parameters[feature_ids], len(items))
        marginals, expected_counts = forward_backward(
            emissions, parameters[-4:].reshape(2, 2), indices_by_position
        )
        feature_gradient = np.bincount(
            feature_ids, (marginals - labels)[item_ids], len(vocabulary)
        )
        return (
            np.r_[feature_gradient, (expected_counts - observed_counts).ravel()]
            + l2_penalty * parameters
        )

    fitted = minimize_adam(
        compute_gradient, np.zeros(len(vocabulary) + 4), steps, rate=0.2
    )
    return ChainCrf(
        dict(zip(vocabulary, fitted[:-4].tolist(), strict=True)),
        fitted[-4:].reshape(2, 2).tolist(),
    )


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    indices_by_position: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each item's marginal probability of True and the expected transition counts using forward-backward.

    Sequences are concatenated. ``indices_by_position`` groups item indices by their position within a sequence,
    starting from the second position.
    """
    unary = np.column_stack([np.zeros(len(emissions)), emissions])
    forward = unary.copy()
    backward = np.zeros_like(unary)
    for idx in indices_by_position:
        forward[idx] += np.logaddexp.reduce(
            forward[idx - 1, :, None] + transitions, axis=1
        )
    for idx in reversed(indices_by_position):
        backward[idx - 1] = np.logaddexp.reduce(
            transitions + (unary[idx] + backward[idx])[:, None, :], axis=2
        )
    log_partition = np.logaddexp.reduce(forward + backward, axis=1)
    next_idx = np.concatenate([np.empty(0, int), *indices_by_position])
    suffix_scores = unary[next_idx] + backward[next_idx] - log_partition[next_idx, None]
    pair_marginals = np.exp(
        forward[next_idx - 1, :, None] + transitions + suffix_scores[:, None, :]
    )
    return np.exp(forward[:, 1] + backward[:, 1] - log_partition), pair_marginals.sum(
        axis=0
    )
