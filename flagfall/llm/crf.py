"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flagfall.llm.optimize import minimize

# Training splits chains into subchains of this length so that they can be processed as one batch.
_SUBCHAIN_LENGTH = 32


@dataclass(frozen=True)
class LinearChainCrf:
    """``weights`` score label 1 against label 0; ``transitions[a, b]`` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels by Viterbi decoding. ``features`` has one row per step."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        scores = (features @ self.weights).tolist()
        if not scores:
            return []
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] > to_0[0], to_1[1] > to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        labels = [best_1 > best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def compute_expected_counts(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-step marginals of label 1 and expected transition counts by forward-backward.

    ``scores`` has one row per step and one column per chain, padded where ``mask`` is false.
    """
    emissions = np.stack([np.zeros_like(scores), scores], axis=-1)
    log_potentials = (transitions + emissions[1:, :, None, :]) * mask[1:, :, None, None]
    forward = emissions.copy()
    backward = np.zeros_like(emissions)
    for step, log_potential in enumerate(log_potentials):
        forward[step + 1] = np.logaddexp(
            *(forward[step, :, :, None] + log_potential).swapaxes(0, 1)
        )
    for step in reversed(range(len(log_potentials))):
        backward[step] = np.logaddexp(
            *(log_potentials[step] + backward[step + 1, :, None, :]).T
        ).T
    log_z = np.logaddexp(*forward[-1].T)
    pair_log_probs = (
        forward[:-1, :, :, None]
        + log_potentials
        + backward[1:, :, None, :]
        - log_z[:, None, None]
    )
    return np.exp((forward + backward)[..., 1] - log_z), np.exp(
        pair_log_probs[mask[1:]]
    ).sum(axis=0)


def fit_crf(
    chains: Sequence[tuple[np.ndarray, np.ndarray]],
    prior: LinearChainCrf,
    l2_penalty: float,
) -> LinearChainCrf:
    """Fit a MAP estimate to ``chains`` of features and labels, with a Gaussian prior at ``prior``.

    Returns ``prior`` unchanged if there is no training data.
    """
    lengths = [
        min(_SUBCHAIN_LENGTH, remaining)
        for _, labels in chains
        for remaining in range(len(labels), 0, -_SUBCHAIN_LENGTH)
    ]
    if not lengths:
        return prior
    features, labels = (np.concatenate(arrays) for arrays in zip(*chains))
    mask = np.arange(_SUBCHAIN_LENGTH) < np.array(lengths)[:, None]
    padded = np.zeros(mask.shape, int)
    padded[mask] = labels
    observed_counts = np.bincount(
        (2 * padded[:, :-1] + padded[:, 1:])[mask[:, 1:]], minlength=4
    )

    def build_model(parameters: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        model = build_model(parameters)
        scores = np.zeros(mask.shape)
        scores[mask] = features @ model.weights
        marginals, expected_counts = compute_expected_counts(
            scores.T, mask.T, model.transitions
        )
        return np.concatenate(
            [
                (marginals.T[mask] - labels) @ features,
                expected_counts.ravel() - observed_counts,
            ]
        )

    initial_parameters = np.concatenate([prior.weights, prior.transitions.ravel()])
    return build_model(
        minimize(compute_gradient, initial_parameters, l2_penalty, steps=80)
    )
