"""Weak supervision from noisy labelers (Dawid and Skene, 1979; Ratner et al., 2016).

A vote is 1 (positive), -1 (negative) or 0 (abstain). Both models are fitted on one row per distinct
pattern, weighted by its count, so training cost does not depend on the number of labeled spans.
"""

import numpy as np

from flagfall.llm.arrays import sigmoid

# Prior on labeler accuracy, as pseudo-counts: 17 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 17, 20

# Probability that a candidate is positive when every labeler abstains.
_UNSUPPORTED = 0.1


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability for each row of votes."""
    return np.where(
        votes.any(axis=1), sigmoid(votes @ _logit(accuracies)), _UNSUPPORTED
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 500
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation."""
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    vote_counts = counts @ (votes != 0)
    for _ in range(iterations):
        soft_labels = compute_soft_labels(votes, accuracies)
        correct_counts = (counts * soft_labels) @ (votes > 0) + (
            counts * (1 - soft_labels)
        ) @ (votes < 0)
        # Floor accuracy at 0.5: a labeler may be uninformative, but its votes are never inverted.
        accuracies = np.maximum(
            (correct_counts + _PRIOR_RIGHT) / (vote_counts + _PRIOR_VOTES), 0.5
        )
    return accuracies


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, iterations: int = 40
) -> np.ndarray:
    """Fit logistic regression to soft ``labels`` by Newton's method; return intercept and weights."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    prior = np.concatenate([[_logit(_UNSUPPORTED)], np.zeros(features.shape[1])])
    weights = np.zeros_like(prior)
    l2_penalty = 0.02 + 1e-9 * counts.sum()
    for _ in range(iterations):
        probabilities = sigmoid(design_matrix @ weights)
        gradient = design_matrix.T @ (
            counts * (probabilities - labels)
        ) + l2_penalty * (weights - prior)
        hessian = (
            design_matrix.T * counts * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        weights -= step / max(1, abs(step).max())
    return weights
