"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

Cyclic gradient boosting fits a shallow tree to one feature at a time. A tree over one binned
feature is a lookup table, and so is the sum of that feature's trees. The feature pairs that best
explain the residuals are then boosted the same way into two-dimensional lookup tables.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from flagfall.llm.arrays import sigmoid

# Bins per feature for main effects and for pairwise interactions, respectively.
FINE_BINS, COARSE_BINS = 64, 16

# L2 regularization added to each leaf's Hessian. Shrinks leaves with little support towards zero.
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: list[Term]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each sample."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(samples))
        return sigmoid(logits)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges with equal-width edges, which give a rare outlying class its own bins."""
    quantiles = np.linspace(0, 1, num_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, quantiles), values.min() + quantiles * np.ptp(values)
    )


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(feature_edges) + 1 for feature_edges in term_edges]),
    )


def _build_gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> np.ndarray:
    """Sum the log loss's negative gradient and its Hessian per cell, stacked on the last axis."""
    probs = sigmoid(logits)
    sums = [
        np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
        for weights in (labels - probs, probs * (1 - probs))
    ]
    return np.stack(sums, axis=-1)


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + _L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _leaf_value(sums)


def _compute_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the combined gain of both leaves for a split after each bin of the last feature."""
    left_sums = histogram.cumsum(axis=-2)
    return _leaf_gain(left_sums) + _leaf_gain(left_sums[..., -1:, :] - left_sums)


def _find_best_split(gains: np.ndarray) -> int:
    """Return the bin count left of the best split. Ties go to the middle split to maximize margin."""
    best_indices = np.flatnonzero(gains == gains.max())
    return best_indices[len(best_indices) // 2] + 1


def _fit_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    if depth == 0 or len(histogram) < 2:
        return np.full(len(histogram), _leaf_value(histogram.sum(axis=0)))
    children = np.split(histogram, [_find_best_split(_compute_split_gains(histogram))])
    return np.concatenate([_fit_tree(child, depth - 1) for child in children])


def _fit_quadrant_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the gain and values of the best tree that splits on one feature, then on the other."""
    left_sums = histogram.cumsum(axis=0)
    gains = _compute_split_gains(left_sums).max(axis=1) + _compute_split_gains(
        left_sums[-1] - left_sums
    ).max(axis=1)
    children = np.split(histogram, [_find_best_split(gains)])
    values = [
        np.tile(_fit_tree(child.sum(axis=0), depth=1), (len(child), 1))
        for child in children
    ]
    return gains.max(), np.concatenate(values)


def _fit_interaction_tree(histogram: np.ndarray) -> np.ndarray:
    (gain, values), (swapped_gain, swapped_values) = map(
        _fit_quadrant_tree, (histogram, histogram.swapaxes(0, 1))
    )
    return values if gain >= swapped_gain else swapped_values.T


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    max_interactions: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit a binary classifier to 0/1 ``labels``. With no samples, the model always predicts 0.5."""
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, [])
    logits = np.full(len(labels), intercept)

    def boost(
        terms: list[Term], fit_fn: Callable[[np.ndarray], np.ndarray]
    ) -> list[Term]:
        for term, cells in [(term, term.cells(samples)) for term in terms] * num_rounds:
            step = learning_rate * fit_fn(
                _build_gradient_histogram(term, cells, labels, logits)
            )
            term.table[...] += step
            logits[:] += step.take(cells)
        return terms

    def score_interaction(term: Term) -> float:
        return _fit_quadrant_tree(
            _build_gradient_histogram(term, term.cells(samples), labels, logits)
        )[0]

    features = range(samples.shape[1])
    fine_edges = [_compute_bin_edges(values, FINE_BINS) for values in samples.T]
    main_effects = boost(
        [_init_term((feature,), fine_edges) for feature in features], _fit_tree
    )
    coarse_edges = [_compute_bin_edges(values, COARSE_BINS) for values in samples.T]
    candidates = [_init_term(pair, coarse_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=score_interaction, reverse=True)[
        :max_interactions
    ]
    return AdditiveModel(
        intercept, main_effects + boost(interactions, _fit_interaction_tree)
    )
