"""AdaGrad optimiser for small linear models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    prior: np.ndarray,
    l2_penalty: float | np.ndarray,
    steps: int = 150,
    learning_rate: float = 0.5,
) -> np.ndarray:
    """Minimise a convex loss using AdaGrad, with L2 regularisation towards ``prior``."""
    weights = prior.astype(float)
    sum_squared_grads = np.full(prior.shape, 1e-8)
    for _ in range(steps):
        grad = gradient_fn(weights) + l2_penalty * (weights - prior)
        sum_squared_grads += grad**2
        weights -= learning_rate * grad / np.sqrt(sum_squared_grads)
    return weights
