"""Numerical helpers for the small linear models, which are fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
) -> np.ndarray:
    """Minimize an objective with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = initial_weights.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = grad_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        weights -= (
            rate * (1 - (step - 1) / steps) * first_moment / (1 - 0.9**step) / scale
        )
    return weights
