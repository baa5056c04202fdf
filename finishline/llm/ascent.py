"""Gradient ascent for fitting small classifiers on size-limited samples."""

from collections.abc import Callable

import numpy as np


def maximise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    first_rate: float,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Maximise an objective with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly from ``first_rate`` to 0. Parameters are clipped to the
    lower bound ``lowest`` after each step.
    """
    params = initial_params
    momentum = 0.0
    second_moment = 0.0
    for step in range(steps):
        gradient = gradient_fn(params)
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        lr = first_rate * (1 - step / steps)
        params = np.maximum(
            params + lr * momentum / (np.sqrt(second_moment) + 1e-8), lowest
        )
    return params
