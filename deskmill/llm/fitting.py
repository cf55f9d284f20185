"""Minimize smooth loss functions for small models fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 150,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Minimize ``loss_fn`` using BFGS with a backtracking line search. ``loss_fn(x)`` returns the loss and gradient."""
    x = np.asarray(x0, float)
    inv_hessian = np.eye(len(x0))
    loss, gradient = loss_fn(x)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        while (trial := loss_fn(x + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > tolerance:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := gradient_delta @ step) > 0:
            update_matrix = np.eye(len(x)) - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                update_matrix @ inv_hessian @ update_matrix.T
                + np.outer(step, step) / curvature
            )
        x, improvement, (loss, gradient) = x + step, loss - trial[0], trial
        if improvement < tolerance:
            break
    return x
