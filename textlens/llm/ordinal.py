"""Cumulative-link ordinal regression (McCullagh, 1980) on binary features.

All classes share one weight per feature. The probability that a row's label exceeds `k` is the
sigmoid of its summed weights minus the `k`th threshold, where the thresholds are increasing.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

from textlens.llm.common.arrays import offsets_to_row_indices

MAX_ITERATIONS = 300
TOLERANCE = 1e-8
LBFGS_HISTORY_SIZE = 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `objective` must return its value and gradient."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    value, gradient = objective(params)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(MAX_ITERATIONS):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction * scale
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        new_value, new_gradient = objective(params + direction)
        while not new_value <= value + 1e-4 * (gradient @ direction):
            direction = direction / 2
            new_value, new_gradient = objective(params + direction)
        params = params + direction
        grad_diff = new_gradient - gradient
        if value - new_value <= TOLERANCE * max(value, 1):
            break
        if direction @ grad_diff > 0:
            history.append((direction, grad_diff))
            scale = direction @ grad_diff / (grad_diff @ grad_diff)
        value, gradient = new_value, new_gradient
    return params


def fit_cumulative_link(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    n_features: int,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with L2 regularization on the weights.

    Args:
        features: Flattened feature indices of all rows, delimited by `offsets`.
        offsets: Start offset of each row's features, followed by the end offset of the last row.
        labels: Ordinal label per row, numbered consecutively from 0. Needs at least two classes.
        n_features: Number of weights.
        penalty: Regularization strength, applied to half the sum of squared weights.
    """
    rows = offsets_to_row_indices(offsets)
    n_classes = labels.max() + 1

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Build ordered thresholds from an unconstrained first value and positive increments."""
        return np.cumsum(
            [params[n_features], *np.logaddexp(0, params[n_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        bounds = np.r_[-np.inf, compute_thresholds(params), np.inf]
        margins = np.bincount(rows, weights[features], len(labels))
        upper = bounds[labels + 1] - margins
        lower = bounds[labels] - margins
        gap = np.maximum(-np.expm1(lower - upper), 1e-300)
        loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)
        grad_upper = sigmoid(upper) - 1 / gap
        grad_lower = 1 / gap - sigmoid(-lower)

        grad_weights = np.bincount(
            features, -(grad_upper + grad_lower)[rows], n_features
        )
        grad_thresholds = (
            np.bincount(labels, grad_upper)[:-1] + np.bincount(labels, grad_lower)[1:]
        )
        grad_increments = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1, sigmoid(params[n_features + 1 :])]
        )
        gradient = np.r_[grad_weights + penalty * weights, grad_increments]
        return loss.sum() + penalty * (weights @ weights) / 2, gradient

    fitted_params = minimize(objective, np.zeros(n_features + n_classes - 1))
    return fitted_params[:n_features], compute_thresholds(fitted_params)
