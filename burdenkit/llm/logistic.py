"""A small ridge-regularised logistic regression for models fitted on a bounded sample."""

from __future__ import annotations

import numpy as np


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method, the intercept first and unpenalised.

    A sample with a single class or no rows gives the smoothed share of ones and zero weights.
    """
    rows, width = features.shape
    weights = np.zeros(width + 1)
    weights[0] = np.log((labels.sum() + 0.5) / (rows - labels.sum() + 0.5))
    if rows == 0 or labels.min() == labels.max():
        return weights
    x = np.column_stack([np.ones(rows), features])
    penalty = np.diag([1e-6] + [ridge] * width)
    for _ in range(steps):
        p = sigmoid(x @ weights)
        change = np.linalg.solve(x.T * (p * (1 - p)) @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        # short steps keep well separated classes from overshooting
        weights += change * min(1, 5 / max(np.abs(change).max(), 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return weights
