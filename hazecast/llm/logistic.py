"""Logistic loss minimization for a design matrix of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-12


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def minimize_logistic_loss(
    design_matrix: np.ndarray, l2_penalty: float, counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the weights ``w`` that minimize ``mean(log(1 + exp(-design_matrix @ w))) + l2_penalty / 2 * w @ w``.

    Rows are weighted by ``counts``, if given. Returns zero weights if there are no rows. Uses Newton's method,
    halving each step until it no longer increases the loss.
    """
    sample_weights = (
        np.ones(len(design_matrix)) if counts is None else counts.astype(np.float64)
    )
    sample_weights /= max(sample_weights.sum(), 1)

    def compute_loss(weights: np.ndarray) -> float:
        return (
            sample_weights @ np.logaddexp(0, -design_matrix @ weights)
            + l2_penalty / 2 * weights @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    for _ in range(_MAX_ITERATIONS):
        error_prob = np.exp(-np.logaddexp(0, design_matrix @ weights))
        gradient = l2_penalty * weights - design_matrix.T @ (
            sample_weights * error_prob
        )
        hessian = (
            design_matrix.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ design_matrix + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if step @ gradient < _TOLERANCE:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights
