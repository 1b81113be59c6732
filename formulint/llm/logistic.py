"""Logistic regression on a small table of counts that Spark has already aggregated."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def probability(logit: Column) -> Column:
    """Apply the sigmoid function to a Spark column."""
    return 0.5 + 0.5 * tanh(0.5 * logit)


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with the damped Newton method.

    Each row represents ``counts`` observations, of which the fraction ``targets`` is positive.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + ridge * weights
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        while not loss(weights - step) < loss(weights):
            step /= 2
            if not np.abs(step).max() > 1e-9:
                return weights
        weights = weights - step
