"""Probability calibration of raw scores, and decision threshold selection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: Sequence[float], stiffness: float
) -> np.ndarray:
    """Fit logistic regression by Newton's method, with an L2 penalty of strength ``stiffness`` centred on ``prior``.

    Regularization keeps the weights finite when the classes are separable, and stable on small samples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return np.sum(
            np.logaddexp(0, logits) - labels * logits
        ) + stiffness / 2 * np.sum((weights - prior) ** 2)

    weights = np.array(prior, float)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + stiffness * (weights - prior)
        hessian = (features.T * (probs * (1 - probs))) @ features + stiffness * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def threshold_for_recall(positive_scores: np.ndarray, recall: float) -> float | None:
    """Return the highest threshold with expected recall of at least ``recall``, or None if there are too few positives.

    A new positive's rank among n held-out positives is uniformly distributed, so it scores below
    the k-th lowest with probability k / (n + 1).
    """
    rank = int(round((1 - recall) * (len(positive_scores) + 1), 9))
    return float(np.sort(positive_scores)[rank - 1]) if rank >= 1 else None
