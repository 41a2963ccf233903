"""A small logistic regression for dense features of bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2, steps: int = 25) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method; without both labels, a constant rate."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    if not len(labels):
        return weights
    rate = (labels.sum() + 1) / (len(labels) + 2)
    weights[-1] = np.log(rate / (1 - rate))
    ridge = np.eye(x.shape[1]) * penalty * len(labels) / 100 + np.eye(x.shape[1]) * 1e-6
    if 0 < labels.sum() < len(labels):
        for _ in range(steps):
            p = sigmoid(x @ weights)
            gradient = x.T @ (labels - p) - ridge @ weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, gradient)
            weights += step * min(1, 5 / max(np.abs(step).max(), 1e-9))
            if np.abs(step).max() < 1e-4:
                break
    return weights


def logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]
