"""Logistic regression on a small sample, by Newton steps."""

from __future__ import annotations

import numpy as np


BLOCK = 500


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients, the intercept last. ``y`` may hold probabilities; the intercept isn't shrunk.

    Rows are taken in blocks, so that ``x`` can stay narrow and isn't copied as a whole.
    """
    shrink = np.full(x.shape[1] + 1, ridge)
    shrink[-1] = 1e-6
    beta = np.zeros(x.shape[1] + 1)
    for _ in range(50):
        slope, curve = -shrink * beta, np.diag(shrink)
        for i in range(0, len(x), BLOCK):
            rows = slice(i, i + BLOCK)
            part = np.column_stack([x[rows], np.ones(len(x[rows]))]).astype(float)
            p = sigmoid(part @ beta)
            slope += part.T @ (weight[rows] * (y[rows] - p))
            curve += (part * (weight[rows] * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ part
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return beta


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))
