"""Logistic regression on hashed sparse features, fitted on a bounded sample."""

from __future__ import annotations

import numpy as np

FEATURE_BITS = 20
#: A feature counts if so many documents of the sample have it.
LEAST_SEEN = 5


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def tally(features: np.ndarray, rows: np.ndarray | None = None, target: np.ndarray | None = None) -> np.ndarray:
    """How many documents have each feature, or the sum of their targets; in steps, to spare memory."""
    total = np.zeros(1 << FEATURE_BITS)
    for first in range(0, len(features), 1 << 19):
        part = slice(first, first + (1 << 19))
        total += np.bincount(features[part], None if rows is None else target[rows[part]], minlength=len(total))
    return total


def telling(rows: np.ndarray, features: np.ndarray, target: np.ndarray, score: float) -> np.ndarray:
    """Features whose documents differ from the average target by ``score`` standard errors."""
    seen, hits = tally(features), tally(features, rows, target)
    mean = target.mean() if len(target) else 0.0
    spread = np.sqrt(np.maximum(seen * mean * (1 - mean), 1e-9))
    return np.flatnonzero((seen >= LEAST_SEEN) & (np.abs(hits - seen * mean) >= score * spread))


class Logistic:
    """Weights of chosen features, of dense inputs and a constant."""

    def __init__(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, dense: np.ndarray,
                 target: np.ndarray, chosen: np.ndarray, penalty: float = 1e-3, steps: int = 300):
        """Fit to targets from 0 to 1 by gradient steps; without rows, or with one class, the constant tells all."""
        self.chosen = chosen
        known = self._known(features)
        rows, values, count = rows[known], values[known], len(target)
        at = np.searchsorted(chosen, features[known])
        mean = (target.sum() + 0.5) / (count + 1)
        theta = np.zeros(len(chosen) + dense.shape[1] + 1)
        theta[-1] = np.log(mean / (1 - mean))
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1 if count and 0 < target.mean() < 1 else 1):
            score = np.bincount(rows, theta[at] * values, minlength=count) + dense @ theta[len(chosen):-1] + theta[-1]
            error = (sigmoid(score) - target) / count
            slope = np.concatenate([np.bincount(at, error[rows] * values, minlength=len(chosen)), dense.T @ error, [error.sum()]])
            slope[:-1] += penalty * theta[:-1] / max(1, count) ** 0.5
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
            theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
        self.weights, self.dense, self.constant = theta[:len(chosen)], theta[len(chosen):-1], theta[-1]

    def _known(self, features: np.ndarray) -> np.ndarray:
        table = np.zeros(1 << FEATURE_BITS, bool)
        table[self.chosen] = True
        return table[features]

    def predict(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probability for each row of ``dense``."""
        score = dense @ self.dense + self.constant
        if len(self.chosen):
            known = self._known(features)
            at = np.searchsorted(self.chosen, features[known])
            score = score + np.bincount(rows[known], self.weights[at] * values[known], minlength=len(dense))
        return sigmoid(score)
