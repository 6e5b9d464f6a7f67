"""Logistic regression on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np

from formwright.llm import arrays

LEARNING_RATE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(weights[self.columns] * self.values, self.offsets)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized weights for a small number of dense features using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (predicted - labels) + ridge * weights
        hessian = (features.T * (predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_sparse_logistic(
    batches: Sequence[tuple[SparseRows, np.ndarray]],
    n_features: int,
    min_steps: int = 600,
) -> np.ndarray:
    """Fit weights for hashed features using mini-batch gradient descent on soft labels."""
    weights = np.zeros(n_features)
    n_steps = max(min_steps, 3 * len(batches))
    for step, (rows, labels) in zip(range(n_steps), cycle(batches)):
        errors = (
            (sigmoid(rows.dot(weights)) - labels) * LEARNING_RATE * (1 - step / n_steps)
        )
        np.subtract.at(
            weights,
            rows.columns,
            np.repeat(errors, np.diff(rows.offsets)) * rows.values,
        )
    return weights
