"""Logistic regression on a bounded sample, for small classifiers and for calibrating scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 1e-6


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds of the positive class."""

    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row. Results are bitwise identical regardless of how rows are batched."""
        return (features * self.weights).sum(axis=1) + self.bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.margins(features))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float | np.ndarray = 1.0
) -> LogisticModel:
    """Fit a model using Newton's method, with a scalar or per-feature L2 ``penalty`` on the standardised features.

    Labels are smoothed as in Platt (1999), so the weights stay finite for separable classes, a single class or
    empty input. With a single class the model predicts the smoothed positive rate; with empty input it predicts 0.5.
    """
    if not len(labels):
        return LogisticModel(np.zeros(features.shape[1]), 0.0)
    features = features.astype(float)
    num_positives = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    mean = features.mean(axis=0)
    std = features.std(axis=0)
    std[std < _CONVERGENCE_TOLERANCE] = 1
    design_matrix = np.column_stack(((features - mean) / std, np.ones(len(labels))))
    l2_penalties = np.append(
        np.broadcast_to(penalty, len(mean)), _CONVERGENCE_TOLERANCE
    )

    def compute_loss(weights: np.ndarray) -> float:
        margins = design_matrix @ weights
        return (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + l2_penalties @ weights**2 / 2
        )

    weights = np.zeros(len(l2_penalties))
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + np.diag(
            l2_penalties
        )
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + l2_penalties * weights
        )
        current_loss = compute_loss(weights)
        while (
            compute_loss(weights - step) > current_loss
            and np.abs(step).max() > _CONVERGENCE_TOLERANCE
        ):
            step /= 2
        weights -= step
        if np.abs(step).max() <= _CONVERGENCE_TOLERANCE:
            break
    coefficients = weights[:-1] / std
    return LogisticModel(coefficients, float(weights[-1] - coefficients @ mean))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> LogisticModel:
    """Fit a model that maps score columns to a probability that is monotonically non-decreasing in each score.

    With very few labels, a score can get a spurious negative weight. Such scores are zeroed and the model is refitted.
    """
    active_mask = np.ones(scores.shape[1], bool)
    while ((model := fit_logistic(scores * active_mask, labels)).weights < 0).any():
        active_mask &= model.weights >= 0
    return model
