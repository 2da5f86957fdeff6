"""Probability calibration using logistic regression on count-weighted rows."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# With no data, the curve is constant at this logit. Regularization toward this prior has less
# influence than a single training row.
DEFAULT_LOGIT = -4.0
DEFAULT_REGULARIZATION = 0.05
NEWTON_STEPS = 50


class CalibrationCurve(NamedTuple):
    """Logistic regression weights (intercept, then one per feature) and their training log loss."""

    weights: np.ndarray
    loss: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
    ) -> CalibrationCurve:
        """Fit the curve with Newton's method, weighting row `i` of `features` by `counts[i]`."""
        design = np.insert(features, 0, 1.0, axis=1)
        identity = np.eye(design.shape[1])
        weights = np.zeros(len(identity))
        prior = DEFAULT_LOGIT * identity[0]
        for _ in range(NEWTON_STEPS):
            probs = _logistic(design @ weights)
            gradient = design.T @ (
                counts * (probs - labels)
            ) + DEFAULT_REGULARIZATION * (weights - prior)
            hessian = (
                design.T * counts * probs * (1 - probs)
            ) @ design + DEFAULT_REGULARIZATION * identity
            step = np.linalg.solve(hessian, gradient)
            weights -= step / max(1.0, np.abs(step).max())
        margins = np.where(labels, 1, -1) * (design @ weights)
        return cls(weights, float(counts @ np.logaddexp(0, -margins)))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return _logistic(self.weights[0] + features @ self.weights[1:])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
