"""Platt scaling to calibrate raw classifier scores into probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_PRIOR_PRECISION = 0.1
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class Sigmoid:
    """A non-decreasing logistic function."""

    slope: float
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * scores + self.intercept)))

    def refitted(self, scores: np.ndarray, labels: np.ndarray) -> "Sigmoid":
        """Fit a new sigmoid to held-out binary labels, using this one as a weak prior.

        The prior keeps the coefficients finite when the sample is small, has only one class or is
        perfectly separable.
        """
        features = np.column_stack([scores, np.ones(len(scores))])
        prior = np.array([self.slope, self.intercept], np.float64)
        weights = prior.copy()
        for _ in range(_NEWTON_STEPS):
            probabilities = Sigmoid(*weights)(scores)
            gradient = features.T @ (probabilities - labels) + _PRIOR_PRECISION * (
                weights - prior
            )
            hessian = (features.T * (probabilities * (1 - probabilities))) @ features
            step = np.linalg.solve(hessian + _PRIOR_PRECISION * np.eye(2), gradient)
            weights -= 0.5 * step / max(1.0, np.abs(step).max())
        return Sigmoid(max(float(weights[0]), 0.0), float(weights[1]))
