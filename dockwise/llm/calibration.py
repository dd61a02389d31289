"""Convert per-word log-likelihood ratios to probabilities with Platt scaling (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

# Ratios beyond roughly this scale are compressed logarithmically. Otherwise the many easy examples
# far from the decision boundary would flatten the curve and shift the boundary into ambiguous ones.
_ARCSINH_SCALE = 0.01


@dataclass(frozen=True)
class CalibrationCurve:
    """A logistic curve defined by the slope and intercept of the log-odds."""

    weights: np.ndarray

    def log_odds(self, ratios: np.ndarray) -> np.ndarray:
        """Return the log-odds for each ratio."""
        return _build_design_matrix(ratios) @ self.weights

    def chances(self, ratios: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each ratio."""
        return np.exp(-np.logaddexp(0, -self.log_odds(ratios)))


def _build_design_matrix(ratios: np.ndarray) -> np.ndarray:
    return np.column_stack([np.arcsinh(ratios / _ARCSINH_SCALE), np.ones(len(ratios))])


def fit_curve(
    ratios: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> CalibrationCurve:
    """Minimise the logistic loss using Newton's method with a backtracking line search.

    Targets must be strictly between 0 and 1, which keeps the slope finite for separable classes.
    """

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = CalibrationCurve(weights).log_odds(ratios)
        return counts @ (np.logaddexp(0, log_odds) - targets * log_odds)

    design_matrix, weights = _build_design_matrix(ratios), np.zeros(2)
    while True:
        probabilities = CalibrationCurve(weights).chances(ratios)
        hessian = (
            design_matrix.T * counts * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = (
            np.linalg.pinv(hessian)
            @ design_matrix.T
            @ (counts * (targets - probabilities))
        )
        while compute_loss(weights + step) > compute_loss(weights):
            step /= 2
        if compute_loss(weights + step) >= compute_loss(weights) * (1 - 1e-12):
            return CalibrationCurve(weights + step)
        weights += step
