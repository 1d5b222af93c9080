"""Calibrate classifier margins to positive-class probabilities.

Platt scaling (Platt, 1999) needs few labels, but fits poorly when some negatives score far below
the positives and others just below. Isotonic regression fits any non-decreasing curve, but needs
many labels. The two are blended, with the isotonic weight growing with the number of labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Minority-class sample size at which both curves get equal weight.
_PRIOR_SAMPLE_SIZE = 50
_NEWTON_STEPS = 100
_ROUNDING_ERROR = 1e-9


@dataclass(frozen=True)
class Calibration:
    """A weighted blend of Platt scaling and isotonic regression."""

    slope: float = 0.0
    intercept: float = 0.0
    points: Sequence[tuple[float, float]] = ((0.0, 0.5),)
    isotonic_weight: float = 0.0

    @classmethod
    def fit(cls, histogram: Sequence[tuple[float, int, int]]) -> "Calibration":
        """Fit from one (margin, example count, positive count) tuple per distinct margin.

        Labels are Laplace-smoothed, so a finite sample never yields a probability of 0 or 1. With
        no examples, every margin maps to 0.5.
        """
        if not histogram:
            return cls()
        margins, counts, positives = np.array(sorted(histogram)).T
        n_positive = positives.sum()
        n_negative = (counts - positives).sum()
        min_target = 1 / (n_negative + 2)
        max_target = 1 - 1 / (n_positive + 2)
        targets = min_target + (max_target - min_target) * (positives / counts)
        n_minority = float(min(n_positive, n_negative))
        coefs = _fit_logistic(margins, targets, counts)
        points = _fit_isotonic(margins, targets, counts)
        return cls(*coefs, points, n_minority / (n_minority + _PRIOR_SAMPLE_SIZE))

    def chances(self, margins: Sequence[float]) -> np.ndarray:
        """Return the calibrated probability for each margin."""
        logistic = _sigmoid(np.asarray(margins) * self.slope + self.intercept)
        isotonic = np.interp(margins, *zip(*self.points))
        return logistic + self.isotonic_weight * (isotonic - logistic)


def _fit_logistic(
    margins: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood logistic slope and intercept, using Newton's method."""
    features = np.column_stack([margins, np.ones_like(margins)])

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, features @ coefs) - targets * (features @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (counts * probs * (1 - probs)) @ features
        step = np.linalg.pinv(hessian) @ features.T @ (counts * (probs - targets))
        while log_loss(coefs - step) > log_loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])


def _fit_isotonic(
    margins: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> list[tuple]:
    """Pool adjacent violators (PAVA) and return each block's (margin, probability) endpoints."""
    blocks = []
    for end, target, count in zip(margins.tolist(), targets.tolist(), counts.tolist()):
        start = end
        while blocks and blocks[-1][0] > target - _ROUNDING_ERROR:
            prev_target, prev_count, start, _ = blocks.pop()
            target, count = (prev_target * prev_count + target * count) / (
                prev_count + count
            ), prev_count + count
        blocks.append((target, count, start, end))
    return sorted(
        {(margin, target) for target, _, *endpoints in blocks for margin in endpoints}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
