"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector maps each row to a latent score, and ascending thresholds divide the score range into grades:
``P(grade > k) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass

import numpy as np

STEPS, WARM_UP_STEPS = 400, 30
STEP_SIZE = 1.0
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
MOMENTUM, SCALE_MEMORY = 0.9, 0.99
MIN_THRESHOLD_GAP = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return ``P(grade >= k)`` for each row and each k from zero to the number of grades, inclusive."""
        margins = features.times(self.weights)[:, None] - np.concatenate(
            [[-np.inf], self.thresholds, [np.inf]]
        )
        return np.exp(-np.logaddexp(0, -margins))

    def probabilities(self, features: SparseRows) -> np.ndarray:
        """Return the probability of each grade for each row."""
        return -np.diff(self.exceedance(features), axis=1)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, lasso: float, ridge: float
) -> OrdinalModel:
    """Fit by penalized maximum likelihood. ``grades`` must include every integer from zero to its maximum.

    Weights are constrained to be non-negative: features are evidence for a higher grade and must not cancel each other.
    """
    n_weights = features.shape[1]
    n_thresholds = int(grades.max(initial=0))
    grade_counts = np.bincount(grades, minlength=1)
    cumulative_counts = np.cumsum(grade_counts)[:-1]
    parameters = np.concatenate(
        [
            np.zeros(n_weights),
            np.log(cumulative_counts / (len(grades) - cumulative_counts)),
        ]
    )
    model = OrdinalModel(parameters[:n_weights], parameters[n_weights:])
    gaps = MIN_THRESHOLD_GAP * np.arange(n_thresholds)
    first_moment = np.zeros(len(parameters))
    second_moment = np.zeros(len(parameters))
    for step in range(1, STEPS + 1):
        gradient = loss_gradient(model, features, grades)
        gradient[:n_weights] += lasso + ridge * model.weights
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SCALE_MEMORY) * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - SCALE_MEMORY**step)) + 1e-12)
        )
        parameters -= STEP_SIZE * min(step / WARM_UP_STEPS, 1 - step / STEPS) * update
        model.weights.clip(0, out=model.weights)
        model.thresholds[:] = np.maximum.accumulate(model.thresholds - gaps) + gaps
    return model


def loss_gradient(
    model: OrdinalModel, features: SparseRows, grades: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, then the thresholds."""
    n_grades = len(model.thresholds) + 1
    rows = np.arange(len(grades))
    exceedance = model.exceedance(features)
    p_below = 1 - exceedance[rows, grades]
    p_above = exceedance[rows, grades + 1]
    # Factor P(grade) as (1 - p_below) * (1 - p_above) * (1 - exp(-width)) for numerical stability at large scores.
    widths = np.diff(model.thresholds, prepend=-np.inf, append=np.inf)
    width_grad = np.bincount(grades, minlength=n_grades) / np.expm1(widths)
    lower_grad, upper_grad = (
        np.bincount(grades, p_tail, n_grades) + width_grad
        for p_tail in (p_below, p_above)
    )
    return np.concatenate(
        [features.transposed_times(p_above - p_below), lower_grad[1:] - upper_grad[:-1]]
    )
