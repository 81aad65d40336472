"""Cumulative-link (proportional odds) regression on a sparse sample (McCullagh, 1980).

P(grade > k) = sigmoid(score - thresholds[k]). All grades share the same feature weights, and the
thresholds are increasing.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from proxyledger.llm.arrays import sigmoid

NUM_ITERATIONS = 600
LEARNING_RATE = 0.5


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k), with a row per score and a column per threshold. Each row sums to the expected grade."""
    return sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds that maximise the log-likelihood minus `penalty * sum(weights**2) / 2`.

    `grades` must contain every value from 0 to its maximum. The ridge penalty spreads weight across
    features that are correlated in the sample, since a new row may have only one of them. Weights are
    constrained to be non-negative, so no feature can cancel another. Thresholds are parameterised as the
    first threshold plus successive gaps, which keeps them ordered. The optimiser is projected Adam with
    a learning rate that decays linearly to zero.
    """
    n_weights = features.shape[1]
    cumulative_probs = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    parameters = np.concatenate(
        [
            np.zeros(n_weights),
            np.diff(np.log(cumulative_probs / (1 - cumulative_probs)), prepend=0),
        ]
    )
    lower_bounds = np.concatenate(
        [np.zeros(n_weights), [-np.inf], np.full(len(cumulative_probs) - 1, 1e-3)]
    )
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, NUM_ITERATIONS + 1):
        score_grad, threshold_grad = _compute_gradients(
            features.times(parameters), np.cumsum(parameters[n_weights:]), grades
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        gradient = np.concatenate(
            [
                features.transposed().times(score_grad)
                + penalty * parameters[:n_weights],
                gap_grad,
            ]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-9)
        )
        parameters = np.maximum(
            parameters - LEARNING_RATE * (1 - step / NUM_ITERATIONS) * direction,
            lower_bounds,
        )
    return parameters[:n_weights], np.cumsum(parameters[n_weights:])


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the scores and the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_below = sigmoid(cutpoints[grades] - scores)
    prob_above = sigmoid(scores - cutpoints[grades + 1])
    gap_term = (np.exp(-np.diff(cutpoints)) / -np.expm1(-np.diff(cutpoints)))[grades]
    cutpoint_grad = np.bincount(
        grades, prob_below + gap_term, len(cutpoints)
    ) - np.bincount(grades + 1, prob_above + gap_term)
    return prob_above - prob_below, cutpoint_grad[1:-1]
