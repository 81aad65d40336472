"""Gradient-boosted trees for binary classification, fitted on a small sample and applied as a SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from proxyledger.llm.arrays import sigmoid

L2_PENALTY = 1.0
MIN_SPLIT_GAIN = 0.5


class SplitNode(NamedTuple):
    """An internal tree node. Leaves are represented by their float values."""

    feature: int
    at_most: float
    low: SplitNode | float
    high: SplitNode | float


Tree = SplitNode | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees whose outputs sum to the label's log-odds. Each tree is a Newton step on the logistic loss."""
    ensemble: list[Tree] = []
    margins = np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(margins)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        margins += predict_margins(ensemble[-1:], features)
    return ensemble


def predict_margins(ensemble: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    def predict_tree(tree: Tree) -> np.ndarray | float:
        if isinstance(tree, SplitNode):
            return np.where(
                features[:, tree.feature] <= tree.at_most,
                predict_tree(tree.low),
                predict_tree(tree.high),
            )
        return tree

    return sum(map(predict_tree, ensemble), np.zeros(len(features)))


def build_margin_sql(ensemble: Sequence[Tree], feature_cols: Sequence[str]) -> str:
    """Build the SQL equivalent of `predict_margins` over `feature_cols`."""

    def tree_to_sql(tree: Tree) -> str:
        if isinstance(tree, SplitNode):
            return f"if({feature_cols[tree.feature]} <= {tree.at_most!r}D, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"
        return f"{tree!r}D"

    return " + ".join(map(tree_to_sql, ensemble))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999)."""
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design_matrix = np.stack([margins, np.ones_like(margins)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_score = residual_sum**2 / (hessian_sum + L2_PENALTY) + MIN_SPLIT_GAIN
    best_split = None
    for feature in range(features.shape[1] if depth else 0):
        values, bins = np.unique(features[:, feature], return_inverse=True)
        low_residual, low_hessian = (
            np.cumsum(np.bincount(bins, weights))[:-1]
            for weights in (residuals, hessians)
        )
        scores = low_residual**2 / (low_hessian + L2_PENALTY) + (
            residual_sum - low_residual
        ) ** 2 / (hessian_sum - low_hessian + L2_PENALTY)
        if scores.max(initial=0) > best_score:
            best_score = scores.max()
            best_split = (feature, float(values[scores.argmax() :][:2].mean()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_low, ~is_low)
    )
    return SplitNode(*best_split, *children)
