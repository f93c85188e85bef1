"""Lasso logistic regression on a bounded sample."""

from __future__ import annotations

import numpy as np

from afterclinic.llm.support.trees import sigmoid

_TOLERANCE = 1e-7


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit an intercept and weights that minimise mean log loss plus `penalty * L1(weights)`.

    Labels are first smoothed with one pseudo-observation of each class (Platt, 1999), which keeps
    the weights finite even if the classes are separable or one is missing. Newton steps are solved
    by coordinate descent, with a backtracking line search. Empty input returns all zeros.
    """
    weights = np.zeros(features.shape[1] + 1)
    if not len(labels):
        return 0.0, weights[1:]
    num_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (num_positive + 1) / (num_positive + 2),
        1 / (len(labels) - num_positive + 2),
    )
    # Deduplicate rows with identical features into one weighted row.
    group_by_row: dict[bytes, int] = {}
    group_ids = np.array(
        [group_by_row.setdefault(row.tobytes(), len(group_by_row)) for row in features]
    )
    unique_indices = np.unique(group_ids, return_index=True)[1]
    design = np.column_stack([np.ones(len(unique_indices)), features[unique_indices]])
    sample_weights = np.bincount(group_ids) / len(labels)
    weighted_targets = np.bincount(group_ids, targets) / len(labels)
    penalties = np.append(0, np.full(features.shape[1], penalty))

    def loss(coefficients: np.ndarray) -> float:
        log_odds = design @ coefficients
        return (
            sample_weights @ np.logaddexp(0, log_odds)
            - weighted_targets @ log_odds
            + penalties @ np.abs(coefficients)
        )

    while True:
        probs = sigmoid(design @ weights)
        previous_loss = loss(weights)
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design
        step = _coordinate_descent(
            weights,
            design.T @ (sample_weights * probs - weighted_targets),
            hessian,
            penalties,
        )
        while loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - loss(weights) < _TOLERANCE:
            return float(weights[0]), weights[1:]


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the step that minimises an L1-penalised quadratic, by greedy coordinate descent."""
    weights = initial_weights.copy()
    hessian_diag = np.maximum(hessian.diagonal(), 1e-12)
    while True:
        unpenalised = weights * hessian_diag - gradient
        updates = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalties, 0)
            / hessian_diag
            - weights
        )
        best = np.argmax(hessian_diag * updates**2)
        if hessian_diag[best] * updates[best] ** 2 < _TOLERANCE / 100:
            return weights - initial_weights
        weights[best] += updates[best]
        gradient = gradient + updates[best] * hessian[best]
