"""Logistic regression on a bounded sparse sample, with margin calibration."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from scoreflow.llm.texts import lengths_to_bounds, run_sums

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with ``width`` columns, where row ``i`` has ``lengths[i]`` stored entries."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def where(self, row_mask: np.ndarray) -> SparseRows:
        entry_mask = np.repeat(row_mask, self.lengths)
        return SparseRows(
            self.lengths[row_mask],
            self.columns[entry_mask],
            self.values[entry_mask],
            self.width,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return run_sums(
            weights.take(self.columns) * self.values,
            lengths_to_bounds(self.lengths),
            np.float64,
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.lengths) * self.values, self.width
        )


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Compute the L-BFGS search direction from recent steps and their gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_diff).sum())
        direction = direction - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction = direction * (
            (step * grad_diff).sum() / (grad_diff * grad_diff).sum()
        )
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = direction + step * (
            alpha - (grad_diff * direction).sum() / (step * grad_diff).sum()
        )
    return direction


def _minimise(
    objective: Objective, n_params: int, max_steps: int = 100, tolerance: float = 1e-4
) -> np.ndarray:
    params = np.zeros(n_params)
    history = deque(maxlen=6)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        if np.square(gradient).sum() < tolerance**2:
            break
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (
            step * gradient
        ).sum():
            step = step / 2
        if (step * (trial[1] - gradient)).sum() <= 0:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def fit_logistic(
    features: SparseRows, targets: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise mean log loss plus the L2 term ``penalty * ||weights||^2 / 2``."""
    n_samples = max(len(targets), 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features.times(weights) + params[-1]
        errors = (sigmoid(margins) - targets) / n_samples
        loss = (np.logaddexp(0.0, margins) - targets * margins).sum() / n_samples
        gradient = np.append(
            features.transposed_times(errors) + penalty * weights, errors.sum()
        )
        return loss + penalty * np.square(weights).sum() / 2, gradient

    params = _minimise(objective, features.width + 1)
    return params[:-1], float(params[-1])


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds.

    If the margins are no better than chance, the slope is 0 and predictions fall back to the class prior.
    """
    n_positives = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    ones = np.ones(len(labels), np.int64)
    (slope,), intercept = fit_logistic(
        SparseRows(ones, ones - 1, margins, 1), targets, penalty=1e-6
    )
    if slope <= 0 or n_positives in (0, len(labels)):
        return 0.0, float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
    return float(slope), intercept


def fit_calibrated(
    features: SparseRows, labels: np.ndarray, penalty: float, n_folds: int
) -> tuple[np.ndarray, float]:
    """Average the models from stratified cross-validation and calibrate on their out-of-fold margins."""
    fold_ids = np.argsort(np.argsort(labels, kind="stable")) % n_folds
    weights = np.zeros(features.width)
    bias = 0.0
    margins = np.zeros(len(labels))
    for fold in range(n_folds):
        held_out = fold_ids == fold
        fold_weights, fold_bias = fit_logistic(
            features.where(~held_out), labels[~held_out], penalty
        )
        margins[held_out] = features.where(held_out).times(fold_weights) + fold_bias
        weights = weights + fold_weights / n_folds
        bias = bias + fold_bias / n_folds
    slope, intercept = fit_platt_scaling(margins, labels)
    return slope * weights, slope * bias + intercept
