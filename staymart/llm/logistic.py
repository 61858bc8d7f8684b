"""Calibrated logistic regression, fitted on a bounded sample and applied as a Spark expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FOLDS = 4


@dataclass(frozen=True)
class LinearModel:
    """Linear model that predicts log-odds as a weighted sum of features."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features_col: str) -> str:
        """Build a SQL expression that applies the model to an array column."""
        weights = (
            f"array({', '.join(f'{weight!r}D' for weight in self.weights.tolist())})"
        )
        terms = (
            f"zip_with({features_col}, {weights}, (value, weight) -> value * weight)"
        )
        return f"aggregate({terms}, {self.bias!r}D, (total, term) -> total + term)"


def calibrated_fit(
    features: np.ndarray, labels: np.ndarray, trusted: int, penalty: float
) -> LinearModel:
    """Fit a model on all rows and calibrate it on the first ``trusted`` rows, which have ground-truth labels.

    Uses Platt scaling, fitted to out-of-fold margins with smoothed targets (Platt,
    "Probabilistic outputs for support vector machines", 1999).
    """
    model = _fit(features, labels, penalty)
    margins = np.zeros(len(labels))
    for fold in range(_FOLDS):
        held_out = np.arange(len(labels)) % _FOLDS == fold
        fold_model = _fit(features[~held_out], labels[~held_out], penalty, start=model)
        margins[held_out] = features[held_out] @ fold_model.weights + fold_model.bias

    n_positive = labels[:trusted].sum()
    smoothed_targets = np.where(
        labels[:trusted],
        (n_positive + 1) / (n_positive + 2),
        1 / (trusted - n_positive + 2),
    )
    calibrator = _fit(margins[:trusted, None], smoothed_targets, 1e-6)
    return LinearModel(
        model.weights * calibrator.weights[0],
        float(model.bias * calibrator.weights[0] + calibrator.bias),
    )


def _fit(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    start: LinearModel | None = None,
) -> LinearModel:
    """Fit L2-regularized logistic regression using Newton's method with a step-halving line search."""
    design = np.column_stack([features, np.ones(len(features))])
    ridge = np.append(np.full(features.shape[1], penalty), 1e-6)

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + ridge @ weights**2 / 2

    weights = (
        np.append(start.weights, start.bias) if start else np.zeros(design.shape[1])
    )
    for _ in range(50):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (probs - targets) + ridge * weights
        step = np.linalg.solve(
            (design.T * (probs * (1 - probs))) @ design + np.diag(ridge), gradient
        )
        if gradient @ step < 1e-6:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return LinearModel(weights[:-1], float(weights[-1]))
