"""Platt scaling: calibration of raw classifier scores into probabilities (Platt, 1999)."""

import numpy as np

_MAX_ITERATIONS = 100
_RIDGE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_sigmoid(
    scores: np.ndarray, is_positive: np.ndarray, weights: np.ndarray | float = 1.0
) -> tuple[float, float]:
    """Fit a logistic regression of the labels on ``scores`` and return (slope, intercept).

    Label smoothing keeps the slope finite when the classes are perfectly separable.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([scores, np.ones(len(scores))])

    def log_loss(params: np.ndarray) -> float:
        log_odds = params @ inputs
        return np.sum(weights * (np.logaddexp(0, log_odds) - targets * log_odds))

    params = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(params @ inputs)
        hessian = (inputs * weights * probs * (1 - probs)) @ inputs.T + _RIDGE * np.eye(
            2
        )
        step = np.linalg.solve(hessian, inputs @ (weights * (probs - targets)))
        while log_loss(params - step) > log_loss(params):
            step /= 2
        params -= step
        if np.abs(step).max() < 1e-9:
            break
    return float(params[0]), float(params[1])
