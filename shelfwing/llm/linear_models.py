"""Fits small linear models on bounded samples using Newton's method."""

from collections.abc import Callable

import numpy as np

MAX_STEPS = 200
TOLERANCE = 1e-10

# Maps margins to the loss and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first and second derivatives."""
    error_prob = sigmoid(-margins)
    return np.logaddexp(0, -margins), -error_prob, error_prob * (1 - error_prob)


def squared_hinge_loss(
    margins: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge loss and its derivatives, for training an SVM in the primal (Chapelle, 2007)."""
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


def fit_linear(
    features: np.ndarray,
    labels: np.ndarray,
    loss: LossFunction,
    ridge: float,
    prior: np.ndarray | None = None,
    row_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weights that minimise the mean loss plus ``ridge / 2`` times their squared distance to ``prior``.

    With no rows, returns the prior, which defaults to zero. Raises ``RuntimeError`` if the fit does not converge.
    """
    prior = np.zeros(features.shape[1]) if prior is None else prior
    sample_weights = np.ones(len(features)) if row_weights is None else row_weights
    sample_weights, signs = sample_weights / (sample_weights.sum() or 1), np.where(
        labels, 1.0, -1.0
    )

    def objective(weights: np.ndarray) -> float:
        return sample_weights @ loss(signs * (features @ weights))[
            0
        ] + ridge / 2 * np.sum((weights - prior) ** 2)

    weights = prior
    for _ in range(MAX_STEPS):
        _, first_derivs, second_derivs = loss(signs * (features @ weights))
        gradient = (sample_weights * signs * first_derivs) @ features + ridge * (
            weights - prior
        )
        hessian = (
            features.T * (sample_weights * second_derivs)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < TOLERANCE:
            return weights
        current_objective = objective(weights)
        while objective(weights - step) > current_objective - 1e-4 * (gradient @ step):
            step = step / 2
        weights = weights - step
    raise RuntimeError(f"the linear model did not converge in {MAX_STEPS} steps")
