"""Logistic regression on sparse features."""

from collections.abc import Callable

import numpy as np

from tickermart.llm.arrays import sigmoid
from tickermart.llm.training import Features

_MAX_NEWTON_STEPS = 30
_MAX_CG_ITERATIONS = 25
_TOLERANCE = 1e-3


def fit_logistic(
    rows: Features, labels: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise log loss plus `penalties * weights ** 2 / 2`, using truncated Newton steps."""
    n_features = len(penalties)

    def compute_loss(weights: np.ndarray) -> float:
        logits = rows.times(weights)
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + penalties @ weights**2 / 2
        )

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probabilities = sigmoid(rows.times(weights))
        variances = probabilities * (1 - probabilities)
        gradient = (
            rows.transposed_times(probabilities - labels, n_features)
            + penalties * weights
        )
        hessian_diagonal = (
            Features(rows.columns, rows.values**2).transposed_times(
                variances, n_features
            )
            + penalties
        )

        def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
            return (
                rows.transposed_times(variances * rows.times(vector), n_features)
                + penalties * vector
            )

        return _solve_conjugate_gradient(
            hessian_vector_product, hessian_diagonal, gradient
        )

    weights = np.zeros(n_features)
    loss = compute_loss(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights - step)) > loss:
            step /= 2
        weights, improvement, loss = weights - step, loss - new_loss, new_loss
        if improvement <= _TOLERANCE * loss:
            break
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve a positive definite system by conjugate gradients with a Jacobi preconditioner."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    for _ in range(_MAX_CG_ITERATIONS):
        if error <= _TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
