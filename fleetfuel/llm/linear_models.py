"""Small linear classifiers fitted with Newton's method. Each fit returns the weights and an unregularised bias."""

from collections.abc import Callable

import numpy as np

# Maps scores to the per-row loss and its first and second derivatives.
LossFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(scores / 2)


def _newton_minimize(
    features: np.ndarray, loss_fn: LossFunction, ridge: float
) -> tuple[np.ndarray, float]:
    design_matrix = np.column_stack([features, np.ones(len(features))])
    l2_penalties = np.append(np.full(features.shape[1], ridge), 1e-9)
    weights = np.zeros(design_matrix.shape[1])

    def objective(candidate: np.ndarray) -> float:
        return (
            loss_fn(design_matrix @ candidate)[0].sum()
            + l2_penalties @ candidate**2 / 2
        )

    for _ in range(50):
        _, first_derivative, second_derivative = loss_fn(design_matrix @ weights)
        gradient = design_matrix.T @ first_derivative + l2_penalties * weights
        hessian = np.diag(l2_penalties)
        for row_indices in np.array_split(np.flatnonzero(second_derivative), 16):
            weighted_rows = design_matrix[row_indices] * np.sqrt(
                second_derivative[row_indices, None]
            )
            hessian += weighted_rows.T @ weighted_rows
        step = np.linalg.solve(hessian, gradient)
        current_objective = objective(weights)
        if gradient @ step < 1e-6 * current_objective:
            break
        while objective(weights - step) > current_objective:
            step /= 2
        weights -= step
    return weights[:-1], float(weights[-1])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine with squared hinge loss by solving the primal problem."""
    signs = np.where(is_positive, 1.0, -1.0)

    def squared_hinge(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        slack = np.maximum(1 - signs * scores, 0)
        return slack**2, -2 * signs * slack, 2.0 * (slack > 0)

    return _newton_minimize(features, squared_hinge, 1 / cost)


def fit_balanced_logistic(
    features: np.ndarray, is_positive: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with balanced class weights."""
    sample_weights = 0.5 / np.where(
        is_positive, is_positive.mean(), 1 - is_positive.mean()
    )

    def log_loss(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        probs = sigmoid(scores)
        losses = np.logaddexp(0, scores) - is_positive * scores
        return (
            sample_weights * losses,
            sample_weights * (probs - is_positive),
            sample_weights * probs * (1 - probs),
        )

    return _newton_minimize(features, log_loss, ridge)
