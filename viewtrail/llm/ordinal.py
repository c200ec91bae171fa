"""Cumulative-link regression (McCullagh, "Regression models for ordinal data", 1980).

All grades share one weight vector, and ordered thresholds map the linear score to grades:
``P(grade >= k) = sigmoid(score - threshold[k])``.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from viewtrail.llm.text_features import CooMatrix


class OrdinalModel(NamedTuple):
    """Ascending ``grades``, one threshold per grade above the lowest, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def tail_probabilities(self, features: CooMatrix) -> np.ndarray:
        """Return ``P(grade >= k)`` for each row and each grade ``k``."""
        scores = features.times(self.weights)
        return _sigmoid(scores[:, None] - np.concatenate([[-np.inf], self.thresholds]))

    def expected_grades(self, tail_probs: np.ndarray) -> np.ndarray:
        """Return each row's expected grade, given the output of :meth:`tail_probabilities`."""
        return tail_probs @ np.diff(self.grades, prepend=0)


def fit_ordinal(
    features: CooMatrix, ratings: np.ndarray, scales: np.ndarray, penalty: float
) -> OrdinalModel:
    """Fit the model by maximum likelihood, with an L2 term of ``penalty / 2 * ||w||^2``.

    In the L2 term, each weight is divided by its feature's entry in ``scales``. Features with a
    scale of 0 are excluded and get a weight of 0.
    """
    grades, labels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(len(scales))
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)

    is_active = scales > 0
    active_indices, scales = np.flatnonzero(is_active), scales[is_active]
    features = features.where(is_active[features.columns])
    features = features._replace(columns=(np.cumsum(is_active) - 1)[features.columns])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        raw_weights, raw_thresholds = np.split(params, [len(active_indices)])
        scores = features.times(raw_weights * scales)
        loss, grad_scores, grad_thresholds = _log_loss(
            scores, _to_ordered_thresholds(raw_thresholds), labels
        )
        grad_raw_weights = (
            features.transposed_times(grad_scores, len(active_indices)) * scales
            + penalty * raw_weights
        )
        grad_raw_thresholds = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, _sigmoid(raw_thresholds[1:])
        )
        return loss + penalty * raw_weights @ raw_weights / 2, np.append(
            grad_raw_weights, grad_raw_thresholds
        )

    best_params = minimise(objective, np.zeros(len(active_indices) + len(grades) - 1))
    raw_weights, raw_thresholds = np.split(best_params, [len(active_indices)])
    weights[active_indices] = raw_weights * scales
    return OrdinalModel(grades, _to_ordered_thresholds(raw_thresholds), weights)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``objective`` returns its value and gradient."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_iterations):
        step = -_inverse_hessian_times(gradient, history)
        while (
            not (trial := objective(params + step))[0] <= value + 1e-4 * gradient @ step
        ):
            step /= 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * value:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ result / (step @ grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_delta @ result / (step @ grad_delta)) * step
    return result


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ordered thresholds: the first, then softplus increments."""
    return np.cumsum(np.append(raw_thresholds[0], np.logaddexp(0, raw_thresholds[1:])))


def _log_loss(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to scores and thresholds.

    Uses ``sigmoid(a) - sigmoid(b) = sigmoid(a) * sigmoid(-b) * (1 - exp(b - a))``, which is
    numerically stable in the tails.
    """
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_logits = bounds[labels] - scores
    upper_logits = scores - bounds[labels + 1]
    gap_factor = np.maximum(-np.expm1(-np.diff(bounds)), 1e-100)[labels]
    loss = np.sum(
        np.logaddexp(0, lower_logits)
        + np.logaddexp(0, upper_logits)
        - np.log(gap_factor)
    )
    grad_lower = _sigmoid(lower_logits) + 1 / gap_factor - 1
    grad_upper = 1 - 1 / gap_factor - _sigmoid(upper_logits)
    grad_bounds = np.bincount(labels, grad_lower, len(bounds)) + np.bincount(
        labels + 1, grad_upper
    )
    return loss, -grad_lower - grad_upper, grad_bounds[1:-1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
