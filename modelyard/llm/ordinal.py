"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single score, the weighted sum of a row's features, is compared with ordered thresholds:
``P(grade > j) = sigmoid(score - thresholds[j])``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 1000
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Examples:
    """Training examples in sparse coordinate (COO) format.

    Example ``rows[i]`` has value ``values[i]`` for feature ``features[i]``. ``grades`` holds the 0-based labels.
    """

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    grades: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.features], len(self.grades)
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def log_loss(
    examples: Examples, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient with respect to the weights, then the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = examples.scores(weights)
    lower = edges[examples.grades] - scores
    upper = edges[examples.grades + 1] - scores
    # The grade's probability is written as sigmoid(upper) * sigmoid(-lower) * gap to avoid catastrophic cancellation.
    gap = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
    d_lower = sigmoid(lower) + (1 - gap) / gap
    d_upper = -sigmoid(-upper) - (1 - gap) / gap
    d_edges = np.bincount(
        np.append(examples.grades, examples.grades + 1),
        np.append(d_lower, d_upper),
        len(edges),
    )
    d_weights = np.bincount(
        examples.features,
        -examples.values * (d_lower + d_upper)[examples.rows],
        len(weights),
    )
    return float(loss), np.concatenate([d_weights, d_edges[1:-1]])


def fit(
    examples: Examples, n_features: int, l1: float, l2: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the non-negative weights and the thresholds that minimise the loss plus an elastic-net weight penalty.

    Every grade from 0 to the highest must occur. Uses accelerated proximal gradient descent with preconditioning by
    feature frequency, backtracking line search and adaptive momentum restarts.
    """
    n_examples = len(examples.grades)
    cdf = np.cumsum(np.bincount(examples.grades))[:-1] / n_examples
    current = lookahead = np.concatenate(
        [np.zeros(n_features), np.log(cdf / (1 - cdf))]
    )
    is_weight = np.arange(len(current)) < n_features
    squared_norms = np.bincount(examples.features, examples.values**2, len(current))
    scale = np.where(is_weight, squared_norms + 1, n_examples / 4)
    lower_bound = np.where(is_weight, 0, -np.inf)

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        if not has_ordered_thresholds(params):
            return np.inf, params
        loss, gradient = log_loss(examples, *np.split(params, [n_features]))
        return loss + l2 / 2 * is_weight @ params**2, gradient + l2 * is_weight * params

    def has_ordered_thresholds(params: np.ndarray) -> bool:
        return bool((np.diff(params[n_features:]) > 0).all())

    step, n_iter = 1.0, 0
    for _ in range(_MAX_STEPS):
        loss, gradient = compute_loss(lookahead)
        while True:
            delta = (
                np.maximum(
                    lookahead - step * (gradient + l1 * is_weight) / scale, lower_bound
                )
                - lookahead
            )
            if (
                compute_loss(lookahead + delta)[0]
                <= loss + gradient @ delta + scale @ delta**2 / (2 * step) + 1e-9
            ):
                break
            step /= 2
        previous, current = current, lookahead + delta
        if np.abs(current - previous).max(initial=0) < _TOLERANCE:
            break
        lookahead = current + n_iter / (n_iter + 3) * (current - previous)
        step = 1.1 * step
        n_iter = n_iter + 1
        if (scale * delta) @ (current - previous) < 0 or not has_ordered_thresholds(
            lookahead
        ):
            lookahead, n_iter = current, 0
    return current[:n_features], current[n_features:]
