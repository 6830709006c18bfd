"""Cumulative-link ordinal regression on sparse features (McCullagh, 1980).

A shared weight vector maps each row to a latent score, and ascending thresholds divide that scale
into grades: P(grade > k) = sigmoid(latent - threshold k).
"""

from typing import NamedTuple

import numpy as np

from linestate.llm.network import sigmoid

_MAX_STEPS = 500
_MIN_THRESHOLD_GAP = 0.05


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format: a ``row``, ``column`` and ``value`` per entry."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * vector[self.row], self.shape[1])


class OrdinalModel(NamedTuple):
    """Fitted model: the sorted observed ``grades``, thresholds between them, and shared weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def grade_probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return each row's predicted probabilities, with one column per entry in ``grades``."""
        cutpoints = np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        return np.diff(sigmoid(cutpoints - features.times(self.weights)[:, None]))


def _compute_gradient(
    features: SparseMatrix,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the negative log-likelihood gradient for the weights, followed by the thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    latent = features.times(weights)
    lower = cutpoints[ranks] - latent
    upper = cutpoints[ranks + 1] - latent
    gap_term = 1 / np.expm1(upper - lower)
    grad_lower = sigmoid(lower) + gap_term
    grad_upper = -sigmoid(-upper) - gap_term
    grad_cutpoints = np.bincount(
        np.append(ranks, ranks + 1), np.append(grad_lower, grad_upper)
    )
    return np.concatenate(
        [features.transposed_times(-grad_lower - grad_upper), grad_cutpoints[1:-1]]
    )


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    ridge: np.ndarray | float,
    lasso: float = 0.0,
) -> OrdinalModel:
    """Maximize the penalized likelihood with non-negative weights, using projected Adam.

    The penalty on each weight w is ``ridge * w**2 / 2 + lasso * w``. With only one distinct grade
    the model always predicts it, and with no training rows it always predicts grade 0.
    """
    unique_grades, ranks = np.unique(grades, return_inverse=True)
    num_features = features.shape[1]
    if len(unique_grades) < 2:
        return OrdinalModel(
            np.resize(unique_grades, 1), np.empty(0), np.zeros(num_features)
        )
    cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    parameters = np.concatenate([np.zeros(num_features), np.log(cdf / (1 - cdf))])
    weights = parameters[:num_features]
    thresholds = parameters[num_features:]
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _MAX_STEPS + 1):
        grad = _compute_gradient(features, ranks, weights, thresholds)
        grad[:num_features] += ridge * weights + lasso
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        step_size = (
            0.3 * (1 - step / _MAX_STEPS) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        parameters -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return OrdinalModel(unique_grades, thresholds, weights)
