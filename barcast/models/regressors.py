"""Linear regressors, fitted from the moments of their training windows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from barcast.models.moments import LinearModel, Moments


@dataclass(frozen=True)
class Ridge:
    """Least squares with L2 regularization of strength ``penalty``. The intercept is not penalized."""

    penalty: float = 0.01

    def fit(self, train: Moments) -> LinearModel:
        gram = train.plain()
        penalty_matrix = np.diag([0.0] + [self.penalty] * train.length)
        coefficients = np.linalg.solve(gram[:-1, :-1] + penalty_matrix, gram[:-1, -1])
        return LinearModel(float(coefficients[0]), coefficients[1:])


@dataclass(frozen=True)
class SmoothingRidge:
    """Ridge regression with weights that sum to 1 and shrink towards exponential smoothing instead of zero.

    The model is scale-invariant and extrapolates to price levels not seen in training. With few windows it stays
    close to the smoothing prior, which repeats the last value when ``decay`` is 0. ``penalty`` is relative to
    the within-window variation.
    """

    penalty: float = 10.0
    decay: float = 0.3

    def fit(self, train: Moments) -> LinearModel:
        prior = self.decay ** np.arange(train.length - 1, -1, -1.0)
        lag_weights = (prior / prior.sum())[:-1]
        xtx = train.products[2:-1, 2:-1]
        xty = train.products[2:-1, -1]
        if variation := xtx.diagonal().mean():
            penalty_matrix = self.penalty * variation * np.eye(len(lag_weights))
            lag_weights = lag_weights + np.linalg.solve(
                xtx + penalty_matrix, xty - xtx @ lag_weights
            )
        return LinearModel(0.0, np.append(lag_weights, 1 - lag_weights.sum()))


Regressor = Ridge | SmoothingRidge

# Grid of 30 hyperparameter combinations for a search over the pooled windows of all symbols.
SEARCH_SPACE = tuple(
    SmoothingRidge(penalty, decay)
    for decay in (0.0, 0.3, 0.5, 0.7, 0.85, 0.95)
    for penalty in (0.01, 0.1, 1.0, 10.0, 1000.0)
)

# A single series' eval split can only distinguish a few candidates. The first is the default without eval data.
SERIES_SEARCH_SPACE = tuple(
    SmoothingRidge(penalty, decay)
    for decay in (0.3, 0.0, 0.6)
    for penalty in (10.0, 1.0)
)


def params_to_json(regressor: Regressor) -> str:
    """Serialize a regressor's hyperparameters as a JSON object."""
    return json.dumps(vars(regressor))


def window_mean_baseline(length: int) -> LinearModel:
    """Return a baseline model that predicts the mean of its input window."""
    return LinearModel(0.0, np.full(length, 1 / length))


def gradient_descent(train: Moments, learning_rate: float) -> Iterator[LinearModel]:
    """Yield the model after each full-batch gradient descent step on the MSE, starting from zero coefficients."""
    gram = train.plain() / train.count
    coefficients = np.zeros(train.length + 1)
    while True:
        coefficients = coefficients - learning_rate * 2 * (
            gram[:-1, :-1] @ coefficients - gram[:-1, -1]
        )
        yield LinearModel(float(coefficients[0]), coefficients[1:])


def continue_training(
    base_model: LinearModel, batches: Iterable[np.ndarray], penalty: float = 1.0
) -> LinearModel:
    """Update ``base_model`` by recursive least squares with each batch of windows, whose last column is the label.

    The result minimizes the squared error over all batches plus ``penalty`` times the squared distance from
    ``base_model``. There is therefore no learning rate to tune, and the error on these windows cannot increase.
    """
    coefficients = np.append(base_model.intercept, base_model.weights)
    hessian = penalty * np.eye(len(coefficients))
    for windows in batches:
        design_matrix = np.column_stack([np.ones(len(windows)), windows[:, :-1]])
        hessian += design_matrix.T @ design_matrix
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (windows[:, -1] - design_matrix @ coefficients)
        )
    return LinearModel(float(coefficients[0]), coefficients[1:])
