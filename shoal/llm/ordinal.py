"""Cumulative-link ordinal regression (McCullagh 1980) on sparse features."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseMatrix(NamedTuple):
    """A sparse matrix with `count` rows, stored in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.count
        ).astype(float)


@dataclass(frozen=True)
class OrdinalModel:
    """A proportional-odds model with one shared weight vector and increasing thresholds.

    P(grade > grades[k]) = sigmoid(x @ weights - thresholds[k]).
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseMatrix,
        width: int,
        labels: np.ndarray,
        penalty: float = 0.1,
        num_iterations: int = 400,
    ) -> "OrdinalModel":
        """Fit non-negative weights by maximum likelihood, with elastic-net term `penalty` * (w + w^2/2) per weight w.

        Uses resilient propagation (Rprop): each parameter has its own step size, which grows while its
        gradient keeps the same sign, so rare and common features converge at similar rates.
        """
        grades, ranks = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(grades, np.empty(0), np.zeros(width))

        # The parameter vector holds the weights, the first threshold, and the gaps between thresholds.
        lower_bounds = np.concatenate(
            [np.zeros(width), [-np.inf], np.full(len(grades) - 2, 1e-3)]
        )
        params = np.concatenate([np.zeros(width + 1), np.ones(len(grades) - 2)])
        step_sizes = np.full(len(params), 0.1)
        prev_signs = np.zeros(len(params))
        for _ in range(num_iterations):
            signs = np.sign(
                _loss_gradient(params[:width], params[width:], features, ranks, penalty)
            )
            sign_product = signs * prev_signs
            step_sizes = np.clip(
                step_sizes
                * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1e-9,
                1,
            )
            prev_signs = np.where(sign_product < 0, 0, signs)
            params = np.maximum(params - prev_signs * step_sizes, lower_bounds)
        return cls(grades, np.cumsum(params[width:]), params[:width])


def _loss_gradient(
    weights: np.ndarray,
    threshold_gaps: np.ndarray,
    features: SparseMatrix,
    ranks: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the gradient of the penalized negative log-likelihood with respect to the weights and threshold gaps.

    A row's likelihood is sigmoid(upper) - sigmoid(lower), where these are its two thresholds minus its score.
    """
    thresholds = np.concatenate([[-np.inf], np.cumsum(threshold_gaps), [np.inf]])
    scores = features.times(weights)
    lower = thresholds[ranks] - scores
    upper = thresholds[ranks + 1] - scores
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    grad_lower = _sigmoid(lower) + gap_term
    grad_upper = -_sigmoid(-upper) - gap_term

    grad_weights = -np.bincount(
        features.columns,
        features.values * (grad_lower + grad_upper)[features.rows],
        len(weights),
    )
    grad_thresholds = np.bincount(ranks, grad_lower, len(thresholds)) + np.bincount(
        ranks + 1, grad_upper, len(thresholds)
    )
    return np.concatenate(
        [
            grad_weights + penalty * (1 + weights),
            np.cumsum(grad_thresholds[-2:0:-1])[::-1],
        ]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
