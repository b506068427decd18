"""A second-order factorization machine (Rendle, 2010) with sparse features and logistic loss."""

from typing import NamedTuple

import numpy as np

_LEARNING_RATE = 0.1


class SparseRows(NamedTuple):
    """A sparse matrix with ``count`` rows in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    count: int


class FactorizationMachine(NamedTuple):
    """A bias, linear weights, and latent factors whose dot products weight feature interactions.

    ``factors`` has shape (num_factors, num_features).
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _sum_per_row(rows: SparseRows, entries: np.ndarray) -> np.ndarray:
    return np.bincount(rows.row, entries, rows.count)


def _predict(
    model: FactorizationMachine, rows: SparseRows
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return probabilities and per-factor row sums; interactions use (sum^2 - sum(squares)) / 2."""
    factor_sums = [
        _sum_per_row(rows, factor[rows.column] * rows.value) for factor in model.factors
    ]
    squares = (model.factors**2).sum(axis=0)[rows.column] * rows.value**2
    linear = _sum_per_row(rows, model.weights[rows.column] * rows.value - squares / 2)
    logits = model.bias + linear + sum(factor_sum**2 for factor_sum in factor_sums) / 2
    return (1 + np.tanh(logits / 2)) / 2, factor_sums


def predict_proba(model: FactorizationMachine, rows: SparseRows) -> np.ndarray:
    """Return the positive-class probability for each row."""
    return _predict(model, rows)[0]


def _gradient(
    model: FactorizationMachine, rows: SparseRows, labels: np.ndarray
) -> np.ndarray:
    probabilities, factor_sums = _predict(model, rows)
    errors = probabilities - labels
    weighted_errors = errors[rows.row] * rows.value

    def sum_per_column(entries: np.ndarray) -> np.ndarray:
        return np.bincount(rows.column, entries, len(model.weights))

    self_interaction = sum_per_column(weighted_errors * rows.value)
    factor_gradients = (
        sum_per_column(weighted_errors * factor_sum[rows.row])
        - self_interaction * factor
        for factor, factor_sum in zip(model.factors, factor_sums, strict=True)
    )
    return np.concatenate(
        [[errors.sum()], sum_per_column(weighted_errors), *factor_gradients]
    )


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    num_features: int,
    num_factors: int,
    penalty: float,
    num_steps: int,
) -> FactorizationMachine:
    """Minimise the summed log loss plus ``penalty`` times (|weights| + factors^2).

    Uses full-batch Adam with a proximal step. The L1 penalty keeps most weights at zero, which
    stops the many uninformative features of a long row from accumulating in its score.
    """

    def unpack(params: np.ndarray) -> FactorizationMachine:
        return FactorizationMachine(
            params[0],
            params[linear],
            params[pairwise].reshape(num_factors, num_features),
        )

    linear = slice(1, 1 + num_features)
    pairwise = slice(1 + num_features, None)
    params = np.zeros(1 + num_features + num_factors * num_features)
    params[0] = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    params[pairwise] = np.random.default_rng(0).normal(
        0, 0.01, num_factors * num_features
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        gradient = _gradient(unpack(params), rows, labels)
        gradient[pairwise] += 2 * penalty * params[pairwise]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / (num_steps + 1)))
        step_size = learning_rate / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        params -= step_size * first_moment / (1 - 0.9**step)
        soft_thresholded = np.maximum(
            np.abs(params[linear]) - penalty * step_size[linear], 0
        )
        params[linear] = np.sign(params[linear]) * soft_thresholded
    return unpack(params)
