"""A second-order factorization machine: a linear model plus low-rank pairwise feature interactions."""

from dataclasses import dataclass

import numpy as np

from cellfade.llm.words import lengths_to_offsets, concat_ranges

_BATCH_ROWS = 128
_STEPS = 1000
_LEARNING_RATE = 0.05

# Adam optimiser hyperparameters: beta1, beta2 and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with ``width`` columns. Row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``columns`` and ``values``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(
        cls, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ) -> "SparseRows":
        """Build the matrix from per-row entry counts."""
        return cls(lengths_to_offsets(lengths), columns, values, width)

    def dense(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the selected rows as a dense matrix."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        matrix = np.zeros((len(row_indices), self.width), np.float32)
        matrix[
            np.repeat(np.arange(len(row_indices)), lengths), self.columns[entries]
        ] = self.values[entries]
        return matrix


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier that weights each feature pair by the dot product of their rows in ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return each row's probability of label 1, independent of other rows and in time linear in its entries."""
        n_rows = len(rows.bounds) - 1
        row_ids = np.repeat(np.arange(n_rows), np.diff(rows.bounds))
        logits = self.bias + np.bincount(
            row_ids, self.weights[rows.columns] * rows.values, n_rows
        )
        for factor in self.factors.T:
            terms = factor[rows.columns] * rows.values
            logits += (
                np.bincount(row_ids, terms, n_rows) ** 2
                - np.bincount(row_ids, terms**2, n_rows)
            ) / 2
        return _sigmoid(logits)

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        prior_std: np.ndarray,
        rank: int,
        seed: int,
    ) -> "FactorizationMachine":
        """Minimise the class-balanced logistic loss under Gaussian priors. Both classes must be present.

        ``prior_std`` has one row per feature: the prior standard deviations of its linear weight and of its factors.
        Parameters are optimised in these units. Training is deterministic for the same rows in the same order.
        """
        rng = np.random.default_rng(seed)
        scale = np.repeat(prior_std, [1, rank], axis=1).astype(np.float32)
        initial_params = np.hstack(
            [np.zeros((rows.width, 1)), rng.normal(0, 0.05, (rows.width, rank))]
        )
        params = np.append(initial_params, 0).astype(np.float32)
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        batches = rng.choice(
            len(labels), (_STEPS, _BATCH_ROWS), p=0.5 / np.bincount(labels)[labels]
        )
        for step, batch in enumerate(batches, start=1):
            unscaled = params[:-1].reshape(scale.shape)
            feature_grad, bias_grad = _gradient(
                rows.dense(batch), labels[batch], params[-1], unscaled * scale
            )
            gradient = np.append(
                feature_grad * scale + unscaled / len(labels), bias_grad
            )
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            step_size = _LEARNING_RATE * (1 - step / _STEPS) / (1 - _MEAN_DECAY**step)
            params -= (
                step_size
                * first_moment
                / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + _GUARD)
            )
        fitted = (params[:-1].reshape(scale.shape) * scale).astype(np.float64)
        return cls(float(params[-1]), fitted[:, 0], fitted[:, 1:])


def _gradient(
    x: np.ndarray, labels: np.ndarray, bias: float, feature_params: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the gradient of the mean loss with respect to each feature's weight and factors, and to the bias."""
    weights = feature_params[:, 0]
    factors = feature_params[:, 1:]
    x_squared = x * x
    factor_sums = x @ factors
    logits = (
        bias
        + x @ weights
        + ((factor_sums**2).sum(axis=1) - x_squared @ (factors**2).sum(axis=1)) / 2
    )
    errors = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    factor_grad = (
        x.T @ (errors[:, None] * factor_sums) - factors * (errors @ x_squared)[:, None]
    )
    return np.column_stack([errors @ x, factor_grad]), errors.sum()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
