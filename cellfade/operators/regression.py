"""Linear state-of-health models, fitted from moments computed in a single pass over the data.

Every function expects the target in the last column of the moments. Their size depends only on the number
of features, so additional models, folds and selection steps do not rescan the data.
"""

from dataclasses import dataclass

import numpy as np

from cellfade.operators.moments import Moments

# R-squared gains below this are floating-point noise. Also used as the tolerance for ties between gains.
MIN_GAIN = 1e-9

# A feature or target counts as fully explained once its relative residual falls below this threshold.
_DEFLATION_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A linear model in the original feature units. ``used`` flags features with non-zero training variance."""

    intercept: float
    coefficients: np.ndarray
    used: np.ndarray


class _StandardisedCovariances:
    """Sample covariances of the standardised non-constant features, with each other and with the target."""

    def __init__(self, moments: Moments):
        self._means = moments.mean
        covariance = moments.scatter / max(moments.n - 1, 1)
        stddevs = np.sqrt(np.diag(covariance))
        self._used = stddevs[:-1] > 0
        self._scale = stddevs[:-1][self._used]
        self.target_deviation = stddevs[-1]
        self.among = covariance[:-1, :-1][np.ix_(self._used, self._used)] / np.outer(
            self._scale, self._scale
        )
        self.with_target = covariance[:-1, -1][self._used] / self._scale

    def model(self, standardised_coefficients: np.ndarray) -> LinearFit:
        coefficients = np.zeros(len(self._used))
        coefficients[self._used] = standardised_coefficients / self._scale
        return LinearFit(
            float(self._means[-1] - coefficients @ self._means[:-1]),
            coefficients,
            self._used,
        )


def fit_ridge(moments: Moments, penalty: float) -> LinearFit:
    """Fit ridge regression, minimising MSE plus ``penalty`` times the sum of squared standardised coefficients."""
    covariances = _StandardisedCovariances(moments)
    ddof_correction = max(moments.n - 1, 1) / max(moments.n, 1)
    regularised_cov = ddof_correction * covariances.among + penalty * np.eye(
        len(covariances.among)
    )
    return covariances.model(
        np.linalg.solve(regularised_cov, ddof_correction * covariances.with_target)
    )


def fit_pls(moments: Moments, n_components: int) -> LinearFit:
    """Fit partial least squares on standardised features, extracting up to ``n_components`` components.

    Deflates the covariances instead of the data matrix (Dayal and MacGregor, 1997).
    """
    covariances = _StandardisedCovariances(moments)
    residual_cov = covariances.with_target.copy()
    coefficients = np.zeros(len(residual_cov))
    rotations = np.empty((0, len(residual_cov)))
    loadings = np.empty((0, len(residual_cov)))
    for _ in range(min(n_components, len(residual_cov), moments.n - 1)):
        if (
            np.linalg.norm(residual_cov)
            <= _DEFLATION_TOLERANCE * covariances.target_deviation
        ):
            break
        weights = residual_cov / np.linalg.norm(residual_cov)
        rotation = weights - (loadings @ weights) @ rotations
        variance = rotation @ covariances.among @ rotation
        if variance <= _DEFLATION_TOLERANCE:
            break
        loading = covariances.among @ rotation / variance
        slope = rotation @ residual_cov / variance
        coefficients += slope * rotation
        residual_cov -= slope * variance * loading
        rotations = np.vstack([rotations, rotation])
        loadings = np.vstack([loadings, loading])
    return covariances.model(coefficients)


def select_forward(moments: Moments, n_steps: int) -> list[tuple[int, float]]:
    """Return (feature index, cumulative R-squared) for each forward selection step, breaking ties by lowest index."""
    total_ss = np.diag(moments.scatter).copy()
    residual_scatter = moments.scatter.copy()
    steps = []
    r_squared = 0.0
    while total_ss[-1] > 0 and len(steps) < n_steps:
        residual_ss = np.diag(residual_scatter)[:-1]
        is_candidate = residual_ss > _DEFLATION_TOLERANCE * total_ss[:-1]
        gains = (
            np.where(
                is_candidate,
                residual_scatter[:-1, -1] ** 2 / np.where(is_candidate, residual_ss, 1),
                0,
            )
            / total_ss[-1]
        )
        if gains.max(initial=0) < MIN_GAIN:
            break
        best_index = int(np.argmax(is_candidate & (gains >= gains.max() - MIN_GAIN)))
        r_squared = min(r_squared + float(gains[best_index]), 1.0)
        steps.append((best_index, r_squared))
        residual_scatter -= (
            np.outer(residual_scatter[best_index], residual_scatter[best_index])
            / residual_scatter[best_index, best_index]
        )
    return steps
