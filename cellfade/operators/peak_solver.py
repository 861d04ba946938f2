"""Batched least-squares fitting of pseudo-Voigt peaks to histograms that share a grid.

Levenberg-Marquardt steps are vectorised over histograms with the same number of peaks, and each
histogram is removed from the batch once it converges. Fits are numerically independent of each other.

Internally, each histogram is scaled to a maximum of 1, and its parameter vector holds all amplitudes,
then all positions, all log widths and all Lorentzian fractions.
"""

from typing import NamedTuple

import numpy as np

from cellfade import peak_model as model
from cellfade.schema import Grid

# A fit has converged when both the actual and predicted relative change in error are below this
# tolerance, and no parameter moves by more than _STEP_TOLERANCE of its own scale. The step check
# prevents small peaks from stopping early.
_ERROR_TOLERANCE = 1e-8
_STEP_TOLERANCE = 1e-2
_MIN_IMPROVEMENT = 1e-11

# A relative error reduction below this threshold indicates that the fit is near a minimum.
_SLOW_CONVERGENCE_THRESHOLD = 1e-3

# Elements per basis series in one evaluation, and per batch of curvature matrices. Both are small enough
# to stay in cache and large enough to amortise NumPy call overhead.
_SERIES_SIZE = 48_000
_BATCH_SIZE = 400_000


class _FitTargets(NamedTuple):
    """The points to fit. ``ys`` has one row per histogram and is premultiplied by ``root_weights``."""

    xs: np.ndarray
    root_weights: np.ndarray
    ys: np.ndarray


class _ObjectiveState(NamedTuple):
    """The squared error of each histogram, with half its gradient and its Gauss-Newton curvature."""

    error: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


def fit_peaks(
    histograms: np.ndarray, grid: Grid, max_evaluations: int = model.MAX_EVALUATIONS
) -> tuple[np.ndarray, np.ndarray]:
    """Fit peaks to rows of finite, non-negative bin values.

    Returns a mask of the peak bins and, for each histogram, mse, mape and four parameters per bin.
    """
    knots = np.array(grid.padded_centres, dtype=float)
    centres = np.array(grid.centres, dtype=float)
    max_values = histograms.max(axis=1, keepdims=True)
    padded = np.pad(histograms, ((0, 0), (1, 1)))
    slopes = np.rint(
        np.diff(padded)
        / np.diff(knots)
        / np.where(max_values > 0, max_values, 1)
        * model.SLOPE_SCALE
    )
    is_peak = slopes[:, :-1] > slopes[:, 1:]

    peaks = np.empty((*histograms.shape, 4))
    peaks[:] = np.stack(
        np.broadcast_arrays(0, centres, model.START_SIGMA, model.START_ALPHA), axis=-1
    )
    errors = np.tile([0.0, np.nan], (len(histograms), 1))
    peak_counts = is_peak.sum(axis=1)
    for n_peaks in np.unique(peak_counts[peak_counts > 0]):
        matching_rows = np.flatnonzero(peak_counts == n_peaks)
        for rows in np.array_split(
            matching_rows, len(matching_rows) * (4 * n_peaks) ** 2 // _BATCH_SIZE + 1
        ):
            peak_bins = np.nonzero(is_peak[rows])[1].reshape(-1, n_peaks)
            with np.errstate(all="ignore"):
                fitted = _fit_batch(padded[rows], peak_bins, grid, max_evaluations)
                converged = np.isfinite(fitted).all(axis=(1, 2))
                errors[rows] = np.where(
                    converged[:, None],
                    _compute_fit_errors(fitted, histograms[rows], centres),
                    model.FAILED,
                )
            peaks[rows[converged, None], peak_bins[converged]] = fitted[converged]
    return is_peak, np.hstack([errors, peaks.reshape(-1, 4 * grid.n_bins)])


def _compute_fit_errors(
    peaks: np.ndarray, histograms: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    residuals = (
        model.peak_height(centres, *np.moveaxis(peaks, -1, 0)[..., None]).sum(axis=1)
        - histograms
    )
    is_positive = histograms > 0
    mape = np.where(is_positive, np.abs(residuals / histograms), 0).sum(
        axis=1
    ) / is_positive.sum(axis=1)
    return np.round(
        np.column_stack([(residuals**2).mean(axis=1), mape]), model.ERROR_DECIMALS
    )


def _fit_batch(
    padded: np.ndarray, peak_bins: np.ndarray, grid: Grid, max_evaluations: int
) -> np.ndarray:
    """Return fitted parameters of shape (histogram, peak, parameter), all NaN where the fit did not converge."""
    knots = np.array(grid.padded_centres, dtype=float)
    max_values = padded.max(axis=1, keepdims=True)
    height = np.take_along_axis(padded, peak_bins + 1, axis=1)
    centre = knots[peak_bins + 1]
    amp_max = model.AMP_FACTOR * height + model.AMP_MARGIN

    def pack_parameters(amp, mean, sigma, alpha) -> np.ndarray:
        return np.hstack(
            np.broadcast_arrays(amp / max_values, mean, np.log(sigma), alpha)
        )

    lower = pack_parameters(
        0, centre - grid.search_width, model.SIGMA_BOUNDS[0], model.ALPHA_BOUNDS[0]
    )
    upper = pack_parameters(
        amp_max,
        centre + grid.search_width,
        model.SIGMA_BOUNDS[1],
        model.ALPHA_BOUNDS[1],
    )
    # An initial guess scaled to the bin width needs about a third fewer steps than one of unit width.
    bin_width = (knots[peak_bins + 2] - knots[peak_bins]) / 2
    initial_guess = np.clip(
        pack_parameters(0.7 * height * bin_width, centre, 0.42 * bin_width, 0.1),
        lower,
        upper,
    )

    solution = _minimise(
        initial_guess,
        lower,
        upper,
        _build_fit_targets(knots, padded / max_values),
        max_evaluations,
    )
    amp, mean, log_sigma, alpha = _unpack_parameters(solution)
    sigma = np.clip(np.exp(log_sigma), *model.SIGMA_BOUNDS)
    return np.stack(
        [np.minimum(amp * max_values, amp_max), mean, sigma, alpha], axis=-1
    )


def _unpack_parameters(parameters: np.ndarray) -> np.ndarray:
    """Return amplitudes, positions, log widths and Lorentzian fractions, each of shape (histogram, peak)."""
    return parameters.reshape(len(parameters), 4, -1).transpose(1, 0, 2)


def _build_fit_targets(knots: np.ndarray, values: np.ndarray) -> _FitTargets:
    """Build the points to fit by interpolating linearly between knots.

    The points clustered around a knot span a ten-thousandth of a bin, so they are merged into one weighted point.
    """
    fractions = np.append(0, model.STEPS_BETWEEN) / model.SEGMENT_LENGTH

    def interpolate(endpoints: np.ndarray) -> np.ndarray:
        points = endpoints[..., :-1, None] + np.diff(endpoints)[..., None] * fractions
        return np.concatenate(
            [points.reshape(*endpoints.shape[:-1], -1), endpoints[..., -1:]], axis=-1
        )

    xs = interpolate(knots)
    n_after = len(model.STEPS_AT_START)
    n_before = len(model.STEPS_AT_END)
    root_weights = np.ones_like(xs)
    root_weights[:: len(fractions)] = np.sqrt(
        [n_after, *[n_before + n_after] * (len(knots) - 2), n_before]
    )
    return _FitTargets(xs, root_weights, interpolate(values) * root_weights)


def _minimise(
    parameters: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    targets: _FitTargets,
    max_evaluations: int,
) -> np.ndarray:
    """Run bound-constrained Levenberg-Marquardt with the damping rule of Nielsen (1999)."""
    result, active_rows = np.full_like(parameters, np.nan), np.arange(len(parameters))
    state = _evaluate_objective(parameters, targets, active_rows)
    damping, damping_growth = np.full(len(parameters), 1e-3), np.full(
        len(parameters), 2.0
    )
    for _ in range(max_evaluations - 1):
        trial = _bounded_step(parameters, lower, upper, state, damping)
        step = trial - parameters
        predicted_reduction = -(
            step * (2 * state.gradient + (state.curvature @ step[..., None])[..., 0])
        ).sum(axis=1)
        trial_state = _evaluate_objective(trial, targets, active_rows)
        reduction = state.error - trial_state.error
        is_stationary = _is_step_below_tolerance(step, parameters, upper) | (
            abs(predicted_reduction) <= _MIN_IMPROVEMENT * state.error
        )
        converged = is_stationary & (
            np.maximum(abs(reduction), abs(predicted_reduction))
            <= _ERROR_TOLERANCE * state.error
        )

        slow_rows = np.flatnonzero(
            ~converged
            & (reduction > 0)
            & (reduction < _SLOW_CONVERGENCE_THRESHOLD * state.error)
        )
        trial_state.curvature[slow_rows] += _bfgs_correction(
            trial_state.curvature[slow_rows],
            step[slow_rows],
            (trial_state.gradient - state.gradient)[slow_rows],
        )

        is_rejected = ~(reduction > 0)
        gain_ratio = np.clip(reduction / np.maximum(predicted_reduction, 1e-300), 0, 1)
        damping = np.clip(
            damping
            * np.where(
                is_rejected,
                damping_growth,
                np.maximum(0.2, 1 - (2 * gain_ratio - 1) ** 3),
            ),
            1e-10,
            1e20,
        )
        damping_growth = np.where(is_rejected, 2 * damping_growth, 2.0)
        rejected_rows = np.flatnonzero(is_rejected)
        for new, old in zip((trial, *trial_state), (parameters, *state)):
            new[rejected_rows] = old.take(rejected_rows, axis=0)
        parameters, state = trial, trial_state

        result[active_rows[converged]] = parameters[converged]
        is_active = ~converged & np.isfinite(predicted_reduction)
        if not is_active.any():
            break
        if not is_active.all():
            state = _ObjectiveState(
                *(array.compress(is_active, axis=0) for array in state)
            )
            active_rows, parameters, lower, upper, damping, damping_growth = (
                array.compress(is_active, axis=0)
                for array in (
                    active_rows,
                    parameters,
                    lower,
                    upper,
                    damping,
                    damping_growth,
                )
            )
    return result


def _bfgs_correction(
    curvature: np.ndarray, step: np.ndarray, gradient_change: np.ndarray
) -> np.ndarray:
    """Return the damped BFGS update (Powell, 1978) that matches the curvature to the observed gradient change.

    No sum of peaks fits a histogram exactly, and Gauss-Newton alone converges slowly with nonzero residuals.
    """
    expected_change = (curvature @ step[..., None])[..., 0]
    expected_curvature, observed_curvature = (
        (step * change).sum(axis=1, keepdims=True)
        for change in (expected_change, gradient_change)
    )
    theta = np.where(
        observed_curvature >= 0.2 * expected_curvature,
        1,
        0.8 * expected_curvature / (expected_curvature - observed_curvature),
    )
    gradient_change = expected_change + theta * (gradient_change - expected_change)
    positive_term, negative_term = (
        change / np.sqrt((step * change).sum(axis=1, keepdims=True))
        for change in (gradient_change, expected_change)
    )
    update = np.stack([positive_term, negative_term], axis=-1) @ np.stack(
        [positive_term, -negative_term], axis=1
    )
    update[~np.isfinite(positive_term + negative_term).all(axis=1)] = 0
    return update


def _is_step_below_tolerance(
    step: np.ndarray, parameters: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    amp, _, log_sigma, _ = _unpack_parameters(parameters)
    scale = np.ones_like(parameters)
    _unpack_parameters(scale)[:2] = amp + 1e-4 * _unpack_parameters(upper)[0], np.exp(
        log_sigma
    )
    return (np.abs(step) < _STEP_TOLERANCE * scale).all(axis=1)


def _bounded_step(
    parameters: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    state: _ObjectiveState,
    damping: np.ndarray,
) -> np.ndarray:
    """Return the next trial parameters, fixing any that hit a bound and solving again for the rest."""
    diagonal = np.einsum("hii->hi", state.curvature)

    # The linear model underestimates the curvature in the shape parameters of a peak that is small relative
    # to the residual. Damping in proportion to its size keeps it from slowing convergence of the other peaks.
    amp, _, log_sigma, _ = _unpack_parameters(parameters)
    peak_scale = (
        100
        * np.sqrt(state.error[:, None] * _unpack_parameters(diagonal)[0])
        * (amp + 1e-12)
    )
    damping_scale = (
        diagonal
        + np.hstack(
            [
                0 * peak_scale,
                peak_scale * np.exp(-2 * log_sigma),
                peak_scale,
                peak_scale / 10,
            ]
        )
        + 1e-100
    )

    # A width changes by at most a factor of e per step.
    max_step = np.array([np.inf, np.inf, 1, np.inf]).repeat(amp.shape[1])
    at_bound = ((parameters <= lower) & (state.gradient > 0)) | (
        (parameters >= upper) & (state.gradient < 0)
    )
    lower = np.maximum(lower, parameters - max_step)
    upper = np.minimum(upper, parameters + max_step)

    def solve(rows: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        damped_curvature = state.curvature.take(rows, axis=0)
        is_fixed = at_bound.take(rows, axis=0)
        np.einsum("hii->hi", damped_curvature)[:] += damping_scale.take(
            rows, axis=0
        ) * np.where(is_fixed, 1e30, damping[rows, None])
        return np.where(
            is_fixed, 0, -np.linalg.solve(damped_curvature, gradient[..., None])[..., 0]
        )

    unclipped = parameters + solve(np.arange(len(parameters)), state.gradient)
    trial = np.clip(unclipped, lower, upper)
    clipped_rows = np.flatnonzero((trial != unclipped).any(axis=1))
    if len(clipped_rows):
        at_bound |= trial != unclipped
        base = np.where(
            at_bound[clipped_rows], trial[clipped_rows], parameters[clipped_rows]
        )
        gradient = (
            state.gradient[clipped_rows]
            + (
                state.curvature[clipped_rows]
                @ (base - parameters[clipped_rows])[..., None]
            )[..., 0]
        )
        trial[clipped_rows] = np.clip(
            base + solve(clipped_rows, gradient),
            lower[clipped_rows],
            upper[clipped_rows],
        )
    return trial


def _evaluate_objective(
    parameters: np.ndarray, targets: _FitTargets, histogram_indices: np.ndarray
) -> _ObjectiveState:
    """Evaluate the error, gradient and curvature of the selected histograms at the given parameters.

    Every Jacobian column is a linear combination of four basis series per peak. Only these series are
    evaluated at the points, and the combination is applied to their small Gram matrix.
    """
    amp, mean, log_sigma, alpha = _unpack_parameters(parameters).copy()
    inv_sigma = np.exp(-log_sigma)
    gauss_unit = inv_sigma / model.GAUSS_NORM
    lorentz_unit = inv_sigma / model.LORENTZ_NORM
    gauss_height = (1 - alpha) * amp * gauss_unit
    lorentz_height = alpha * amp * lorentz_unit

    n_histograms, n_parameters = parameters.shape
    peaks = np.stack([mean, inv_sigma, gauss_height, lorentz_height]).mT[..., None]
    error = np.empty(n_histograms)
    inner_products = np.empty((n_histograms, n_parameters, n_parameters + 1))
    chunk_size = min(n_histograms, _SERIES_SIZE // (amp.shape[1] * len(targets.xs)))
    buffer = np.empty((6 * amp.shape[1] + 1, chunk_size, len(targets.xs)))
    tiled_targets = _FitTargets(
        *(
            np.tile(array, (amp.shape[1], chunk_size, 1))
            for array in (targets.xs, targets.root_weights)
        ),
        targets.ys,
    )
    for rows in (
        slice(start, start + chunk_size) for start in range(0, n_histograms, chunk_size)
    ):
        series = _compute_basis_series(
            peaks[:, :, rows], tiled_targets, histogram_indices[rows], buffer
        )
        error[rows] = np.vecdot(series[:, -1], series[:, -1])
        np.matmul(series[:, :-1], series.mT, out=inner_products[rows])

    amp_idx, mean_idx, sigma_idx, alpha_idx = gauss, lorentz, d_shift, d_scale = (
        np.arange(n_parameters).reshape(4, -1)
    )
    coeffs = np.zeros((n_histograms, n_parameters, n_parameters))
    coeffs[:, gauss, amp_idx], coeffs[:, lorentz, amp_idx] = (
        1 - alpha
    ) * gauss_unit, alpha * lorentz_unit
    coeffs[:, d_shift, mean_idx] = inv_sigma
    (
        coeffs[:, gauss, sigma_idx],
        coeffs[:, lorentz, sigma_idx],
        coeffs[:, d_scale, sigma_idx],
    ) = (-gauss_height, -lorentz_height, 1)
    coeffs[:, gauss, alpha_idx], coeffs[:, lorentz, alpha_idx] = (
        -amp * gauss_unit,
        amp * lorentz_unit,
    )
    jacobian_products = coeffs.mT.copy() @ inner_products
    return _ObjectiveState(
        error, jacobian_products[..., -1].copy(), jacobian_products[..., :-1] @ coeffs
    )


def _compute_basis_series(
    peaks: np.ndarray,
    targets: _FitTargets,
    histogram_indices: np.ndarray,
    buffer: np.ndarray,
) -> np.ndarray:
    """Compute the weighted basis series in place in ``buffer``, returning shape (histogram, series, point).

    The series are each peak's Gaussian, Lorentzian, and derivatives with respect to shift and scale,
    followed by the residual of the whole curve. The points and weights in ``targets`` must be tiled for
    each peak and histogram.
    """
    mean, inv_sigma, gauss_height, lorentz_height = peaks
    n_peaks = len(mean)
    n_histograms = len(histogram_indices)
    series = buffer[2 * n_peaks :, :n_histograms]
    xs = targets.xs[:, :n_histograms]
    root_weights = targets.root_weights[:, :n_histograms]
    offset, squared, gauss, lorentz, d_shift, d_scale = buffer[
        :-1, :n_histograms
    ].reshape(6, n_peaks, n_histograms, -1)
    # Arithmetic on full-size arrays is faster than broadcasting, even with the extra copy.
    offset[:], squared[:] = mean, inv_sigma
    np.subtract(xs, offset, out=offset)
    offset *= squared
    np.square(offset, out=squared)
    # Clamp the exponent: underflow is slow, and the Gaussian is effectively 0 far from the peak.
    np.multiply(squared, -1 / model.GAUSS_SPREAD, out=gauss)
    np.exp(np.maximum(gauss, -100, out=gauss), out=gauss)
    gauss *= root_weights
    squared += 1
    np.divide(root_weights, squared, out=lorentz)

    d_shift[:], d_scale[:] = gauss_height, lorentz_height
    d_shift *= gauss
    d_scale *= lorentz
    np.subtract(
        series[2 * n_peaks : -1].sum(axis=0),
        targets.ys.take(histogram_indices, axis=0),
        out=series[-1],
    )

    d_shift *= 2 / model.GAUSS_SPREAD
    squared *= 0.5
    d_shift += np.divide(d_scale, squared, out=d_scale)
    d_shift *= offset
    np.multiply(d_shift, offset, out=d_scale)
    return series.transpose(1, 0, 2)
