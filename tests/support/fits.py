"""Helpers for validating fitted peak parameters against invariants and an independent optimiser."""

from collections import defaultdict

import numpy as np

from tests.support import plain
from tests.support.compare import plain as plain_value


def bounds(y: np.ndarray, grid) -> tuple[np.ndarray, np.ndarray]:
    initial_params = plain.initial_peak_params(y, grid)
    lower = [
        (0, centre - grid.search_width, 0.01, 0) for _, centre, _, _ in initial_params
    ]
    upper = [
        (20 * height + 0.01, centre + grid.search_width, 100, 1)
        for height, centre, _, _ in initial_params
    ]
    return np.ravel(lower), np.ravel(upper)


def fitted_peaks(peak_bins, params) -> np.ndarray:
    return np.reshape(params[2:], (-1, 4))[np.array(peak_bins, dtype=int) - 1].ravel()


def squared_error(peaks: np.ndarray, y: np.ndarray, grid) -> float:
    xs, ys = plain.interpolate_histogram(y, grid)
    return ((plain.evaluate_pseudo_voigt(peaks, xs) - ys) ** 2).sum()


def reoptimised_error(
    peaks: np.ndarray, y: np.ndarray, grid, max_iterations: int = 25
) -> float:
    """Return the squared error after re-optimising ``peaks`` with a numerical Jacobian on all interpolated points."""
    (xs, ys), (lower, upper) = plain.interpolate_histogram(y, grid), bounds(y, grid)
    error = ((plain.evaluate_pseudo_voigt(peaks, xs) - ys) ** 2).sum()
    for _ in range(max_iterations):
        deltas = np.diag((upper - lower) * 1e-8)
        jacobian = (
            np.array(
                [
                    plain.evaluate_pseudo_voigt(peaks + delta, xs)
                    - plain.evaluate_pseudo_voigt(peaks - delta, xs)
                    for delta in deltas
                ]
            )
            / 2e-8
        )
        gradient = jacobian @ (plain.evaluate_pseudo_voigt(peaks, xs) - ys)
        free_mask = ~(
            ((peaks <= lower) & (gradient > 0))
            | ((peaks >= upper * (1 - 1e-12)) & (gradient < 0))
        )
        hessian = jacobian[free_mask] @ jacobian[free_mask].T
        best_peaks = peaks
        for damping in 10.0 ** np.arange(-8, 3, 2):
            step = np.zeros(len(peaks))
            step[free_mask] = np.linalg.solve(
                hessian + damping * np.diag(np.diag(hessian) + error),
                -gradient[free_mask],
            )
            trial_peaks = np.clip(peaks + step * (upper - lower), lower, upper)
            if (
                trial_error := (
                    (plain.evaluate_pseudo_voigt(trial_peaks, xs) - ys) ** 2
                ).sum()
            ) < error * (1 - 1e-9):
                best_peaks, error = trial_peaks, trial_error
        if best_peaks is peaks:
            break
        peaks = best_peaks
    return error


def is_valid_fit(y: np.ndarray, grid, peak_bins, params) -> bool:
    defaults = np.array([(0, centre, 1, 0.5) for centre in grid.centres])
    if plain.status(y) == "unusable" or params is None:
        return plain.status(y) == "unusable" and peak_bins is None and params is None
    if plain.status(y) == "empty":
        return len(peak_bins) == 0 and tuple(params) == (0, None, *defaults.ravel())
    if list(peak_bins) != plain.peak_bins(y, grid):
        return False
    peaks, (lower, upper) = fitted_peaks(peak_bins, params), bounds(y, grid)
    non_peak_indices = [k - 1 for k in grid.bins if k not in peak_bins]
    return (
        (
            np.reshape(params[2:], (-1, 4))[non_peak_indices]
            == defaults[non_peak_indices]
        ).all()
        and ((lower <= peaks) & (peaks <= upper)).all()
        and np.allclose(
            params[:2], plain.compute_fit_errors(peaks, y, grid), rtol=1e-9, atol=1e-9
        )
        and squared_error(peaks, y, grid)
        < squared_error(plain.initial_peak_params(y, grid), y, grid) / 2
    )


def assert_fits(
    actual: list[tuple], histograms: list[tuple], n_reoptimised: int = 60
) -> None:
    """Assert that every histogram has a valid fit and that re-optimising a sample of fits barely improves them.

    ``actual`` holds (*labels, family, peak bins, parameters) rows; ``histograms`` comes from the ``plain`` module.
    """
    assert len(actual) == len(histograms)
    fits_by_labels = defaultdict(list)
    for *labels, peak_bins, params in actual:
        fits_by_labels[tuple(labels)].append((peak_bins, params))
    fit_by_histogram = {}
    for labels, family, y in histograms:
        candidates, key = fits_by_labels[(*plain_value(labels), family.name)], (
            family.grid,
            y.tobytes(),
        )
        if key not in fit_by_histogram:
            fit_by_histogram[key] = next(
                (fit for fit in candidates if is_valid_fit(y, family.grid, *fit)), None
            )
        assert (
            fit_by_histogram[key] in candidates
        ), f"no right fit for {family.name} {y} in {candidates[:2]}"

    fits_with_peaks = [
        (grid, np.frombuffer(y), fit)
        for (grid, y), fit in fit_by_histogram.items()
        if fit[0]
    ]
    for k in np.random.default_rng(0).permutation(len(fits_with_peaks))[:n_reoptimised]:
        grid, y, fit = fits_with_peaks[k]
        peaks = fitted_peaks(*fit)
        assert squared_error(peaks, y, grid) <= 1.01 * reoptimised_error(peaks, y, grid)
