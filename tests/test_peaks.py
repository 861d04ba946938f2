"""Tests for peak detection and fitting on hand-written and generated histograms."""

import numpy as np
import pytest

from cellfade import InputError, fit_readouts, unpack_parameters
from cellfade.operators.histograms import explode_histograms, with_peak_bins
from cellfade.operators.peak_solver import fit_peaks
from cellfade.operators.shapes import fit_quality, reconstruct
from cellfade.schema import FAMILIES, GRIDS, READOUT_ID, SOC, SOC_TIME, TARGET, VEHICLE
from tests.support import fits, plain
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import INF, NAN, make_histogram_readouts

# State-of-charge histograms and their expected peak bins.
SHAPES = {
    "spike": ([0, 0, 0, 500, 0, 0, 0, 0, 0, 0], (4,)),
    "plateau": ([0, 0, 70, 70, 70, 0, 0, 0, 0, 0], (3, 5)),
    "shoulders": ([0, 50, 80, 100, 0, 0, 0, 0, 0, 0], (2, 3, 4)),
    "level": ([9] * 10, (1, 10)),
    "ramp": (list(range(1, 11)), (10,)),
    "too small to count": ([0, 1e6, 0, 0, 0, 0, 1, 0, 0, 0], (2,)),
    "empty": ([0] * 10, ()),
}
UNUSABLE_HISTOGRAMS = {
    str(value): [5, value, *[0] * 8] for value in (None, NAN, INF, -1)
}
DEFAULT_PEAK_PARAMS = tuple(
    value for centre in SOC.centres for value in (0, centre, 1, 0.5)
)


@pytest.fixture
def readouts(spark):
    return make_histogram_readouts(
        spark,
        SOC_TIME,
        {name: bins for name, (bins, _) in SHAPES.items()} | UNUSABLE_HISTOGRAMS,
    )


def generate_histograms(grid, count):
    """Generate irregular histograms with some empty bins, at scales from 1e-3 to 1e9."""
    rng = np.random.default_rng(grid.n_bins)
    unscaled = rng.gamma(0.8, size=(count, grid.n_bins)) * (
        rng.random((count, grid.n_bins)) < 0.7
    )
    return (unscaled * 10.0 ** rng.integers(-3, 10, (count, 1)))[unscaled.any(axis=1)]


def test_detects_maxima_shoulders_and_plateau_edges_as_peaks(readouts):
    peaks_df = with_peak_bins(
        explode_histograms(readouts, [VEHICLE], [SOC_TIME])
    ).filter("status != 'unusable'")
    assert_rows(
        peaks_df.select(VEHICLE, "peak_bins"),
        [(name, peaks) for name, (_, peaks) in SHAPES.items()],
    )


def test_fit_replaces_bins_and_flags_empty_or_invalid_histograms(readouts):
    fitted_df = fit_readouts(readouts)
    assert fitted_df.columns == [
        READOUT_ID,
        VEHICLE,
        TARGET,
        *(family.name for family in FAMILIES),
        "peak_bins",
    ]
    actual = {
        name: fit
        for name, *fit in collect_rows(
            fitted_df.select(VEHICLE, f"peak_bins.{SOC_TIME.name}", SOC_TIME.name)
        )
    }
    assert actual["empty"] == [(), (0, None, *DEFAULT_PEAK_PARAMS)]
    assert all(actual[name] == [None, None] for name in UNUSABLE_HISTOGRAMS)
    assert all(
        fits.is_valid_fit(np.array(bins, float), SOC, *actual[name])
        for name, (bins, _) in SHAPES.items()
    )


def test_fit_exceeding_max_evaluations_is_marked_as_failed(readouts):
    fitted_df = fit_readouts(readouts, max_evaluations=2)
    assert collect_rows(
        fitted_df.filter("van = 'shoulders'").select(SOC_TIME.name)
    ) == [((-1, -1, *DEFAULT_PEAK_PARAMS),)]
    quality_df = fit_quality(fitted_df).filter(f"family = '{SOC_TIME.name}'")
    assert_rows(
        quality_df.select("n_broken", "n_failed", "n_undefined", "n_fitted"),
        [(4, 6, 1, 0)],
    )


def test_reconstruction_error_matches_stored_mse(readouts):
    fitted_df = fit_readouts(readouts)
    curves = dict(
        collect_rows(
            reconstruct(fitted_df, [VEHICLE])
            .filter(f"family = '{SOC_TIME.name}'")
            .drop("family")
        )
    )
    errors = dict(
        collect_rows(unpack_parameters(fitted_df, [VEHICLE], [f"{SOC_TIME.name}_mse"]))
    )
    for name, (bins, _) in SHAPES.items():
        assert np.mean(np.subtract(curves[name], bins) ** 2) == pytest.approx(
            errors[name], abs=0.0051
        )
    assert all(
        curves[name] is None and errors[name] is None for name in UNUSABLE_HISTOGRAMS
    )


def test_unpacking_parameter_subset_matches_full_unpack(spark):
    n_params = len(SOC_TIME.parameters)
    names = SOC_TIME.parameters[:5]
    rows = [
        ("odd", [1.5, None, NAN, INF, -INF] + [0.0] * (n_params - 5)),
        ("short", [1.5]),
        ("absent", None),
    ]
    params_df = spark.createDataFrame(rows, "van string, pars array<double>")
    params_df = params_df.selectExpr(
        VEHICLE, *(f"pars AS {family.name}" for family in FAMILIES)
    )
    expected = [
        ("odd", 1.5, *[None] * 4),
        ("short", *[None] * 5),
        ("absent", *[None] * 5),
    ]
    assert_rows(unpack_parameters(params_df, [VEHICLE], names), expected)
    assert_rows(
        unpack_parameters(params_df, [VEHICLE]).select(VEHICLE, *names), expected
    )


def test_error_reports_missing_bins_and_parameters(readouts):
    with pytest.raises(InputError, match="dauer_soc_3_s is absent"):
        fit_readouts(readouts.drop("dauer_soc_3_s"))
    with pytest.raises(InputError, match="pars_dauer_soc_amp_11"):
        unpack_parameters(fit_readouts(readouts), [VEHICLE], ["pars_dauer_soc_amp_11"])


@pytest.mark.parametrize("grid", GRIDS, ids=lambda grid: grid.name)
def test_fit_error_is_within_one_percent_of_independent_optimiser(grid):
    histograms = generate_histograms(grid, 80)
    for y, is_peak, params in zip(histograms, *fit_peaks(histograms, grid)):
        peak_bins = np.flatnonzero(is_peak) + 1
        assert fits.is_valid_fit(y, grid, peak_bins, params)
        peaks = fits.fitted_peaks(peak_bins, params)
        assert fits.squared_error(peaks, y, grid) <= 1.01 * fits.reoptimised_error(
            peaks, y, grid
        )


@pytest.mark.parametrize("grid", GRIDS, ids=lambda grid: grid.name)
def test_fit_is_independent_of_other_histograms_in_batch(grid):
    histograms = generate_histograms(grid, 400)
    batch_params = fit_peaks(histograms, grid)[1]
    np.testing.assert_array_equal(
        fit_peaks(histograms[::-3], grid)[1], batch_params[::-3]
    )
    np.testing.assert_array_equal(
        np.vstack([fit_peaks(y[None], grid)[1] for y in histograms[:20]]),
        batch_params[:20],
    )


def test_fit_recovers_known_peak():
    y = plain.evaluate_pseudo_voigt(np.array([1e6, 45, 4, 0.2]), np.array(SOC.centres))
    is_peak, params = fit_peaks(y[None], SOC)
    amp, mean, _, _ = fits.fitted_peaks([5], params[0])
    # The last bin is detected as a shoulder because the tail drops to the histogram's zero padding.
    assert list(np.flatnonzero(is_peak[0]) + 1) == plain.peak_bins(y, SOC) == [5, 10]
    assert (amp, mean) == pytest.approx((1e6, 45), rel=0.15)
