"""Test histogram, peak and stored shape queries against a per-histogram reference implementation."""

from collections import defaultdict

import numpy as np
import pandas as pd

from cellfade.queries import histograms
from cellfade.schema import (
    CHARGE_COUNT,
    FAMILIES,
    JOINT_COLUMNS,
    READOUT_ID,
    SOC_TIME,
    TEMPERATURE_TIME,
    VEHICLE,
)
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas, collect_rows
from tests.support.fits import assert_fits


def get_usable_histograms(folder):
    return [
        item
        for item in plain.extract_histograms(folder.table("readouts"))
        if plain.status(item[2]) == "usable"
    ]


def extract_stored_arrays(shapes):
    keys = list(shapes[[READOUT_ID, VEHICLE]].itertuples(index=False))
    return [
        (key, family, plain.parse_stored_array(array, family))
        for family in FAMILIES
        for key, array in zip(keys, shapes[family.name])
    ]


def test_histogram_arrays(spark, folder):
    expected = [
        (
            *key,
            family.name,
            family.grid.name,
            y,
            plain.status(y),
            None if plain.status(y) == "unusable" else y.sum(),
        )
        for key, family, y in plain.extract_histograms(folder.table("readouts"))
    ]
    assert_rows(histograms.histogram_arrays(spark, str(folder)), expected)


def test_histogram_interpolation(spark, folder):
    expected = [
        (*key, family.name, *plain.interpolate_histogram(y, family.grid))
        for key, family, y in plain.extract_histograms(
            folder.table("lab_readouts"), (SOC_TIME, TEMPERATURE_TIME, CHARGE_COUNT)
        )
        if plain.status(y) != "unusable"
    ]
    assert_rows(histograms.histogram_refined_curves(spark, str(folder)), expected)


def test_histogram_peaks(spark, folder):
    expected = []
    for key, family, y in get_usable_histograms(folder):
        for k in plain.peak_bins(y, family.grid):
            centre = family.grid.centres[k - 1]
            height = y[k - 1]
            width = family.grid.search_width
            expected.append(
                (
                    *key,
                    family.name,
                    k,
                    centre,
                    height,
                    20 * height + 0.01,
                    centre - width,
                    centre + width,
                )
            )
    assert_rows(histograms.histogram_peaks(spark, str(folder)), expected)


def test_initial_curve_errors(spark, folder):
    expected = []
    for key, family, y in get_usable_histograms(folder):
        peaks = plain.initial_peak_params(y, family.grid)
        expected.append(
            (
                *key,
                family.name,
                len(peaks),
                *plain.compute_fit_errors(peaks, y, family.grid),
            )
        )
    assert_rows(histograms.start_curve_errors(spark, str(folder)), expected)


def test_field_readout_fits(spark, folder):
    actual = collect_rows(histograms.histogram_fit_job(spark, str(folder)))
    assert_fits(actual, plain.extract_histograms(folder.table("readouts")), 400)


def test_lab_fit_backfill_by_month(spark, folder):
    lab = folder.table("lab_readouts")
    lab = lab.assign(month=lab.readout_time.dt.strftime("%Y-%m").fillna("unknown"))
    expected = plain.extract_histograms(lab, keep=("month", READOUT_ID, VEHICLE))
    assert_fits(collect_rows(histograms.lab_fit_backfill(spark, str(folder))), expected)


def test_fleet_mean_histogram_fits(spark, folder):
    readouts = plain.add_vehicle_labels(
        folder.table("readouts").dropna(subset=VEHICLE), folder
    )
    group_columns = ["pack_type", "climate_zone"]
    expected = []
    for family in FAMILIES:
        columns = list(family.columns)
        lifetime_totals = (
            readouts[(readouts[columns] >= 0).all(axis=1)]
            .groupby([*group_columns, VEHICLE])[columns]
            .max()
        )
        for group_key, rows in lifetime_totals.groupby(level=group_columns):
            expected.append(
                (*group_key, family.name, len(rows), rows.mean().to_numpy())
            )
    result = histograms.fleet_histogram_fit(spark, str(folder))
    assert_rows(result.drop("peak_bins", "pars"), expected)
    rows, families_by_name = collect_rows(result), {
        family.name: family for family in FAMILIES
    }
    assert_fits(
        [(*row[:3], *row[5:]) for row in rows],
        [(row[:2], families_by_name[row[2]], np.array(row[4])) for row in rows],
    )


def test_peak_pattern_counts(spark, folder):
    vehicles_by_pattern = defaultdict(lambda: ([], []))
    for origin_index, table_name in enumerate(("readouts", "lab_readouts")):
        for (_, vehicle_id), family, y in plain.extract_histograms(
            folder.table(table_name)
        ):
            status = plain.status(y)
            pattern = (
                ",".join(map(str, plain.peak_bins(y, family.grid)))
                if status == "usable"
                else status
            )
            vehicles_by_pattern[family.name, pattern][origin_index].append(vehicle_id)
    expected = [
        (*key, len(field), len(set(field) - {None}), len(lab), len(set(lab) - {None}))
        for key, (field, lab) in vehicles_by_pattern.items()
    ]
    assert_rows(histograms.peak_pattern_census(spark, str(folder)), expected)


def test_lab_coverage_of_field_usage(spark, folder):
    def get_lifetime_seconds(table_name):
        readouts = folder.table(table_name)
        return (
            readouts[list(JOINT_COLUMNS)]
            .clip(lower=0)
            .fillna(0)
            .groupby(readouts[VEHICLE])
            .max()
        )

    usage_tables = (
        get_lifetime_seconds("readouts"),
        get_lifetime_seconds("lab_readouts"),
    )
    expected = []
    totals = [table.to_numpy().sum() or np.nan for table in usage_tables]
    for k, column in enumerate(JOINT_COLUMNS):
        seconds = np.array([table[column].sum() for table in usage_tables])
        vehicle_counts = [(table[column] > 0).sum() for table in usage_tables]
        expected.append(
            (
                k // 6 + 1,
                k % 6 + 1,
                *seconds,
                *vehicle_counts,
                *seconds / totals,
                seconds[0] > 0 == seconds[1],
            )
        )
    assert_rows(histograms.lab_field_usage_coverage(spark, str(folder)), expected)


def test_stored_peak_parameters(spark, folder):
    expected = [
        (*key, family.name, k, *peak, *params[:2])
        for key, family, params in extract_stored_arrays(folder.table("shape_readouts"))
        if params is not None
        for k, peak in enumerate(params[2:].reshape(-1, 4), 1)
        if peak[0] > 0
    ]
    assert_rows(histograms.shape_parameter_table(spark, str(folder)), expected)


def test_shape_reconstruction(spark, folder):
    expected = []
    for key, family, params in extract_stored_arrays(folder.table("shape_readouts")):
        is_valid = (
            params is not None
            and params[0] != -1
            and np.isfinite(params[2:]).all()
            and (params[4::4] > 0).all()
        )
        expected.append(
            (
                *key,
                family.name,
                (
                    plain.evaluate_pseudo_voigt(
                        params[2:], np.array(family.grid.centres)
                    )
                    if is_valid
                    else None
                ),
            )
        )
    assert_rows(histograms.shape_reconstruction(spark, str(folder)), expected)


def test_fit_quality_report(spark, folder):
    shapes = folder.table("shape_readouts")
    actual = to_pandas(histograms.fit_quality_report(spark, str(folder)))
    assert len(actual) == len(FAMILIES)
    for family in FAMILIES:
        row = actual.set_index("family").loc[family.name]
        arrays = [
            plain.parse_stored_array(array, family) for array in shapes[family.name]
        ]
        error_pairs = [array[:2] for array in arrays if array is not None]
        errors = pd.DataFrame(error_pairs, columns=["mse", "mape"], dtype=float)
        n_failed = (errors.mse == -1).sum()
        fitted = errors[errors.mse != -1].dropna()
        counts = [
            len(shapes) - len(errors),
            n_failed,
            len(errors) - n_failed - len(fitted),
            len(fitted),
        ]
        assert list(row[["n_broken", "n_failed", "n_undefined", "n_fitted"]]) == counts
        assert np.isclose(row.mean_mape, fitted.mape.mean(), equal_nan=True)
        for metric, quantile in (("mse", 0.5), ("mape", 0.5), ("mape", 0.95)):
            assert plain.is_quantile(
                row[f"{metric}_p{round(100 * quantile)}"],
                fitted[metric],
                quantile,
                slack=0.01,
            )


def test_dominant_peak_drift(spark, folder):
    expected = []
    for vehicle_id, rows in plain.group_by_vehicle(
        folder.table("shape_readouts").dropna(subset=[VEHICLE, "readout_time"])
    ):
        elapsed_years = (
            rows.readout_time - rows.readout_time.min()
        ).dt.total_seconds() / (365.25 * 86400)
        for family in FAMILIES:
            points = []
            for elapsed, array in zip(elapsed_years, rows[family.name]):
                params = plain.parse_stored_array(array, family)
                peaks = [] if params is None else enumerate(params[2:].reshape(-1, 4))
                if candidates := [
                    (amp, -k, mean)
                    for k, (amp, mean, _, _) in peaks
                    if amp > 0 and np.isfinite(mean)
                ]:
                    points.append((elapsed, *max(candidates)[1:]))
            if points:
                times, bins, positions = np.array(points).T
                drift = (
                    np.cov(times, positions)[0, 1] / times.var(ddof=1)
                    if np.ptp(times)
                    else None
                )
                expected.append(
                    (
                        vehicle_id,
                        family.name,
                        len(points),
                        len(set(bins)),
                        positions.mean(),
                        drift,
                    )
                )
    assert_rows(histograms.shape_peak_drift(spark, str(folder)), expected)
