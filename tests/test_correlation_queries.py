"""Tests for correlation queries against pandas and brute-force pairwise reference implementations."""

import numpy as np
import pandas as pd

from cellfade.queries import correlations
from cellfade.schema import DISCHARGE_AH, SOC_TIME, TARGET, TEMPERATURE_TIME, VEHICLE
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.plain import BINS, HEALTH_AND_BINS

HEALTH_AND_TIMES = [TARGET, *SOC_TIME.columns, *TEMPERATURE_TIME.columns]


def expected_pooled_cells(folder, method):
    complete_rows = folder.table("readouts")[HEALTH_AND_BINS].dropna()
    r = plain.matrix(complete_rows, method)
    np.fill_diagonal(r, 1)
    return plain.cells(HEALTH_AND_BINS, r, np.full(r.shape, len(complete_rows)))


def test_field_matrix(spark, folder):
    assert_rows(
        correlations.field_correlation_job(spark, str(folder)),
        plain.fleet_cells(folder.table("readouts")),
    )


def test_lab_matrix(spark, folder):
    assert_rows(
        correlations.lab_correlation_job(spark, str(folder)),
        plain.fleet_cells(folder.table("lab_readouts")),
    )


def test_shape_matrix(spark, folder):
    cells = plain.fleet_cells(plain.unpack_shapes(folder.table("shape_readouts")))
    assert_rows(
        correlations.shape_correlation_job(spark, str(folder)),
        [cell for cell in cells if cell[0] <= cell[1]],
    )


def test_pooled_pearson(spark, folder):
    assert_rows(
        correlations.global_pearson_matrix(spark, str(folder)),
        expected_pooled_cells(folder, "pearson"),
    )


def test_pooled_spearman(spark, folder):
    expected = plain.drop_empty_variables(expected_pooled_cells(folder, "spearman"))
    assert_rows(correlations.global_spearman_matrix(spark, str(folder)), expected)


def test_approx_spearman_is_within_tolerance(spark, folder):
    expected = expected_pooled_cells(folder, "spearman")
    assert_rows(
        correlations.approx_global_spearman(spark, str(folder)),
        expected,
        tolerance=0.01,
    )


def test_per_vehicle_pearson_matrices(spark, folder):
    variables = [TARGET, *SOC_TIME.columns]
    expected = []
    for vehicle, rows in plain.group_by_vehicle(folder.table("readouts")):
        not_null = rows[variables].notna().to_numpy(int)
        cells = plain.cells(
            variables, plain.matrix(rows[variables], "pearson"), not_null.T @ not_null
        )
        expected += [
            (vehicle, *cell)
            for cell in cells
            if variables.index(cell[0]) <= variables.index(cell[1])
        ]
    assert_rows(correlations.vehicle_pearson_matrices(spark, str(folder)), expected)


def test_mean_pearson(spark, folder):
    expected = plain.mean_cells(folder.table("readouts"), HEALTH_AND_BINS, "pearson")
    assert_rows(correlations.mean_pearson_matrix(spark, str(folder)), expected)


def test_mean_kendall(spark, folder):
    expected = plain.mean_cells(folder.table("readouts"), HEALTH_AND_TIMES, "kendall")
    assert_rows(correlations.mean_kendall_matrix(spark, str(folder)), expected)


def test_masked_mean(spark, folder):
    mask = folder.table("mask_readouts")
    mask_cols = [
        next((name for name in mask.columns[1:] if name in variable), None)
        for variable in HEALTH_AND_TIMES
    ]
    indices = [k for k, mask_col in enumerate(mask_cols) if mask_col]
    masks = dict(plain.group_by_vehicle(mask))
    matrices = [np.full((17, 17), np.nan)]
    for vehicle, rows in plain.group_by_vehicle(folder.table("readouts")):
        if vehicle is not None and vehicle in masks:
            r = plain.matrix(rows[HEALTH_AND_TIMES], "pearson")
            r[np.ix_(indices, indices)] += 0 * plain.matrix(
                masks[vehicle][[mask_cols[k] for k in indices]], "pearson"
            )
            matrices.append(r)
    assert len(indices) == 13
    expected = plain.cells(HEALTH_AND_TIMES, *plain.mean_and_count(np.array(matrices)))
    assert_rows(correlations.masked_mean_correlation(spark, str(folder)), expected)


def test_masked_spearman_of_all_bins(spark, folder):
    variables = list(dict.fromkeys(HEALTH_AND_TIMES + BINS))
    indices = [0, *range(3, 15)]
    mask_cols = ["soh_pct", *(variables[k].removeprefix("dauer_") for k in indices[1:])]
    masks = dict(plain.group_by_vehicle(folder.table("mask_readouts")))
    matrices = [np.full((103, 103), np.nan)]
    for vehicle, rows in plain.group_by_vehicle(folder.table("readouts")):
        if vehicle is not None and vehicle in masks:
            r = plain.matrix(rows[variables], "spearman")
            r[np.ix_(indices, indices)] += 0 * plain.matrix(
                masks[vehicle][mask_cols], "spearman"
            )
            matrices.append(r)
    expected = plain.drop_empty_variables(
        plain.cells(variables, *plain.mean_and_count(np.array(matrices)))
    )
    assert_rows(correlations.masked_spearman_matrix(spark, str(folder)), expected)


def test_square_layout(spark, folder):
    variables = [TARGET, *DISCHARGE_AH.columns]
    means, _ = plain.mean_and_count(
        plain.vehicle_matrices(folder.table("readouts"), variables, "spearman")
    )
    expected = pd.DataFrame({"col_names": variables, "col_idx": range(7)}).join(
        pd.DataFrame(means, columns=variables)
    )
    assert_rows(correlations.correlation_matrix_wide(spark, str(folder)), expected)


def test_correlation_spread_across_vehicles(spark, folder):
    expected = [
        (
            name,
            r.count(),
            r.mean(),
            r.std(),
            r.min(),
            r.dropna().median(),
            r.max(),
            plain.is_relevant(r).sum(),
        )
        for name, r in plain.health_correlations(folder.table("readouts")).items()
    ]
    assert_rows(correlations.target_correlation_spread(spark, str(folder)), expected)


def test_pooled_within_and_between_vehicle_correlations(spark, folder):
    readouts, expected = folder.table("readouts"), []
    within, counts = plain.mean_and_count(
        plain.vehicle_matrices(readouts, HEALTH_AND_BINS, "pearson")[:, 0, 1:]
    )
    for name, r_within, n_vehicles in zip(BINS, within, counts):
        rows = readouts[[VEHICLE, name, TARGET]].dropna(subset=[name, TARGET])
        means = rows.groupby(VEHICLE, dropna=False).mean().round(9)
        r_pooled, r_between = (
            plain.correlation(pdf[name], pdf[TARGET]) for pdf in (rows, means)
        )
        expected.append((name, len(rows), n_vehicles, r_pooled, r_within, r_between))
    assert_rows(
        correlations.pooled_vs_vehicle_correlation(spark, str(folder)), expected
    )


def test_increment_correlation(spark, folder):
    snapshots = (
        folder.table("readouts")
        .groupby([VEHICLE, "readout_time"])[HEALTH_AND_BINS]
        .max()
    )
    deltas = snapshots.groupby(level=VEHICLE).diff().round(6)
    expected = []
    for name in BINS:
        valid = deltas.loc[(deltas[name] >= 0) & deltas[TARGET].notna(), [name, TARGET]]
        expected.append(
            (
                name,
                len(valid),
                (deltas[name] < 0).sum(),
                plain.correlation(valid[name], valid[TARGET]),
            )
        )
    assert_rows(correlations.increment_correlation(spark, str(folder)), expected)


def test_correlations_before_and_after_upsert(spark, folder):
    readouts = folder.table("readouts")
    snapshots = [
        plain.health_correlations(rows)
        for rows in (
            readouts,
            plain.apply_upserts(readouts, folder.table("readout_updates")),
        )
    ]
    before, after = (
        {name: (r.mean(), r.count()) for name, r in snapshot.items()}
        for snapshot in snapshots
    )
    expected = [(name, *before[name], *after[name]) for name in BINS]
    assert_rows(correlations.correlation_refresh(spark, str(folder)), expected)


def test_small_fleet_sample_includes_all_vehicles(spark, sample):
    readouts = sample.table("readouts")
    fleet_size = len(plain.group_by_vehicle(readouts))
    expected = [
        (*cell, fleet_size)
        for cell in plain.mean_cells(readouts, HEALTH_AND_BINS, "spearman")
    ]
    assert_rows(correlations.sampled_field_correlation(spark, str(sample)), expected)
