"""Test health and usage models against row-level reference fits and evaluate them on held-out vehicles."""

import numpy as np
import pytest

from cellfade.operators import usage
from cellfade.operators.batches import create_local_df
from cellfade.operators.neighbours import find_nearest_neighbours
from cellfade.operators.skew import GROUP_ROWS_SETTING
from cellfade.queries import models
from cellfade.schema import READOUT_ID, TARGET, VEHICLE
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas
from tests.support.plain import BINS
from tests.support.sessions import settings

ESTIMATORS = [
    (models.soh_estimation, "readouts"),
    (models.soh_from_shapes, "shape_readouts"),
]


def split(rows):
    rows_with_vehicle = rows.dropna(subset=VEHICLE)
    is_held_out = np.array(
        [
            vehicle_id.endswith(("1", "2", "3", "4"))
            for vehicle_id in rows_with_vehicle[VEHICLE]
        ],
        dtype=bool,
    )
    return (
        rows_with_vehicle[~is_held_out & rows_with_vehicle[TARGET].between(0, 100)],
        rows_with_vehicle[is_held_out],
    )


def test_lab_model_matches_reference_pls_deflation(spark, folder):
    members = [
        member for group in plain.supplied_groups(folder).values() for member in group
    ]
    lab = folder.table("lab_readouts").dropna(subset=[TARGET, *members])
    field = folder.table("readouts")
    nonconstant = [name for name in members if lab[name].nunique() > 1]
    x_lab, x_field = (
        (
            (rows[nonconstant] - lab[nonconstant].mean()) / lab[nonconstant].std()
        ).to_numpy()
        for rows in (lab, field)
    )
    y = (lab[TARGET] - lab[TARGET].mean()).to_numpy()
    predicted = np.full(len(field), lab[TARGET].mean())
    for _ in range(min(3, len(nonconstant), len(lab) - 1)):
        weights = x_lab.T @ y / np.linalg.norm(x_lab.T @ y)
        lab_scores = x_lab @ weights
        field_scores = x_field @ weights
        loadings = x_lab.T @ lab_scores / (lab_scores @ lab_scores)
        slope = y @ lab_scores / (lab_scores @ lab_scores)
        x_lab = x_lab - np.outer(lab_scores, loadings)
        x_field = x_field - np.outer(field_scores, loadings)
        y = y - slope * lab_scores
        predicted = predicted + slope * field_scores
    expected = field[[READOUT_ID, VEHICLE, TARGET]].assign(predicted_soh=predicted)
    assert_rows(models.soh_lab_to_field(spark, str(folder)), expected)


@pytest.mark.parametrize("estimate, table", ESTIMATORS)
def test_every_held_out_row_has_prediction_in_valid_range(
    spark, folder, estimate, table
):
    result = estimate(spark, str(folder))
    assert_rows(
        result.drop("predicted_soh"),
        split(folder.table(table))[1][[READOUT_ID, VEHICLE, TARGET]],
    )
    assert to_pandas(result).predicted_soh.between(0, 100).all()


@pytest.mark.parametrize("estimate, table", ESTIMATORS)
def test_held_out_mae_is_below_half_of_mean_baseline(spark, large, estimate, table):
    train, _ = split(large.table(table))
    predictions = to_pandas(estimate(spark, str(large))).query(f"0 <= {TARGET} <= 100")
    baseline_mae = (train[TARGET].mean() - predictions[TARGET]).abs().mean()
    assert (
        predictions.predicted_soh - predictions[TARGET]
    ).abs().mean() < baseline_mae / 2


def test_cross_validation(spark, folder):
    rows = folder.table("readouts").dropna(subset=[VEHICLE, *BINS])
    rows = rows[(rows[VEHICLE] != "") & rows[TARGET].between(0, 100)]
    folds = np.array([ord(vehicle_id[-1]) % 5 for vehicle_id in rows[VEHICLE]])
    groups = plain.supplied_groups(folder)
    expected = []
    for name, features in {
        "all": BINS,
        "grouped": sum(groups.values(), []),
        "seeds": list(groups),
    }.items():
        for fold in set(folds):
            train, test, errors = rows[folds != fold], rows[folds == fold], (None, None)
            if len(train) > 1:
                nonconstant = [
                    feature for feature in features if train[feature].nunique() > 1
                ]
                x_train, x_test = (
                    (
                        (subset[nonconstant] - train[nonconstant].mean())
                        / train[nonconstant].std()
                    ).to_numpy()
                    for subset in (train, test)
                )
                x_augmented = np.vstack(
                    [x_train, np.sqrt(0.1 * len(x_train)) * np.eye(len(nonconstant))]
                )
                weights = np.linalg.lstsq(
                    x_augmented,
                    np.r_[
                        train[TARGET] - train[TARGET].mean(), np.zeros(len(nonconstant))
                    ],
                )[0]
                residuals = train[TARGET].mean() + x_test @ weights - test[TARGET]
                errors = (np.sqrt((residuals**2).mean()), residuals.abs().mean())
            expected.append((name, fold, len(features), len(train), len(test), *errors))
    assert_rows(models.feature_set_benchmark(spark, str(folder)), expected)


def build_usage_profiles(readouts):
    lifetime_totals = (
        readouts[BINS].clip(lower=0).fillna(0).groupby(readouts[VEHICLE]).max()
    )
    time_histograms = [lifetime_totals[BINS[:10]], lifetime_totals[BINS[70:76]]]
    soc, temperature = (
        histogram.div(histogram.sum(axis=1), axis=0) for histogram in time_histograms
    )
    return soc.join(temperature).dropna()


def test_usage_clusters(spark, folder):
    profiles = build_usage_profiles(folder.table("readouts"))
    result = models.usage_clusters(spark, str(folder))
    assert_rows(
        result.select(VEHICLE, "profile"), zip(profiles.index, profiles.to_numpy())
    )

    actual = to_pandas(result)
    n_clusters = min(5, len(profiles.drop_duplicates()))
    assert set(actual.cluster_no) == set(range(n_clusters))
    if n_clusters:
        points = np.stack(actual.profile)
        centroids = np.array(
            [points[actual.cluster_no == k].mean(axis=0) for k in range(n_clusters)]
        )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        assert np.allclose(
            actual.distance, distances[np.arange(len(actual)), actual.cluster_no]
        )
        assert (distances.argmin(axis=1) == actual.cluster_no).mean() >= 0.99


@pytest.mark.parametrize("n_outliers", [0, 1])
def test_clustering_converges_on_near_duplicate_profiles(spark, n_outliers):
    points = np.random.default_rng(0).normal(0.125, 0.00002, (3000, 16))
    points[:n_outliers] = 1
    actual = to_pandas(
        usage.cluster_profiles(
            create_local_df(spark, zip(points), "profile array<double>").coalesce(1), 5
        )
    )
    points = np.stack(actual.profile)
    centroids = np.array(
        [points[actual.cluster_no == k].mean(axis=0) for k in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == actual.cluster_no
    ).mean() >= 0.99


def test_clustering_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(usage, "_CLUSTERING_ATTEMPTS", 1)
    monkeypatch.setattr(usage, "_SETTLED_SHARE", 2)
    with pytest.raises(RuntimeError, match="no 5 settled clusters"):
        usage.cluster_profiles(
            create_local_df(spark, zip(np.eye(16)), "profile array<double>"), 5
        )


def test_nearest_lab_packs(spark, folder):
    field = build_usage_profiles(folder.table("readouts"))
    lab = build_usage_profiles(folder.table("lab_readouts"))
    actual = (
        to_pandas(models.nearest_lab_pack(spark, str(folder)))
        .set_index(VEHICLE)
        .sort_index()
    )
    assert list(actual.index) == list(field.index)
    distances = np.linalg.norm(field.to_numpy()[:, None] - lab.to_numpy(), axis=2)
    assert np.allclose(
        actual.distance,
        distances[np.arange(len(field)), lab.index.get_indexer(actual.lab_van)],
        0,
        1e-12,
    )
    assert (actual.distance <= 1.05 * distances.min(axis=1) + 1e-12).all()
    protocols = (
        folder.table("lab_readouts")
        .dropna(subset="test_protocol")
        .groupby(VEHICLE)
        .test_protocol.min()
    )
    assert list(actual.test_protocol) == [
        protocols.get(vehicle_id) for vehicle_id in actual.lab_van
    ]


def test_nearest_neighbours_are_exact_with_zero_tolerance_on_skewed_data(spark):
    rng = np.random.default_rng(0)
    candidates = rng.random((900, 3))
    queries = np.vstack([rng.random((400, 3)) * 2, np.full((200, 3), 0.5)])
    datasets = (
        ((str(k), point) for k, point in enumerate(points))
        for points in (queries, candidates)
    )
    distances = np.linalg.norm(queries[:, None] - candidates, axis=2)
    with settings(spark, {GROUP_ROWS_SETTING: 20}):
        actual = find_nearest_neighbours(
            *(
                create_local_df(spark, rows, "name string, point array<double>")
                for rows in datasets
            )
        )
        assert_rows(
            actual,
            [(str(k), str(row.argmin()), row.min()) for k, row in enumerate(distances)],
        )
