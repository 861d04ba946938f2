"""Tests for feature selection against reference implementations that loop over the matrices."""

import itertools

import numpy as np
import pandas as pd

from cellfade.queries import selection
from cellfade.schema import TARGET
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas
from tests.support.plain import BINS, HEALTH_AND_BINS


def test_relevant_features(spark, folder):
    expected = [
        (name, round(r.mean(), 9), r.count())
        for name, r in plain.health_correlations(folder.table("lab_readouts")).items()
        if plain.is_relevant(r.mean())
    ]
    assert_rows(selection.relevant_features(spark, str(folder)), expected)


def test_feature_groups_from_supplied_matrices(spark, sample):
    field_corr, lab_corr = plain.supplied_matrices(sample)
    expected = [
        (
            member,
            group_no,
            seed,
            lab_corr.at[member, TARGET],
            None if member == seed else field_corr.at[seed, member],
        )
        for group_no, (seed, members) in enumerate(
            plain.supplied_groups(sample).items(), 1
        )
        for member in members
    ]
    assert_rows(selection.feature_groups(spark, str(sample)), expected)


def test_collinearity_clusters(spark, folder):
    r = plain.to_square_matrix(
        plain.mean_cells(folder.table("readouts"), BINS, "spearman")
    ).to_numpy()
    adjacency = (np.abs(r) > 0.9) & ~np.eye(len(BINS), dtype=bool)
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(len(BINS), dtype=bool), len(BINS)
    )
    expected = [
        (name, min(itertools.compress(BINS, cluster)), cluster.sum(), edges.sum())
        for name, cluster, edges in zip(BINS, reachable, adjacency)
    ]
    assert_rows(selection.collinearity_clusters(spark, str(folder)), expected)


def test_threshold_sweep(spark, folder):
    field_corr, lab_corr = (
        plain.to_square_matrix(plain.fleet_cells(folder.table(name)))
        for name in ("readouts", "lab_readouts")
    )
    expected = []
    for thresholds in itertools.product((0.7, 0.8, 0.9, 0.95), (0.8, 0.85, 0.9, 0.95)):
        groups = plain.groups(field_corr, lab_corr, *thresholds)
        sizes = [len(members) for members in groups.values()]
        expected.append((*thresholds, len(groups), sum(sizes), list(groups), sizes))
    assert_rows(selection.threshold_sweep(spark, str(folder)), expected)


def test_feature_groups_by_pack_type(spark, folder):
    lab_corr = plain.supplied_matrices(folder)[1]
    expected = []
    for pack_type, pdf in plain.add_vehicle_labels(
        folder.table("readouts"), folder
    ).groupby("pack_type"):
        field_corr = plain.to_square_matrix(plain.fleet_cells(pdf, HEALTH_AND_BINS))
        for group_no, (seed, members) in enumerate(
            plain.groups(field_corr, lab_corr).items(), 1
        ):
            for name in members:
                expected.append(
                    (
                        pack_type,
                        name,
                        group_no,
                        seed,
                        None if name == seed else field_corr.at[seed, name],
                    )
                )
    assert_rows(selection.feature_groups_by_pack_type(spark, str(folder)), expected)


def test_leave_one_pack_out_relevance_stability(spark, folder):
    expected = []
    for name, r in plain.health_correlations(folder.table("lab_readouts")).items():
        r = r.dropna()
        means = pd.Series(
            [np.delete(r.to_numpy(), k).mean() for k in range(len(r)) if len(r) > 1],
            dtype=float,
        )
        n_flips = (plain.is_relevant(means) != plain.is_relevant(r.mean())).sum()
        expected.append((name, r.mean(), len(r), means.min(), means.max(), n_flips))
    assert_rows(selection.relevance_stability(spark, str(folder)), expected)


def test_bootstrap_intervals(spark, folder):
    actual = to_pandas(
        selection.bootstrap_relevance_intervals(spark, str(folder))
    ).set_index("variable")
    assert sorted(actual.index) == sorted(BINS)
    rng = np.random.default_rng(1)
    for name, r in plain.health_correlations(folder.table("lab_readouts")).items():
        r, row = r.dropna().to_numpy(), actual.loc[name]
        assert row.n_vehicles == len(r)
        if not len(r):
            assert row[["r", "r_low", "r_high"]].isna().all()
            continue
        q01, q05, q95, q99 = np.quantile(
            rng.choice(r, (20_000, len(r))).mean(axis=1), [0.01, 0.05, 0.95, 0.99]
        )
        assert abs(row.r - r.mean()) < 1e-9
        assert (
            q01 - 1e-9 <= row.r_low <= q05 + 1e-9
            and q95 - 1e-9 <= row.r_high <= q99 + 1e-9
        )


def test_lab_field_relevance_gap(spark, folder):
    lab_corr, field_corr = (
        plain.health_correlations(folder.table(name)).mean()
        for name in ("lab_readouts", "readouts")
    )
    labels = {
        (True, True): "both",
        (True, False): "lab",
        (False, True): "field",
        (False, False): "neither",
    }
    expected = [
        (name, a, b, a - b, labels[plain.is_relevant(a), plain.is_relevant(b)])
        for name, a, b in zip(BINS, lab_corr, field_corr)
    ]
    assert_rows(selection.lab_field_relevance_gap(spark, str(folder)), expected)


def test_cohesion_of_supplied_groups(spark, folder):
    supplied_corr = plain.supplied_matrices(folder)[0]
    expected = []
    for seed, members in plain.supplied_groups(folder).items():
        matrices = plain.vehicle_matrices(folder.table("readouts"), members, "spearman")
        for member, r in (
            pd.DataFrame(matrices[:, members.index(seed)], columns=members)
            .drop(columns=seed)
            .items()
        ):
            n_collinear = (r.round(9).abs() > 0.9).sum()
            is_cohesive = abs(np.round(r.mean(), 9)) > 0.9
            expected.append(
                (
                    member,
                    seed,
                    supplied_corr.at[seed, member],
                    r.mean(),
                    r.count(),
                    n_collinear,
                    is_cohesive,
                )
            )
    assert_rows(selection.group_cohesion(spark, str(folder)), expected)


def test_forward_selection(spark, folder):
    pdf = folder.table("readouts")[HEALTH_AND_BINS].dropna()
    standardised = (pdf - pdf.mean()) / pdf.std().where(pdf.nunique() > 1, np.inf)

    def compute_r_squared(columns):
        x = standardised[columns].to_numpy()
        y = standardised[TARGET].to_numpy()
        return 1 - ((y - x @ np.linalg.lstsq(x, y)[0]) ** 2).sum() / (y**2).sum()

    selected, expected = [], []
    while pdf[TARGET].nunique() > 1 and len(selected) < 5:
        scores = {
            name: compute_r_squared([*selected, name])
            for name in BINS
            if name not in selected
        }
        best_feature = next(
            name
            for name, score in scores.items()
            if score >= max(scores.values()) - 1e-9
        )
        if scores[best_feature] - (expected[-1][2] if expected else 0) < 1e-9:
            break
        selected.append(best_feature)
        expected.append((len(selected), best_feature, scores[best_feature]))
    assert_rows(selection.forward_feature_selection(spark, str(folder)), expected)
