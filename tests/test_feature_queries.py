"""Test feature grouping and dimensionality reduction against per-vehicle reference fits."""

from collections import Counter

import numpy as np
import pandas as pd

from cellfade.operators.scores import unpivot_scores
from cellfade.plans.end_to_end import extract_shape_features
from cellfade.queries import features
from cellfade.schema import BLOCKS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.tables import Table
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas


def expected_histogram_features(folder, method="pls"):
    return plain.build_feature_table(
        folder.table("readouts"), plain.supplied_groups(folder), method
    )


def expected_shape_features(folder):
    return plain.build_feature_table(
        plain.unpack_shapes(folder.table("shape_readouts")),
        plain.supplied_groups(folder, "_pvfit"),
    )


def combine_field_and_lab_scores(field, lab):
    groups = plain.groups(
        *(plain.to_square_matrix(plain.fleet_cells(pdf)) for pdf in (field, lab))
    )
    tables = {
        origin: plain.build_feature_table(pdf, groups)
        for origin, pdf in (("field", field), ("lab", lab))
    }
    return plain.to_long_format(
        pd.concat(tables, names=["origin", None]).reset_index("origin")
    )


def test_histogram_features(spark, folder):
    assert_rows(
        features.histogram_features_job(spark, str(folder)),
        plain.to_long_format(expected_histogram_features(folder)),
    )


def test_shape_features(spark, folder):
    assert_rows(
        features.shape_features_job(spark, str(folder)),
        plain.to_long_format(expected_shape_features(folder)),
    )


def test_histogram_feature_correlation_matrix(spark, folder):
    expected = plain.fleet_cells(expected_histogram_features(folder).round(9))
    assert_rows(
        features.histogram_features_correlation_job(spark, str(folder)), expected
    )


def test_shape_feature_correlation_matrix(spark, folder):
    expected = plain.fleet_cells(expected_shape_features(folder).round(9))
    assert_rows(features.shape_features_correlation_job(spark, str(folder)), expected)


def test_feature_datasets_build_lists_output_tables(spark, folder):
    expected = []
    for name, table in (
        ("histogram_features", expected_histogram_features(folder)),
        ("shape_features", expected_shape_features(folder)),
    ):
        variables = list(plain.to_square_matrix(plain.fleet_cells(table.round(9))))
        expected.append((name, None, len(table), list(table)))
        expected.append(
            (f"{name}_correlation", name, len(variables), ["col_names", *variables])
        )
    assert_rows(features.feature_datasets_build(spark, str(folder)), expected)


def test_histogram_features_from_raw_readouts(spark, folder):
    expected = combine_field_and_lab_scores(
        folder.table("readouts"), folder.table("lab_readouts")
    )
    assert_rows(features.lab_field_end_to_end(spark, str(folder)), expected)


def test_shape_features_are_consistent_with_stored_fits(spark, folder, tmp_path):
    result = extract_shape_features(
        spark, folder.path("readouts"), folder.path("lab_readouts"), str(tmp_path)
    )
    field, lab = (
        to_pandas(Table(spark, str(tmp_path), f"{origin}_fits").read())
        for origin in ("field", "lab")
    )
    assert (len(field), len(lab)) == (
        len(folder.table("readouts")),
        len(folder.table("lab_readouts")),
    )
    expected = combine_field_and_lab_scores(
        *(
            plain.unpack_shapes(fits).replace([np.inf, -np.inf], np.nan)
            for fits in (field, lab)
        )
    )
    # A parameter at its bound varies only in the least significant digits, and z-scoring amplifies that noise.
    assert_rows(unpivot_scores(result), expected, tolerance=1e-6)


def test_score_refresh_applies_change_feed(spark, folder):
    readouts = folder.table("readouts")
    feed = folder.table("readout_updates")
    latest_changes = plain.get_latest_changes(feed)
    old_rows = readouts[readouts[READOUT_ID].isin(latest_changes[READOUT_ID])]
    new_rows = latest_changes[latest_changes.change_type != "delete"]
    affected_vehicles = {*old_rows[VEHICLE], *new_rows[VEHICLE]}
    expected = plain.to_long_format(
        plain.build_feature_table(
            plain.apply_upserts(readouts, feed), plain.supplied_groups(folder)
        )
    )
    expected["refreshed"] = [
        vehicle_id in affected_vehicles for vehicle_id in expected[VEHICLE]
    ]
    assert_rows(features.score_refresh(spark, str(folder)), expected)


def test_pls_vehicle_models(spark, folder):
    expected = []
    for vehicle_id, rows in plain.group_by_vehicle(folder.table("readouts")):
        for seed, members in plain.supplied_groups(folder).items():
            if model := plain.fit_pls_model(rows, members)[1]:
                expected += [
                    (vehicle_id, member, seed, len(rows), *values)
                    for member, *values in zip(members, *model)
                ]
    assert_rows(features.pls_vehicle_models(spark, str(folder)), expected)


def test_pls_fallback_counts(spark, folder):
    vehicle_counts, row_counts = Counter(), Counter()
    for _, rows in plain.group_by_vehicle(folder.table("readouts")):
        for seed, members in plain.supplied_groups(folder).items():
            key = (seed, plain.fit_pls_model(rows, members)[0])
            vehicle_counts[key] += 1
            row_counts[key] += len(rows)
    expected = [(*key, vehicle_counts[key], row_counts[key]) for key in vehicle_counts]
    assert_rows(features.pls_fallback_report(spark, str(folder)), expected)


def test_pca_vehicle_scores(spark, folder):
    expected = plain.to_long_format(expected_histogram_features(folder, "pca"))
    assert_rows(
        features.pca_vehicle_scores(spark, str(folder)), expected, tolerance=1e-6
    )


def test_pca_global_scores(spark, folder):
    rows = folder.table("readouts").dropna(subset=plain.BINS)
    blocks = {
        f"pca_{name}": rows[list(columns)].to_numpy()
        for name, columns in BLOCKS.items()
    }
    scores = {
        name: x @ plain.first_principal_component(x) if len(x) else []
        for name, x in blocks.items()
    }
    assert_rows(
        features.pca_global_scores(spark, str(folder)),
        rows[[READOUT_ID]].assign(**scores),
        tolerance=1e-6,
    )


def test_pca_explained_variance(spark, folder):
    def explained_variance_ratio(rows):
        if len(rows) < 2 or (rows.nunique() == 1).all():
            return np.nan
        return np.linalg.eigvalsh(rows.cov())[-1] / rows.var().sum()

    expected = []
    for seed, members in plain.supplied_groups(folder).items():
        complete_rows = folder.table("readouts").dropna(subset=members)
        ratios = pd.Series(
            [
                explained_variance_ratio(rows[members])
                for _, rows in plain.group_by_vehicle(complete_rows)
            ],
            dtype=float,
        )
        global_stats = (
            len(members),
            len(complete_rows),
            explained_variance_ratio(complete_rows[members]),
        )
        expected.append(
            (seed, *global_stats, ratios.count(), ratios.mean(), ratios.min())
        )
    assert_rows(features.pca_explained_variance(spark, str(folder)), expected)


def test_compression_method_comparison(spark, folder):
    scores = [
        expected_histogram_features(folder, method).iloc[:, 3:].round(6)
        for method in ("pca", "pls")
    ]
    rows = folder.table("readouts").dropna(subset=READOUT_ID).join(scores)
    expected = []
    for seed, members in plain.supplied_groups(folder).items():
        columns = {"seed": seed} | {
            method: f"{method}_n{len(members)}_{seed}" for method in ("pca", "pls")
        }
        corr_matrices = plain.vehicle_matrices(
            rows, [TARGET, *columns.values()], "spearman"
        )
        r = pd.DataFrame(corr_matrices[:, 0, 1:], columns=list(columns)).dropna()
        expected += [
            (seed, method, len(r), r[method].mean(), r[method].abs().mean())
            for method in columns
        ]
    assert_rows(features.compression_comparison(spark, str(folder)), expected)


def test_collinearity_before_and_after_compression(spark, folder):
    feature_table = expected_histogram_features(folder).round(9)
    readouts = folder.table("readouts").dropna(subset=READOUT_ID)
    variables = list(feature_table.columns[2:])
    after = plain.vehicle_matrices(feature_table, variables, "spearman")
    before = plain.vehicle_matrices(
        readouts, [TARGET, *plain.supplied_groups(folder)], "spearman"
    )
    (r_scores, counts), (r_raw, _) = plain.mean_and_count(
        after + 0 * before
    ), plain.mean_and_count(before + 0 * after)
    assert_rows(
        features.masked_score_correlation(spark, str(folder)),
        plain.cells(variables, r_scores, r_raw, counts),
    )


def test_pca_global_features_per_group(spark, folder):
    rows, components = folder.table("readouts"), {}
    for seed, members in plain.supplied_groups(folder).items():
        rows, members = rows.dropna(subset=members), sorted(members)
        components[f"pca_n{len(members)}_{seed}"] = (
            members,
            plain.first_principal_component(rows[members].to_numpy()),
        )
    expected = [
        (readout_id, name, score)
        for name, (members, component) in components.items()
        for readout_id, score in zip(rows[READOUT_ID], rows[members] @ component)
    ]
    assert_rows(
        features.pca_global_features_job(spark, str(folder)), expected, tolerance=1e-6
    )
