"""Tests for PLS and PCA compression on small hand-checkable inputs and on skewed vehicles split across tasks."""

from math import sqrt

import pytest

from cellfade import (
    FeatureGroup,
    InputError,
    pls_scores,
    pooled_pca_scores,
    vehicle_pca_scores,
)
from cellfade.operators import skew
from cellfade.operators.comparison import compare_collinearity, compare_methods
from cellfade.operators.pca import explained_variance
from cellfade.operators.pls import (
    model_terms,
    pls_models,
    pls_outcomes,
    score_with_models,
)
from cellfade.schema import READOUT_ID, VEHICLE
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.rows import INF, NAN, make_fleet, make_sparse_fleet, to_spark
from tests.support.sessions import settings

SOH_COLUMN = "speicher_soh_%"
COLUMNS = [SOH_COLUMN, "a", "b"]
GROUPS = [FeatureGroup("b", ("b", "a"))]

# Vehicle ID -> (input rows, expected scores, expected fit status).
PLS_CASES = {
    "together": (
        [(99, 1, 10), (98, 2, 20), (97, 3, 30)],
        [-sqrt(2), 0, sqrt(2)],
        "fitted",
    ),
    "opposed": (
        [(99, 3, 10), (98, 2, 20), (97, 1, 30)],
        [sqrt(2), 0, -sqrt(2)],
        "fitted",
    ),
    None: ([(99, 0.1, 10), (98, 0.1, 20), (97, 0.1, 30)], [-1, 0, 1], "fitted"),
    "single": ([(99, 1, 10)], [10], "too_few_rows"),
    "member gap": (
        [(99, None, 10), (98, 2, 20), (97, 3, INF)],
        [10, 20, None],
        "missing_values",
    ),
    "health gap": (
        [(NAN, 1, 10), (98, 2, 20), (98, 3, 30)],
        [10, 20, 30],
        "missing_values",
    ),
    "stuck": (
        [(90.1, 1, 10), (90.1, 2, 20), (90.1, 3, 30)],
        [0, 0, 0],
        "constant_target",
    ),
    "frozen": (
        [(99, 1, 0.1), (98, 1, 0.1), (97, 1, 0.1)],
        [0.1, 0.1, 0.1],
        "no_signal",
    ),
    "unrelated": ([(99, 1, 1), (98, 5, 5), (97, 1, 1)], [1, 5, 1], "no_signal"),
}


@pytest.fixture
def readouts(spark):
    return make_fleet(
        spark, COLUMNS, {vehicle: case[0] for vehicle, case in PLS_CASES.items()}
    )


def test_pls_scores_and_fallbacks(readouts):
    scores = pls_scores(readouts, GROUPS, SOH_COLUMN)
    assert scores.columns == [READOUT_ID, VEHICLE, SOH_COLUMN, "pls_n2_b"]
    expected = [
        (f"{vehicle}{i}", score)
        for vehicle, case in PLS_CASES.items()
        for i, score in enumerate(case[1])
    ]
    assert_rows(scores.select(READOUT_ID, "pls_n2_b"), expected)


def test_pls_outcomes_counts_vehicles_by_status(readouts):
    statuses = [case[2] for case in PLS_CASES.values()]
    actual_df = pls_outcomes(readouts, GROUPS, SOH_COLUMN).select(
        "status", "n_vehicles"
    )
    assert_rows(
        actual_df, [(status, statuses.count(status)) for status in set(statuses)]
    )


def test_stored_models_reproduce_fitted_scores(readouts):
    terms = model_terms(pls_models(readouts, GROUPS, SOH_COLUMN))
    scored_df = score_with_models(
        readouts.drop(SOH_COLUMN), terms, GROUPS, [READOUT_ID]
    )
    fitted_scores = {
        vehicle: scores
        for vehicle, (_, scores, status) in PLS_CASES.items()
        if status == "fitted"
    }
    expected = [
        (f"{vehicle}{i}", score)
        for vehicle, scores in fitted_scores.items()
        for i, score in enumerate(scores)
    ]
    assert_rows(scored_df.filter("used_model").select(READOUT_ID, "score"), expected)


def test_null_id_rows_contribute_to_fit_and_duplicate_ids_do_not_fan_out(spark):
    df = make_fleet(spark, COLUMNS, {"v": PLS_CASES["together"][0]}).replace(
        {"v0": None, "v1": "v2"}, subset=[READOUT_ID]
    )
    assert_rows(
        pls_scores(df, GROUPS, SOH_COLUMN),
        [("v2", "v", 98, 0), ("v2", "v", 97, sqrt(2))],
    )


def test_no_feature_groups_yields_no_score_columns(spark, readouts):
    with settings(spark, {skew.GROUP_ROWS_SETTING: 2}):
        actual_df = pls_scores(readouts, [], SOH_COLUMN)
        assert (actual_df.columns, actual_df.count()) == (
            [READOUT_ID, VEHICLE, SOH_COLUMN],
            readouts.count(),
        )


def test_no_feature_groups_yields_empty_reports(readouts):
    assert_rows(pls_models(readouts, [], SOH_COLUMN), [])
    assert_rows(compare_methods(readouts, [], SOH_COLUMN), [])
    assert_rows(explained_variance(readouts, []), [])
    assert_rows(
        compare_collinearity(readouts, [], SOH_COLUMN).drop("n_vehicles"),
        [(SOH_COLUMN, SOH_COLUMN, 1, 1)],
    )


def test_error_names_missing_member_column(readouts):
    with pytest.raises(InputError, match="a is absent"):
        pls_scores(readouts.drop("a"), GROUPS, SOH_COLUMN)


def test_vehicle_pca_is_centred_and_skips_incomplete_rows(spark):
    data = {
        "line": [(None, 0, 0), (1, 3, -4), (1, 6, -8), (1, 99, NAN)],
        "single": [(1, 5, 5)],
    }
    scores = vehicle_pca_scores(
        make_fleet(spark, COLUMNS, data), GROUPS, SOH_COLUMN
    ).select(READOUT_ID, "pca_n2_b")
    assert_rows(
        scores,
        [("line0", 5), ("line1", 0), ("line2", -5), ("line3", None), ("single0", 0)],
    )


def test_pooled_pca_is_not_centred_and_uses_rows_complete_in_all_blocks(spark):
    df = make_fleet(
        spark,
        ["a", "b", "c"],
        {"v": [(3, 4, 1), (6, 8, 2)], "w": [(9, 12, 4), (50, 0, None)]},
    )
    scores = pooled_pca_scores(df, {"first": ["a", "b"], "second": ["c"]})
    assert_rows(scores, [("v0", 5, 1), ("v1", 10, 2), ("w0", 15, 4)])


@pytest.mark.parametrize("max_heavy_keys", [skew.MAX_HEAVY_KEYS, 2])
@pytest.mark.parametrize(
    "method, compress", [("pls", pls_scores), ("pca", vehicle_pca_scores)]
)
def test_skewed_vehicle_scores_match_reference(
    spark, monkeypatch, method, compress, max_heavy_keys
):
    pdf = make_sparse_fleet({"endurance": 400, None: 60, "taxi": 30, "small": 8}).drop(
        columns="absent"
    )
    pdf = pdf[pdf.drop(columns=VEHICLE).notna().all(axis=1) | (pdf[VEHICLE] == "taxi")]
    groups = {"smooth": ["coarse", "constant", "smooth"], "rare": ["rare", "whole"]}
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", max_heavy_keys)
    with settings(spark, {skew.GROUP_ROWS_SETTING: 10}):
        scores = compress(
            to_spark(spark, pdf),
            [FeatureGroup(seed, tuple(names)) for seed, names in groups.items()],
        )
        # Values near 1e9 limit the reference implementation's precision to about seven decimal places.
        assert_rows(
            scores, plain.build_feature_table(pdf, groups, method), tolerance=1e-5
        )
