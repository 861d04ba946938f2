"""Tests for correlation operators on small hand-checkable inputs and on skewed vehicles split across tasks."""

import numpy as np
import pandas as pd
import pytest

from cellfade import (
    InputError,
    masked_mean_correlation,
    mean_correlation,
    pooled_correlation,
    vehicle_correlations,
)
from cellfade.operators import resampling, skew
from cellfade.operators.correlation import (
    METHODS,
    CorrelationMatrix,
    mask_partners,
    upper_pairs,
)
from cellfade.operators.correlation.large_groups import ranking
from cellfade.operators.resampling import (
    bootstrap_bounds,
    filter_to_sample,
    sample_vehicles,
)
from cellfade.operators.skew import GROUP_ROWS_SETTING
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows
from tests.support.rows import INF, NAN, make_fleet, make_sparse_fleet, to_spark
from tests.support.sessions import settings

# Split vehicles with more than ten rows so that their sorted values span several partitions.
SPLIT_GROUPS_CONF = {
    GROUP_ROWS_SETTING: 10,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

RISING = [(1, 1), (2, 2), (3, 3)]
FALLING = [(k, -k) for k in range(40)]


def get_upper_triangle(matrix):
    return matrix.cells.where("var_i < var_j")


def assert_exact_per_vehicle(spark, pdf, method):
    variables = list(pdf.select_dtypes("float"))
    expected = []
    for vehicle, rows in plain.group_by_vehicle(pdf):
        not_null = rows[variables].notna().to_numpy(int)
        cells = plain.cells(
            variables, plain.matrix(rows[variables], method), not_null.T @ not_null
        )
        expected += [
            (vehicle, *cell) for cell in cells if cell[:2] in upper_pairs(variables)
        ]
    assert_rows(
        vehicle_correlations(to_spark(spark, pdf), upper_pairs(variables), method),
        expected,
    )


@pytest.mark.parametrize(
    "method, r",
    [("pearson", 13 / np.sqrt(5 * 50)), ("spearman", 0.8), ("kendall", 2 / 3)],
)
def test_matches_known_values_ignoring_null_nan_and_inf(spark, method, r):
    rows = [(1, 1), (2, 3), (3, 2), (4, 10), (None, 5), (5, NAN), (INF, 0), (6, -INF)]
    actual_df = vehicle_correlations(
        make_fleet(spark, ["x", "y"], {"a": rows}), [("x", "y")], method
    )
    assert_rows(actual_df, [("a", "x", "y", r, 4)])


def test_mean_weights_vehicles_equally_and_skips_undefined_correlations(spark):
    data = {
        "short": RISING,
        None: RISING,
        "long": FALLING,
        "single": [(1, 1)],
        "flat": [(1, 0.1), (2, 0.1)],
    }
    cells = mean_correlation(make_fleet(spark, ["x", "y"], data), ["x", "y"]).cells
    assert_rows(
        cells,
        [
            ("x", "x", 1, 4),
            ("x", "y", 1 / 3, 3),
            ("y", "x", 1 / 3, 3),
            ("y", "y", 1, 3),
        ],
    )


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_pooled_matrix_drops_incomplete_rows_and_keeps_diagonal(spark, method):
    df = make_fleet(
        spark,
        ["x", "y", "z"],
        {"a": [(1, 2, 5), (2, 4, 5)], "b": [(3, 6, 5), (4, -9, None)]},
    )
    matrix = pooled_correlation(df, ["x", "y", "z"], method)
    assert_rows(
        matrix.to_square(), [("x", 1, 1, None), ("y", 1, 1, None), ("z", None, None, 1)]
    )
    assert matrix.without_empty_variables().variables == ("x", "y")


def test_pooled_spearman_is_exact_with_duplicates_nulls_and_empty_partitions(
    spark, monkeypatch
):
    pdf = make_sparse_fleet({"a": 200, None: 100}).drop(columns="absent")
    pdf["rare"] *= np.where(pdf.index % 2, 1, -1)
    pdf.loc[pdf.index % 50 == 0, "whole"] = -INF
    pdf, variables = pd.concat([pdf, pdf[:80]]), list(pdf.select_dtypes("float"))
    complete_rows = pdf[variables].replace(-INF, NAN).dropna()
    r = np.where(np.eye(len(variables)), 1, plain.matrix(complete_rows, "spearman"))
    monkeypatch.setattr(ranking, "_LISTED_BYTES", 1000)
    with settings(
        spark,
        {GROUP_ROWS_SETTING: 100, "spark.sql.execution.arrow.maxRecordsPerBatch": 9},
    ):
        matrix = pooled_correlation(
            to_spark(spark, pdf).repartition(5, "van"), variables, "spearman"
        )
        assert_rows(
            matrix.cells,
            plain.cells(variables, r, np.full(r.shape, len(complete_rows))),
        )


def test_pooled_spearman_without_complete_rows_defines_only_diagonal(spark):
    matrix = pooled_correlation(
        make_fleet(spark, ["x", "y"], {None: [(1, None), (NAN, 2)]}),
        ["x", "y"],
        "spearman",
    )
    assert_rows(
        matrix.cells,
        [("x", "x", 1, 0), ("x", "y", None, 0), ("y", "x", None, 0), ("y", "y", 1, 0)],
    )


def test_pooled_spearman_is_exact_with_very_large_group_row_limit(spark):
    n_rows = 80_000 * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows, numPartitions=2).selectExpr("id AS x", "-id AS y")
    with settings(spark, {GROUP_ROWS_SETTING: 10**9}):
        assert_rows(
            get_upper_triangle(pooled_correlation(df, ["x", "y"], "spearman")),
            [("x", "y", -1, n_rows)],
        )


def test_matrix_with_only_empty_variables_has_no_cells(spark):
    matrix = mean_correlation(
        make_fleet(spark, ["x", "y"], {"a": [(1, 7), (2, 7)]}), ["x", "y"]
    ).without_empty_variables()
    assert (
        matrix.cells.count(),
        matrix.to_square().count(),
        matrix.to_square().columns,
    ) == (0, 0, ["col_names"])


def test_square_layout_round_trip_preserves_order_and_special_characters(spark):
    names = ["speicher_soh_%", "a.b c'd"]
    matrix = mean_correlation(
        make_fleet(spark, names, {"a": FALLING}), names, "spearman"
    )
    square_df = matrix.to_square()
    assert square_df.columns[1:] == [row[0] for row in collect_rows(square_df)] == names
    assert_rows(
        CorrelationMatrix.from_square(square_df).cells, matrix.cells.drop("n_vehicles")
    )


def test_mask_applies_only_when_both_variables_have_mask_columns(spark):
    names = ["dauer_x_s", "dauer_y_s", "other"]
    rows = [(1, 1, 1), (2, 2, 2)]
    df = make_fleet(
        spark,
        names,
        {"kept": rows, "erased": [(1, 2, 1), (2, 1, 2)], "unlisted": rows, None: rows},
    )
    mask = make_fleet(
        spark,
        ["x_s", "y_s"],
        {"kept": RISING, "erased": [(1, 5), (2, 5)], None: RISING},
    )
    assert mask_partners(names, mask) == {"dauer_x_s": "x_s", "dauer_y_s": "y_s"}
    expected = [
        ("dauer_x_s", "dauer_y_s", 1, 1),
        ("dauer_x_s", "other", 1, 2),
        ("dauer_y_s", "other", 0, 2),
    ]
    assert_rows(get_upper_triangle(masked_mean_correlation(df, mask, names)), expected)


def test_mask_without_matching_columns_only_filters_vehicles(spark):
    df = make_fleet(spark, ["x", "y"], {"a": RISING, "b": FALLING})
    mask = make_fleet(spark, ["minutes"], {"b": [(1,)]})
    assert_rows(
        get_upper_triangle(masked_mean_correlation(df, mask, ["x", "y"])),
        [("x", "y", -1, 1)],
    )


def test_error_names_unsupported_methods_and_invalid_columns(spark):
    df = make_fleet(spark, ["x", "y"], {"a": RISING})
    with pytest.raises(ValueError, match="cosine"):
        mean_correlation(df, ["x", "y"], "cosine")
    with pytest.raises(ValueError, match="kendall"):
        pooled_correlation(df, ["x", "y"], "kendall")
    with pytest.raises(InputError, match="van is string, z is absent"):
        mean_correlation(df, ["x", "van", "z"])


@pytest.mark.parametrize("method", METHODS)
def test_skewed_vehicle_correlations_are_exact(spark, method):
    with settings(spark, SPLIT_GROUPS_CONF):
        assert_exact_per_vehicle(
            spark,
            make_sparse_fleet({"endurance": 700, None: 260, "taxi": 11, "small": 9}),
            method,
        )


def test_spearman_is_exact_when_skewed_vehicles_have_different_null_patterns(spark):
    pdf = make_sparse_fleet({"endurance": 500, None: 120, "small": 9})
    pdf.loc[pdf.van.isna(), "coarse"] = np.nan
    pdf["rare"] *= np.where(pdf.index % 2, 1, -1)
    small_batch_conf = {
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 9,
    }
    with settings(spark, SPLIT_GROUPS_CONF | small_batch_conf):
        assert_exact_per_vehicle(spark, pdf, "spearman")


def test_results_are_exact_when_heavy_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 2)
    with settings(spark, {GROUP_ROWS_SETTING: 10}):
        assert_exact_per_vehicle(
            spark,
            make_sparse_fleet({"a": 150, "b": 40, None: 30, "d": 20, "e": 5}),
            "spearman",
        )


def test_vehicle_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(3000).selectExpr("nullif(string(id % 1001), '0') AS van")
    sample = sorted(collect_rows(sample_vehicles(df, one_in=10, at_least=5)), key=str)
    assert len(set(sample)) == 101
    assert (
        sorted(
            collect_rows(sample_vehicles(df.repartition(5), one_in=10, at_least=5)),
            key=str,
        )
        == sample
    )
    assert sample_vehicles(df, one_in=10, at_least=300).count() == 300
    assert_rows(
        filter_to_sample(df, sample_vehicles(df, one_in=10, at_least=5)).distinct(),
        sample,
    )


def test_bootstrap_matches_normal_confidence_interval_for_large_fleet(spark):
    correlations_df = spark.range(40_000).selectExpr(
        "'x' AS variable", "id AS van", "-1 + pow(id / 40000, 8) / 1000 AS r"
    )
    mean, std_error = correlations_df.selectExpr(
        "avg(r)", "stddev_pop(r) / 200"
    ).first()
    _, low, high = bootstrap_bounds(
        correlations_df, level=0.95, n_replicates=4_000
    ).first()
    assert ((mean - low) / std_error, (high - mean) / std_error) == pytest.approx(
        (1.96, 1.96), abs=0.15
    )


def test_bootstrap_resamples_observed_values_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_VEHICLES_PER_BUCKET", 50)
    correlations_df = spark.range(1000).selectExpr(
        "'x' AS variable", "id AS van", "IF(id < 2, 1D, 0D) AS r"
    )
    # The draw count of the two outlier vehicles follows Poisson(2), whose 2.5% and 97.5% quantiles are 0 and 5.
    for df in (correlations_df, correlations_df.repartition(3)):
        assert_rows(
            bootstrap_bounds(df, level=0.95, n_replicates=4_000), [("x", 0, 0.005)]
        )
