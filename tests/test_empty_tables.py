"""Tests that every analysis runs on empty readout tables and still returns its per-column rows."""

import pytest

from cellfade.queries.catalogue import ANALYSES
from tests.support import plain
from tests.support.compare import collect_rows
from tests.support.folders import write_empty_copy

PER_BIN_COLUMN_QUERIES = (
    "bootstrap_relevance_intervals",
    "collinearity_clusters",
    "correlation_refresh",
    "increment_correlation",
    "lab_field_relevance_gap",
    "pooled_vs_vehicle_correlation",
    "relevance_stability",
    "target_correlation_spread",
)
FULL_MATRIX_QUERIES = (
    "approx_global_spearman",
    "global_pearson_matrix",
    "mean_pearson_matrix",
    "sampled_field_correlation",
)


@pytest.fixture(scope="module")
def empty(tiny, tmp_path_factory):
    return write_empty_copy(tiny, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def row_counts(tiny):
    groups = plain.supplied_groups(tiny)
    n_members = sum(map(len, groups.values()))
    return {
        **dict.fromkeys(PER_BIN_COLUMN_QUERIES, 102),
        **dict.fromkeys(FULL_MATRIX_QUERIES, 103**2),
        "compression_comparison": 3 * len(groups),
        "correlation_matrix_wide": 7,
        "feature_datasets_build": 4,
        "feature_groups": n_members,
        "fit_quality_report": 22,
        "group_cohesion": n_members - len(groups),
        "lab_field_usage_coverage": 60,
        "masked_mean_correlation": 17**2,
        "masked_score_correlation": (len(groups) + 1) ** 2,
        "mean_kendall_matrix": 17**2,
        "pca_explained_variance": len(groups),
        "threshold_sweep": 16,
        "variable_profile": 103 + 104,
    }


@pytest.mark.parametrize("name", ANALYSES)
def test_row_count_on_empty_input(spark, empty, row_counts, name):
    assert len(collect_rows(ANALYSES[name](spark, str(empty)))) == row_counts.get(
        name, 0
    )
