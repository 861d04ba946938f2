"""Tests for analysis results against their reference SQL definitions, run in DuckDB."""

import duckdb
import pytest

from cellfade.queries.catalogue import ANALYSES
from cellfade.queries.sql import load_sql
from tests.support.compare import assert_rows
from tests.support.folders import FACT_TABLES, REFERENCE_TABLES

DEFINITIONS = {
    "histogram_features_job": "pls_scores",
    "pls_vehicle_models": "pls_models",
    "pls_fallback_report": "pls_outcomes",
    "field_correlation_job": "field_matrix",
    "lab_correlation_job": "lab_matrix",
    "global_pearson_matrix": "pooled_pearson_matrix",
    "global_spearman_matrix": "pooled_spearman_matrix",
    "vehicle_pearson_matrices": "vehicle_pearson_matrices",
    "mean_pearson_matrix": "mean_pearson_matrix",
    "target_correlation_spread": "correlation_spread",
    "pooled_vs_vehicle_correlation": "correlation_levels",
    "increment_correlation": "increment_correlations",
    "relevant_features": "relevant_features",
    "feature_groups": "feature_groups",
    "relevance_stability": "relevance_stability",
    "lab_field_relevance_gap": "relevance_gap",
    "histogram_arrays": "histogram_arrays",
    "histogram_peaks": "histogram_peaks",
    "peak_pattern_census": "peak_patterns",
    "lab_field_usage_coverage": "usage_coverage",
    "field_lab_integration": "integrated_readouts",
    "readout_validation": "readout_faults",
    "readout_upsert": "readouts_after_changes",
    "variable_profile": "variable_profile",
    "histogram_marginal_check": "marginal_mismatches",
    "stream_readout_intake": "latest_deliveries",
    "stream_latest_vehicle_state": "vehicle_health",
    "stream_vehicle_correlation": "running_correlations",
    "stream_weekly_health": "weekly_health",
    "stream_readout_changes": "readouts_after_changes",
}


@pytest.fixture(scope="module")
def database(tiny_damaged):
    with duckdb.connect() as connection:
        for name in (*FACT_TABLES, *REFERENCE_TABLES):
            connection.from_arrow(tiny_damaged.arrow(name)).create(name)
        yield connection


@pytest.mark.parametrize("analysis", DEFINITIONS)
def test_result_matches_sql_definition(spark, tiny_damaged, database, analysis):
    result = ANALYSES[analysis](spark, str(tiny_damaged))
    expected = database.sql(load_sql(DEFINITIONS[analysis]))
    assert result.columns == expected.columns
    assert_rows(result, expected.fetchall())
