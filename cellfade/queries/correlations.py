"""Correlation matrices and analyses of each bin column's correlation with state of health (SOH)."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators import correlation, relevance
from cellfade.operators.increments import increment_correlations
from cellfade.plans import matrices, refresh
from cellfade.schema import (
    BIN_COLUMNS,
    DISCHARGE_AH,
    SOC_TIME,
    TARGET,
    TEMPERATURE_TIME,
)
from cellfade.sources.inputs import (
    LAB_READOUTS,
    MASK_READOUTS,
    READOUT_UPDATES,
    READOUTS,
    SHAPE_READOUTS,
)
from cellfade.sources.workspace import new_folder

HEALTH_AND_BINS = (TARGET, *BIN_COLUMNS)
HEALTH_AND_TIMES = (TARGET, *SOC_TIME.columns, *TEMPERATURE_TIME.columns)


def field_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's mean per-vehicle Spearman matrix of SOH and all bin columns."""
    return matrices.build_field_matrix(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    ).cells


def lab_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-pack Spearman matrix of all numeric lab columns."""
    return matrices.build_lab_matrix(
        spark, LAB_READOUTS.path_in(data_dir), new_folder(spark)
    ).cells


def shape_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-vehicle Spearman matrix of SOH and all peak parameters, listing each pair once."""
    matrix = matrices.build_shape_matrix(
        spark, SHAPE_READOUTS.path_in(data_dir), new_folder(spark)
    )
    return matrix.cells.filter("var_i <= var_j")


def sampled_field_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the field correlation matrix from a deterministic 10% sample of the vehicles."""
    return matrices.estimate_field_matrix(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )


def global_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled Pearson matrix over all complete readouts."""
    return correlation.pooled_correlation(
        READOUTS.load(spark, data_dir), HEALTH_AND_BINS, "pearson"
    ).cells


def global_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pooled Spearman matrix over all complete readouts, dropping constant variables."""
    matrix = correlation.pooled_correlation(
        READOUTS.load(spark, data_dir), HEALTH_AND_BINS, "spearman"
    )
    return matrix.without_empty_variables().cells


def approx_global_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the pooled Spearman matrix over all complete readouts using sketch-based ranks."""
    return correlation.approximate_spearman(
        READOUTS.load(spark, data_dir), HEALTH_AND_BINS
    ).cells


def vehicle_pearson_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's Pearson matrix of SOH and time per state of charge."""
    pairs = correlation.upper_pairs([TARGET, *SOC_TIME.columns])
    return correlation.vehicle_correlations(
        READOUTS.load(spark, data_dir), pairs, "pearson"
    )


def mean_pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-vehicle Pearson matrix of SOH and all bin columns."""
    return correlation.mean_correlation(
        READOUTS.load(spark, data_dir), HEALTH_AND_BINS, "pearson"
    ).cells


def mean_kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean per-vehicle Kendall matrix of SOH and time per state of charge and temperature."""
    return correlation.mean_correlation(
        READOUTS.load(spark, data_dir), HEALTH_AND_TIMES, "kendall"
    ).cells


def masked_mean_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Pearson matrix over the vehicles and variable pairs also covered by the workshop readouts."""
    readouts_df = READOUTS.load(spark, data_dir)
    mask_df = MASK_READOUTS.load(spark, data_dir)
    return correlation.masked_mean_correlation(
        readouts_df, mask_df, HEALTH_AND_TIMES
    ).cells


def masked_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean Spearman matrix of SOH and all bin columns, where also defined in the workshop readouts."""
    input_paths = (READOUTS.path_in(data_dir), MASK_READOUTS.path_in(data_dir))
    return matrices.build_masked_matrix(spark, *input_paths, new_folder(spark)).cells


def correlation_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean Spearman matrix of SOH and discharged Ah per temperature in wide format."""
    matrix = correlation.mean_correlation(
        READOUTS.load(spark, data_dir), [TARGET, *DISCHARGE_AH.columns], "spearman"
    )
    return matrix.to_square(position="col_idx")


def target_correlation_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each bin column's correlation with SOH varies across vehicles."""
    return relevance.correlation_spread(READOUTS.load(spark, data_dir), BIN_COLUMNS)


def pooled_vs_vehicle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bin column's pooled, within-vehicle and between-vehicle correlation with SOH."""
    return relevance.correlation_levels(READOUTS.load(spark, data_dir), BIN_COLUMNS)


def increment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate usage increments between readouts with the SOH loss over the same interval."""
    return increment_correlations(READOUTS.load(spark, data_dir), BIN_COLUMNS)


def correlation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bin column's fleet correlation with SOH before and after applying the change feed."""
    feeds = [READOUT_UPDATES.path_in(data_dir)]
    return refresh.refresh_correlations(
        spark, READOUTS.path_in(data_dir), feeds, new_folder(spark)
    )
