"""Feature selection queries and stability checks for the selected features."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators import grouping, relevance
from cellfade.operators.correlation import CorrelationMatrix, mean_correlation
from cellfade.operators.fleet import label_summaries
from cellfade.operators.health import forward_selection
from cellfade.operators.variables import numeric_columns
from cellfade.plans.concurrency import run_concurrently
from cellfade.plans.features import group_from_matrices
from cellfade.plans.matrices import fleet_matrix
from cellfade.queries.folder import matrix_paths
from cellfade.schema import BIN_COLUMNS, TARGET
from cellfade.sources.inputs import LAB_MATRIX, LAB_READOUTS, READOUTS, VEHICLES

SWEPT_RELEVANCE_LIMITS = (0.7, 0.8, 0.9, 0.95)
SWEPT_COLLINEARITY_LIMITS = (0.8, 0.85, 0.9, 0.95)
FORWARD_STEPS = 5


def relevant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin columns whose lab correlation with state of health (SOH) meets the relevance threshold."""
    return relevance.relevant_columns(LAB_READOUTS.load(spark, data_dir), BIN_COLUMNS)


def feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build disjoint feature groups from the supplied lab and field correlation matrices."""
    return group_from_matrices(spark, *matrix_paths(data_dir))


def collinearity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the bin columns into connected components of the fleet's collinearity graph."""
    matrix = mean_correlation(READOUTS.load(spark, data_dir), BIN_COLUMNS, "spearman")
    return grouping.collinear_clusters(grouping.settled(matrix))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature groups from the lab and field readouts for each of sixteen threshold combinations."""
    field_df = READOUTS.load(spark, data_dir)
    lab_df = LAB_READOUTS.load(spark, data_dir)
    matrices = run_concurrently(
        spark,
        partial(fleet_matrix, field_df, [TARGET, *BIN_COLUMNS]),
        partial(fleet_matrix, lab_df, numeric_columns(lab_df)),
    )
    return grouping.sweep_thresholds(
        *map(grouping.settled, matrices),
        SWEPT_RELEVANCE_LIMITS,
        SWEPT_COLLINEARITY_LIMITS
    )


def feature_groups_by_pack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature groups per pack type, measuring collinearity only on vehicles of that type."""
    add_pack_type = partial(
        label_summaries,
        vehicles=VEHICLES.load(spark, data_dir),
        attributes=["pack_type"],
    )
    readouts = READOUTS.load(spark, data_dir)
    variables = [TARGET, *BIN_COLUMNS]
    matrix_by_type = mean_correlation(
        readouts, variables, "spearman", by=["pack_type"], join=add_pack_type
    )
    field_matrix = grouping.settled(matrix_by_type.without_empty_variables())
    return grouping.group_features(
        field_matrix, CorrelationMatrix.from_square(LAB_MATRIX.load(spark, data_dir))
    ).drop("lab_r")


def relevance_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-out check of whether each bin column's relevance depends on a single lab pack."""
    return relevance.leave_one_out(LAB_READOUTS.load(spark, data_dir), BIN_COLUMNS)


def bootstrap_relevance_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each bin column's lab correlation with SOH by resampling packs."""
    return relevance.bootstrap_intervals(
        LAB_READOUTS.load(spark, data_dir), BIN_COLUMNS
    )


def lab_field_relevance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bin column correlates with SOH in the lab, the field, both or neither."""
    return relevance.relevance_gap(
        READOUTS.load(spark, data_dir), LAB_READOUTS.load(spark, data_dir), BIN_COLUMNS
    )


def group_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the groups from the supplied matrices are still collinear in the current fleet data."""
    return relevance.check_group_collinearity(
        READOUTS.load(spark, data_dir), feature_groups(spark, data_dir)
    )


def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select the five bin columns that best explain SOH, as a baseline for the feature groups."""
    return forward_selection(READOUTS.load(spark, data_dir), BIN_COLUMNS, FORWARD_STEPS)
