"""Jobs that build the correlation matrices used for feature grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.operators.correlation import (
    CorrelationMatrix,
    masked_mean_correlation,
    mean_correlation,
)
from cellfade.operators.resampling import filter_to_sample, sample_vehicles
from cellfade.operators.shapes import shape_variables
from cellfade.operators.variables import Variables, numeric_columns
from cellfade.schema import BIN_COLUMNS, SOC_TIME, TARGET, TEMPERATURE_TIME
from cellfade.sources.inputs import (
    LAB_READOUTS,
    MASK_READOUTS,
    READOUTS,
    SHAPE_READOUTS,
)
from cellfade.sources.tables import Table


def fleet_matrix(
    readouts: DataFrame, variables: Variables | Sequence[str]
) -> CorrelationMatrix:
    """Compute the mean per-vehicle Spearman matrix, dropping empty variables."""
    return mean_correlation(readouts, variables, "spearman").without_empty_variables()


def write_matrix(table: Table, matrix: CorrelationMatrix) -> CorrelationMatrix:
    """Write a matrix in the wide (square) format that the feature jobs can read."""
    table.write(matrix.to_square())
    return matrix


def build_field_matrix(
    spark: SparkSession, readouts: str, output: str, target: str = TARGET
) -> CorrelationMatrix:
    """Write ``field_correlation``: the fleet correlation matrix of the target and all bin columns."""
    variables = [target, *BIN_COLUMNS]
    matrix = fleet_matrix(READOUTS.read(spark, readouts, needs=variables), variables)
    return write_matrix(Table(spark, output, "field_correlation"), matrix)


def build_lab_matrix(
    spark: SparkSession, lab_readouts: str, output: str
) -> CorrelationMatrix:
    """Write ``lab_correlation``: the matrix of all numeric lab columns, treating each test pack as a vehicle."""
    lab_df = LAB_READOUTS.read(spark, lab_readouts)
    return write_matrix(
        Table(spark, output, "lab_correlation"),
        fleet_matrix(lab_df, numeric_columns(lab_df)),
    )


def build_shape_matrix(
    spark: SparkSession, shape_readouts: str, output: str, target: str = TARGET
) -> CorrelationMatrix:
    """Write ``shape_correlation``: the fleet correlation matrix of the target, peak parameters and fit errors."""
    shapes_df = SHAPE_READOUTS.read(spark, shape_readouts, needs=[target])
    matrix = fleet_matrix(shapes_df, shape_variables(shapes_df, target))
    return write_matrix(Table(spark, output, "shape_correlation"), matrix)


def build_masked_matrix(
    spark: SparkSession,
    readouts: str,
    mask_readouts: str,
    output: str,
    target: str = TARGET,
) -> CorrelationMatrix:
    """Write ``masked_correlation``: the fleet matrix, using only correlations also defined in the mask dataset.

    The 1D histograms are listed first so that they are matched to the mask's columns before the joint histogram.
    """
    variables = list(
        dict.fromkeys(
            [target, *SOC_TIME.columns, *TEMPERATURE_TIME.columns, *BIN_COLUMNS]
        )
    )
    field_df = READOUTS.read(spark, readouts, needs=variables)
    mask_df = MASK_READOUTS.read(spark, mask_readouts)
    matrix = masked_mean_correlation(
        field_df, mask_df, variables, "spearman"
    ).without_empty_variables()
    return write_matrix(Table(spark, output, "masked_correlation"), matrix)


def estimate_field_matrix(
    spark: SparkSession,
    readouts: str,
    output: str,
    target: str = TARGET,
    one_in: int = 10,
    at_least: int = 500,
) -> DataFrame:
    """Write ``sampled_vehicles`` and ``sampled_correlation``, the long-format matrix computed from their readouts.

    Sampling is by vehicle, so each vehicle's correlations are exact and only the mean is an estimate.
    """
    variables = [target, *BIN_COLUMNS]
    field_df = READOUTS.read(spark, readouts, needs=variables)
    sample_df = Table(spark, output, "sampled_vehicles").write(
        sample_vehicles(field_df, one_in, at_least)
    )
    matrix = mean_correlation(
        filter_to_sample(field_df, sample_df), variables, "spearman"
    )
    cells_df = matrix.cells.withColumn(
        "n_sampled", F.lit(sample_df.count()).cast("bigint")
    )
    return Table(spark, output, "sampled_correlation").write(cells_df)
