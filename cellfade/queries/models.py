"""Analyses based on state of health (SOH) and usage models."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.grouping import all_members
from cellfade.operators.health import cross_validate
from cellfade.operators.usage import nearest_packs
from cellfade.plans import models
from cellfade.queries.folder import matrix_paths, supplied_groups
from cellfade.schema import BIN_COLUMNS
from cellfade.sources.inputs import LAB_READOUTS, READOUTS, SHAPE_READOUTS
from cellfade.sources.workspace import new_folder


def soh_lab_to_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SOH for every field readout with a model trained on lab packs."""
    input_paths = (
        LAB_READOUTS.path_in(data_dir),
        READOUTS.path_in(data_dir),
        *matrix_paths(data_dir),
    )
    return models.transfer_lab_model(spark, *input_paths, new_folder(spark))


def soh_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SOH for held-out vehicles with a model trained on the remaining vehicles' histograms."""
    return models.learn_health_from_histograms(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )


def soh_from_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict SOH for held-out vehicles with a model trained on the remaining vehicles' fitted peaks."""
    return models.learn_health_from_shapes(
        spark, SHAPE_READOUTS.path_in(data_dir), new_folder(spark)
    )


def feature_set_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cross-validated SOH prediction errors for all bin columns, the grouped columns and the group seeds."""
    groups = supplied_groups(spark, data_dir)
    feature_sets = {
        "all": BIN_COLUMNS,
        "grouped": all_members(groups),
        "seeds": [group.seed for group in groups],
    }
    return cross_validate(
        READOUTS.load(spark, data_dir), feature_sets, n_folds=5, penalty=0.1
    )


def usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's usage profile and assign it to the nearest of five clusters."""
    return models.cluster_usage(spark, READOUTS.path_in(data_dir), new_folder(spark))


def nearest_lab_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field vehicle's nearest lab pack by usage, with the pack's ageing test and the distance."""
    return nearest_packs(
        READOUTS.load(spark, data_dir), LAB_READOUTS.load(spark, data_dir)
    )
