"""Jobs that train, save and apply state of health (SOH) and usage models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.sql import finite_or_null, quote_identifier
from cellfade.operators import health, usage
from cellfade.operators.grouping import DEFAULT_SELECTION, Selection, all_members
from cellfade.operators.shapes import peak_areas
from cellfade.operators.variables import Variables
from cellfade.plans.features import read_groups
from cellfade.schema import (
    BIN_COLUMNS,
    READOUT_ID,
    SOC_TIME,
    TARGET,
    TEMPERATURE_TIME,
    VEHICLE,
)
from cellfade.sources.inputs import LAB_READOUTS, READOUTS, SHAPE_READOUTS
from cellfade.sources.tables import Table
from cellfade.sources.workspace import materialize

HELD_OUT_ENDINGS = ("1", "2", "3", "4")


def transfer_lab_model(
    spark: SparkSession,
    lab_readouts: str,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
    n_components: int = 3,
) -> DataFrame:
    """Train an SOH model on the grouped features of lab packs and predict SOH for every field readout.

    Writes ``lab_health_model``, then applies the saved model to produce ``lab_health_estimates``.
    """
    features = all_members(read_groups(spark, field_matrix, lab_matrix, selection))
    lab_df = LAB_READOUTS.read(spark, lab_readouts, needs=[selection.target, *features])
    trained_model = health.train_pls_model(
        lab_df, features, n_components, selection.target
    )
    saved_model = Table(spark, output, "lab_health_model").write(trained_model)
    predictions_df = health.predict_linear(
        READOUTS.read(spark, readouts, needs=[selection.target]), saved_model
    )
    return Table(spark, output, "lab_health_estimates").write(
        _select_estimates(predictions_df, selection.target)
    )


def learn_health_from_histograms(
    spark: SparkSession,
    readouts: str,
    output: str,
    target: str = TARGET,
    held_out_endings: Sequence[str] = HELD_OUT_ENDINGS,
    penalty: float = 0.3,
) -> DataFrame:
    """Train an SOH model on the bin columns and predict SOH for held-out vehicles.

    Vehicles whose key ends in one of ``held_out_endings`` are held out. Writes
    ``histogram_health_model``, ``histogram_health_estimates`` and ``histogram_health_errors``.
    """
    field_df = READOUTS.read(spark, readouts, needs=[target, *BIN_COLUMNS])
    features = Variables.of(field_df, BIN_COLUMNS)
    return _train_and_predict(
        field_df,
        features,
        output,
        "histogram_health",
        target,
        held_out_endings,
        penalty,
    )


def learn_health_from_shapes(
    spark: SparkSession,
    shape_readouts: str,
    output: str,
    target: str = TARGET,
    held_out_endings: Sequence[str] = HELD_OUT_ENDINGS,
    penalty: float = 0.3,
) -> DataFrame:
    """Train an SOH model on fitted peaks only and predict SOH for held-out vehicles.

    Writes ``shape_health_model``, ``shape_health_estimates`` and ``shape_health_errors``.
    """
    shapes_df = SHAPE_READOUTS.read(spark, shape_readouts, needs=[target])
    return _train_and_predict(
        shapes_df,
        peak_areas(),
        output,
        "shape_health",
        target,
        held_out_endings,
        penalty,
    )


def cluster_usage(
    spark: SparkSession, readouts: str, output: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster vehicles by time spent per state of charge and temperature, to find candidate lab test profiles.

    Writes ``usage_clusters`` (each cluster's mean profile and size) and ``vehicle_clusters``.
    """
    field_df = READOUTS.read(
        spark, readouts, needs=[*SOC_TIME.columns, *TEMPERATURE_TIME.columns]
    )
    clustered_df = usage.cluster_profiles(
        materialize(usage.usage_profiles(field_df)), n_clusters
    )
    centroids_df = Table(spark, output, "usage_clusters").write(
        usage.cluster_means(clustered_df)
    )
    return Table(spark, output, "vehicle_clusters").write(
        usage.with_distances(clustered_df, centroids_df)
    )


def _train_and_predict(
    readouts: DataFrame,
    features: Variables,
    output: str,
    table_prefix: str,
    target: str,
    held_out_endings: Sequence[str],
    penalty: float,
) -> DataFrame:
    def get_table(suffix: str) -> Table:
        return Table(readouts.sparkSession, output, f"{table_prefix}_{suffix}")

    is_held_out = F.substring(VEHICLE, -1, 1).isin(*held_out_endings)
    model = get_table("model").write(
        health.train_usage_model(
            readouts.filter(~is_held_out), features, penalty, target
        )
    )
    predictions_df = health.predict_from_usage(
        readouts.filter(is_held_out), features, model
    )
    estimates_df = get_table("estimates").write(
        _select_estimates(predictions_df, target)
    )
    get_table("errors").write(
        health.prediction_errors(estimates_df, model.first()["training_mean"], target)
    )
    return estimates_df


def _select_estimates(predictions_df: DataFrame, target: str) -> DataFrame:
    return predictions_df.selectExpr(
        READOUT_ID,
        VEHICLE,
        f"{finite_or_null(quote_identifier(target))} AS {quote_identifier(target)}",
        "predicted_soh",
    )
