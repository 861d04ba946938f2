"""Streaming queries that process all available files and then stop."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.changes import summarize_changes
from cellfade.plans.features import PLS_MODELS, build_pls_models
from cellfade.queries.folder import matrix_paths
from cellfade.schema import READOUT_ID, TARGET, VEHICLE
from cellfade.sources.files import join
from cellfade.sources.inputs import READOUT_UPDATES, READOUTS, VEHICLES
from cellfade.sources.workspace import new_folder
from cellfade.streaming import feed, readouts


def stream_readout_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each readout with its delivery count."""
    latest_df = readouts.take_in_readouts(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )
    return latest_df.select(
        READOUT_ID,
        VEHICLE,
        "readout_time",
        "received_at",
        TARGET,
        "first_received_at",
        "n_deliveries",
    )


def stream_latest_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's first and latest known state of health (SOH) and the loss between them."""
    return readouts.track_vehicle_health(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )


def stream_vehicle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running correlation between SOH and each bin column per vehicle."""
    return readouts.track_vehicle_correlations(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )


def stream_weekly_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet SOH and data quality metrics by week and pack type."""
    input_paths = (READOUTS.path_in(data_dir), VEHICLES.path_in(data_dir))
    return readouts.monitor_weekly_health(spark, *input_paths, new_folder(spark)).drop(
        "n_soh", "soh_sum"
    )


def stream_readout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored readouts and summarise the result."""
    input_paths = (READOUTS.path_in(data_dir), READOUT_UPDATES.path_in(data_dir))
    return summarize_changes(
        feed.follow_changes(spark, *input_paths, new_folder(spark))
    )


def stream_readout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the PLS models, then use them to score the readouts in the change feed."""
    output_dir = new_folder(spark)
    build_pls_models(
        spark, READOUTS.path_in(data_dir), *matrix_paths(data_dir), output_dir
    )
    scores = feed.score_changes(
        spark,
        join(output_dir, PLS_MODELS),
        READOUT_UPDATES.path_in(data_dir),
        output_dir,
    )
    return scores.select(
        "update_id", "feature", READOUT_ID, VEHICLE, "used_model", "score"
    )


def stream_histogram_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit histogram peaks for the inserted and updated readouts in the change feed."""
    fits = feed.fit_changes(spark, READOUT_UPDATES.path_in(data_dir), new_folder(spark))
    return fits.select("update_id", "family", READOUT_ID, VEHICLE, "peak_bins", "pars")
