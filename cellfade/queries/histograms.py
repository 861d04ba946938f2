"""Analyses of usage histograms, their peaks and the stored peak parameters."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators import histograms, shapes, usage
from cellfade.operators.peak_fit import fit_histogram_rows, unpivot_fits
from cellfade.operators.skew import spread
from cellfade.plans import fits
from cellfade.schema import (
    CHARGE_COUNT,
    READOUT_ID,
    SOC_TIME,
    TEMPERATURE_TIME,
    VEHICLE,
)
from cellfade.sources.inputs import LAB_READOUTS, READOUTS, SHAPE_READOUTS, VEHICLES
from cellfade.sources.workspace import new_folder


def histogram_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit peaks to every field histogram."""
    fits_df = fits.build_histogram_fits(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )
    return unpivot_fits(fits_df, [READOUT_ID, VEHICLE])


def lab_fit_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit peaks to every lab histogram in a resumable monthly backfill."""
    fits_df = fits.backfill_fits(
        spark, LAB_READOUTS.path_in(data_dir), new_folder(spark)
    )
    return unpivot_fits(fits_df, [fits.MONTH, READOUT_ID, VEHICLE])


def fleet_histogram_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean lifetime histograms per pack type and climate zone, and fit their peaks."""
    group_keys = ["pack_type", "climate_zone"]
    mean_histograms_df = usage.mean_lifetime_histograms(
        READOUTS.load(spark, data_dir), VEHICLES.load(spark, data_dir), group_keys
    )
    return fit_histogram_rows(mean_histograms_df).drop("grid")


def histogram_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field histogram as an array, with its status and total."""
    arrays_df = fits.build_histogram_arrays(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )
    return arrays_df.select(
        READOUT_ID, VEHICLE, "family", "grid", "bin_values", "status", "total"
    )


def histogram_refined_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the points used to fit the lab's state-of-charge, temperature and charge-count histograms."""
    lab_df = spread(LAB_READOUTS.load(spark, data_dir))
    families = (SOC_TIME, TEMPERATURE_TIME, CHARGE_COUNT)
    return histograms.interpolate_fit_points(
        histograms.explode_histograms(lab_df, families=families)
    )


def histogram_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the peaks and shoulders detected in the field histograms, with their fit bounds."""
    return histograms.peak_rows(
        histograms.explode_histograms(spread(READOUTS.load(spark, data_dir)))
    )


def start_curve_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field histogram's errors before fitting, as a baseline for the fit errors."""
    return histograms.start_errors(
        histograms.explode_histograms(spread(READOUTS.load(spark, data_dir)))
    )


def peak_pattern_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the peak combinations in the field and lab data, to find shapes that no lab test covers."""
    return usage.peak_patterns(
        spread(READOUTS.load(spark, data_dir)),
        spread(LAB_READOUTS.load(spark, data_dir)),
    )


def lab_field_usage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the time spent per state of charge and temperature between field batteries and lab tests."""
    return usage.usage_coverage(
        READOUTS.load(spark, data_dir), LAB_READOUTS.load(spark, data_dir)
    )


def shape_parameter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored parameters as scalar columns, and list the peaks that they describe."""
    fits.build_shape_parameters(
        spark, SHAPE_READOUTS.path_in(data_dir), new_folder(spark)
    )
    return shapes.stored_peaks(SHAPE_READOUTS.load(spark, data_dir))


def shape_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct histograms from stored peak parameters."""
    return shapes.reconstruct(spread(SHAPE_READOUTS.load(spark, data_dir)))


def fit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored fits per family: the failure count and the errors of successful fits."""
    return shapes.fit_quality(SHAPE_READOUTS.load(spark, data_dir))


def shape_peak_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each vehicle's dominant peak over the years."""
    return shapes.peak_drift(SHAPE_READOUTS.load(spark, data_dir))
