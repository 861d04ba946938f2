"""Readout integration, validation, correction and profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.sql import count_missing
from cellfade.operators import quality
from cellfade.operators.changes import summarize_changes
from cellfade.operators.fleet import union_with_origin, join_vehicle_attributes
from cellfade.operators.skew import spread
from cellfade.operators.variables import pack
from cellfade.plans import intake, refresh
from cellfade.schema import BIN_COLUMNS, ORIGIN, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import LAB_READOUTS, READOUT_UPDATES, READOUTS, VEHICLES
from cellfade.sources.workspace import new_folder


def field_lab_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the field and lab readouts and count the missing bins in each row."""
    input_paths = (READOUTS.path_in(data_dir), LAB_READOUTS.path_in(data_dir))
    combined_df = intake.integrate_readouts(spark, *input_paths, new_folder(spark))
    columns = (
        ORIGIN,
        READOUT_ID,
        VEHICLE,
        "readout_time",
        "test_protocol",
        TARGET,
        "innenwiderstand_mohm",
    )
    return pack(combined_df, BIN_COLUMNS, columns).selectExpr(
        *columns, f"{count_missing('values')} AS n_missing"
    )


def readout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input readout with its validity flag and any reasons it was quarantined."""
    valid_df, quarantined_df = intake.validate_readouts(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )
    columns = (READOUT_ID, VEHICLE, "received_at")
    return quarantined_df.select(
        *columns, F.lit(False).alias("is_valid"), "reasons"
    ).union(valid_df.select(*columns, F.lit(True), F.array()))


def counter_reset_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readout's bin values, corrected for its vehicle's counter resets."""
    repaired_df = intake.repair_counter_resets(
        spark, READOUTS.path_in(data_dir), new_folder(spark)
    )
    packed_df = pack(
        repaired_df, BIN_COLUMNS, [READOUT_ID, VEHICLE, "readout_time", "n_resets"]
    )
    return packed_df.withColumnRenamed("values", "bin_values")


def readout_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the stored readouts after merging the change feed's inserts, updates and deletes."""
    feeds = [READOUT_UPDATES.path_in(data_dir)]
    return summarize_changes(
        refresh.upsert_readouts(
            spark, READOUTS.path_in(data_dir), feeds, new_folder(spark)
        )
    )


def variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric field and lab columns to find those that are empty, constant or partially missing."""
    return union_with_origin(
        *(
            quality.profile_variables(source.load(spark, data_dir))
            for source in (READOUTS, LAB_READOUTS)
        )
    )


def histogram_marginal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bins where a readout's histogram marginals are inconsistent, e.g. after a counter reset."""
    return quality.marginal_mismatches(READOUTS.load(spark, data_dir))


def approx_variable_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quantiles of SOH and every bin column per pack type, with the vehicle count for each bin."""
    variables = [TARGET, *BIN_COLUMNS]
    readouts_df = spread(pack(READOUTS.load(spark, data_dir), variables, [VEHICLE]))
    enriched_df = join_vehicle_attributes(
        readouts_df, VEHICLES.load(spark, data_dir), ["pack_type"]
    )
    return quality.approx_column_ranges(enriched_df, variables, by="pack_type")
