"""Ingestion jobs that prepare raw readouts for feature extraction."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.fleet import union_with_origin
from cellfade.operators.quality import find_duplicate_ids, with_failure_reasons
from cellfade.operators.resets import repair_counters
from cellfade.operators.variables import missing_as_null
from cellfade.plans.concurrency import run_concurrently
from cellfade.schema import BIN_COLUMNS, ORIGIN, TARGET
from cellfade.sources.inputs import LAB_READOUTS, READOUTS
from cellfade.sources.tables import Table
from cellfade.sources.workspace import materialize


def integrate_readouts(
    spark: SparkSession,
    readouts: str,
    lab_readouts: str,
    output: str,
    target: str = TARGET,
) -> DataFrame:
    """Union all rows and columns into ``field_lab_readouts``, partitioned by origin, with missing values as null."""
    required_columns = [target, *BIN_COLUMNS]
    field_df = READOUTS.read(spark, readouts, required_columns)
    lab_df = LAB_READOUTS.read(spark, lab_readouts, required_columns)
    return Table(spark, output, "field_lab_readouts").write(
        missing_as_null(union_with_origin(field_df, lab_df)), [ORIGIN]
    )


def validate_readouts(
    spark: SparkSession, readouts: str, output: str, target: str = TARGET
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``valid_readouts`` and invalid rows, with ``reasons``, to ``quarantined_readouts``."""
    field_df = READOUTS.read(spark, readouts, needs=[target, *BIN_COLUMNS])
    checked_df = materialize(
        with_failure_reasons(field_df, find_duplicate_ids(field_df), target)
    )
    valid_df, quarantined_df = run_concurrently(
        spark,
        partial(
            Table(spark, output, "valid_readouts").write,
            checked_df.filter("size(reasons) = 0").drop("reasons"),
        ),
        partial(
            Table(spark, output, "quarantined_readouts").write,
            checked_df.filter("size(reasons) > 0"),
        ),
    )
    return valid_df, quarantined_df


def repair_counter_resets(spark: SparkSession, readouts: str, output: str) -> DataFrame:
    """Write ``repaired_readouts``, correcting reset counters to continue from their pre-reset values.

    All other columns are preserved and ``n_resets`` is added, so any job can use the table as its readouts input.
    """
    field_df = READOUTS.read(spark, readouts, needs=["readout_time", *BIN_COLUMNS])
    return Table(spark, output, "repaired_readouts").write(repair_counters(field_df))
