"""Jobs that build histogram tables and fit peaks to the histograms."""

from contextlib import closing
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.calendar import utc_month
from cellfade.operators.fleet import UNKNOWN
from cellfade.operators.histograms import explode_histograms, with_totals
from cellfade.operators.peak_fit import (
    READOUTS_PER_TASK,
    repartition_for_fitting,
    fit_readouts,
)
from cellfade.operators.shapes import unpack_parameters
from cellfade.operators.skew import spread
from cellfade.operators.variables import missing_as_null
from cellfade.plans.concurrency import iter_concurrent_results
from cellfade.schema import BIN_COLUMNS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import LAB_READOUTS, READOUTS, SHAPE_READOUTS
from cellfade.sources.tables import Commit, Table, fingerprint

MONTH = "readout_month"


def build_histogram_fits(spark: SparkSession, readouts: str, output: str) -> DataFrame:
    """Write ``histogram_fits``: the readouts with their bin columns replaced by 22 fitted arrays.

    An invalid histogram or a failed fit is flagged in its array and does not fail the job.
    """
    field_df = READOUTS.read(spark, readouts, needs=BIN_COLUMNS)
    return Table(spark, output, "histogram_fits").write(
        fit_readouts(repartition_for_fitting(field_df))
    )


def backfill_fits(
    spark: SparkSession, lab_readouts: str, output: str, months_at_once: int = 6
) -> DataFrame:
    """Backfill ``monthly_fits``, partitioned by month, skipping months that are already committed.

    The input is read once and staged in ``monthly_readouts``. Each month is then fitted separately and
    committed in order, so an interruption loses only the ``months_at_once`` months in progress. If the
    input files change, the table is rebuilt.
    """
    lab_df = LAB_READOUTS.read(
        spark, lab_readouts, needs=["readout_time", *BIN_COLUMNS]
    )
    lab_df = lab_df.withColumn(
        MONTH, F.expr(f"coalesce({utc_month('readout_time')}, '{UNKNOWN}')")
    )
    staging_table = Table(spark, output, "monthly_readouts")
    fits_table = Table(spark, output, "monthly_fits")
    input_fingerprint = fingerprint(spark, [lab_readouts])
    if staging_table.note("made_from") != input_fingerprint:
        staging_table.write(
            lab_df.hint("rebalance", MONTH), [MONTH], made_from=input_fingerprint
        )
    staged_df = staging_table.read()
    row_counts = dict(staged_df.groupBy(MONTH).count().collect())
    if not row_counts:
        return fits_table.write(
            fit_readouts(staged_df), [MONTH], made_from=input_fingerprint, months=[]
        )

    def fit_month(month: str, folder: str) -> str:
        month_df = repartition_for_fitting(
            staged_df.filter(F.col(MONTH) == month),
            -(-row_counts[month] // READOUTS_PER_TASK),
        )
        return fits_table.store(fit_readouts(month_df), [MONTH], folder)

    can_resume = fits_table.note("made_from") == input_fingerprint
    folders, committed_months = (
        (fits_table.latest().folders, fits_table.note("months"))
        if can_resume
        else ([], [])
    )
    pending_months = sorted(set(row_counts) - set(committed_months))
    schema = fit_readouts(staged_df).schema.jsonValue()
    tasks = [
        partial(fit_month, *args)
        for args in zip(pending_months, fits_table.next_folders(len(pending_months)))
    ]
    with closing(
        iter_concurrent_results(spark, tasks, months_at_once)
    ) as written_folders:
        for month, folder in zip(pending_months, written_folders):
            folders, committed_months = [*folders, folder], [*committed_months, month]
            fits_table.publish(
                Commit(
                    folders,
                    schema,
                    [MONTH],
                    {"made_from": input_fingerprint, "months": committed_months},
                )
            )
    return fits_table.read()


def build_histogram_arrays(
    spark: SparkSession, readouts: str, output: str
) -> DataFrame:
    """Write ``histogram_arrays``, partitioned by family, with one array per readout and histogram."""
    histograms_df = explode_histograms(
        spread(READOUTS.read(spark, readouts, needs=BIN_COLUMNS))
    )
    return Table(spark, output, "histogram_arrays").write(
        with_totals(histograms_df), ["family"]
    )


def build_shape_parameters(
    spark: SparkSession, shape_readouts: str, output: str, target: str = TARGET
) -> DataFrame:
    """Write ``shape_parameters``: readout ID, vehicle, target and one scalar column per stored parameter."""
    shapes_df = missing_as_null(
        spread(SHAPE_READOUTS.read(spark, shape_readouts, needs=[target]))
    )
    return Table(spark, output, "shape_parameters").write(
        unpack_parameters(shapes_df, [READOUT_ID, VEHICLE, target])
    )
