"""Fit peaks to histograms.

A fitted array contains mse and mape, followed by amp, mean, sigma and alpha for each bin. A bin without
a peak gets (0, centre, 1, 0.5). A failed fit has both errors set to -1 and no fitted peaks. An all-zero
histogram has mse 0 and a null mape, and a histogram with a missing or negative bin gets a null array.

Only the bin values are sent to Python, in Arrow batches. Histograms are deduplicated within each batch
before fitting.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.errors import require_numeric
from cellfade.functions.sql import (
    double_array,
    quote_identifier,
    quote_identifiers,
    text,
    sum_terms,
)
from cellfade.operators.batches import to_ragged_array, to_lists, to_matrix
from cellfade.operators.peak_solver import fit_peaks
from cellfade.peak_model import MAX_EVALUATIONS
from cellfade.schema import FAMILIES, GRIDS, READOUT_ID, SOC_TIME, VEHICLE, Family

_FIT_TYPE = "struct<peak_bins: array<int>, pars: array<double>>"
_FIT_FIELDS = [
    pa.field("peak_bins", pa.list_(pa.int32())),
    pa.field("pars", pa.list_(pa.float64())),
]

# Keeps each task under a minute of fitting, which limits recomputation when an executor is lost.
READOUTS_PER_TASK = 20_000


def repartition_for_fitting(
    readouts: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Range-partition the readouts into equally sized partitions, sorted by vehicle and age.

    Fitting a readout costs far more than shuffling it. Sorting also lets deduplication skip a fifth of
    the fits, because a histogram is often unchanged between consecutive readouts of a vehicle. By default
    the readouts are counted, and each core gets the same number of partitions of at most
    ``READOUTS_PER_TASK`` rows.
    """
    n_cores = readouts.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_partitions or n_cores * (
        readouts.count() // (n_cores * READOUTS_PER_TASK) + 1
    )
    age = F.expr(sum_terms(f"double({column})" for column in SOC_TIME.columns))
    # The last sort key is a salt that lets even duplicate rows span several partitions.
    sort_keys = {"_age": age, "_spot": F.xxhash64(READOUT_ID, F.spark_partition_id())}
    partitioned_df = readouts.withColumns(sort_keys).repartitionByRange(
        n_partitions, VEHICLE, *sort_keys
    )
    return partitioned_df.sortWithinPartitions(VEHICLE, *sort_keys).drop(*sort_keys)


def fit_readouts(
    df: DataFrame,
    families: Sequence[Family] = FAMILIES,
    max_evaluations: int = MAX_EVALUATIONS,
) -> DataFrame:
    """Replace the bin columns with one fitted array per family, keeping all other columns.

    Appends a ``peak_bins`` column listing the bins in which peaks were found for each family.
    """
    bin_columns = {column: None for family in families for column in family.columns}
    require_numeric(df, bin_columns, "the readout table")

    @F.arrow_udf(f"array<{_FIT_TYPE}>")
    def fit(histograms: pa.Array) -> pa.Array:
        grids = pa.array([family.grid.name for family in families] * len(histograms))
        offsets = pa.array(np.arange(len(histograms) + 1) * len(families), pa.int32())
        return pa.ListArray.from_arrays(
            offsets,
            _fit_distinct_histograms(grids, histograms.flatten(), max_evaluations),
        )

    other_columns = quote_identifiers(
        column for column in df.columns if column not in bin_columns
    )
    histograms_expr = f"array({', '.join(double_array(quote_identifiers(family.columns)) for family in families)})"
    peak_bin_fields = ", ".join(
        f"fits[{k}].peak_bins AS {quote_identifier(family.name)}"
        for k, family in enumerate(families)
    )
    return (
        df.selectExpr(
            *other_columns, f"explode(array({histograms_expr})) AS histograms"
        )
        .select(*other_columns, fit("histograms").alias("fits"))
        .selectExpr(
            *other_columns,
            *(
                f"fits[{k}].pars AS {quote_identifier(family.name)}"
                for k, family in enumerate(families)
            ),
            f"struct({peak_bin_fields}) AS peak_bins",
        )
    )


def fit_histogram_rows(
    df: DataFrame, max_evaluations: int = MAX_EVALUATIONS
) -> DataFrame:
    """Add ``peak_bins`` and ``pars`` to a DataFrame with ``grid`` and ``bin_values`` columns."""

    @F.arrow_udf(_FIT_TYPE)
    def fit(grids: pa.Array, histograms: pa.Array) -> pa.Array:
        return _fit_distinct_histograms(grids, histograms, max_evaluations)

    return df.withColumn("fit", fit("grid", "bin_values")).select(
        *quote_identifiers(df.columns), "fit.*"
    )


def unpivot_fits(fitted_df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Unpivot ``fit_readouts`` output to one row per readout and family: ``family``, ``peak_bins``, ``pars``."""
    fit_structs = ", ".join(
        f"struct({text(name)} AS family, peak_bins.{quote_identifier(name)} AS peak_bins, {quote_identifier(name)} AS pars)"
        for name in fitted_df.schema["peak_bins"].dataType.names
    )
    return fitted_df.selectExpr(
        *quote_identifiers(keep_columns), f"inline(array({fit_structs}))"
    )


def _fit_distinct_histograms(
    grids: pa.Array, histograms: pa.ListArray, max_evaluations: int
) -> pa.StructArray:
    """Deduplicate and fit the valid histograms of each grid. All other rows map to the null result at index 0."""
    results = [pa.nulls(1, pa.struct(_FIT_FIELDS))]
    result_indices = np.zeros(len(histograms), dtype=np.int64)
    for grid in GRIDS:
        row_indices = pc.indices_nonzero(
            pc.and_(pc.equal(grids, grid.name), histograms.is_valid())
        ).to_numpy()
        if not len(row_indices):
            continue
        values = to_matrix(histograms.take(row_indices))
        is_valid = (values >= 0).all(axis=1)
        distinct_histograms, inverse_indices = np.unique(
            values[is_valid], axis=0, return_inverse=True
        )
        is_peak, parameters = fit_peaks(distinct_histograms, grid, max_evaluations)
        peak_bins = to_ragged_array(
            np.nonzero(is_peak)[1].astype(np.int32) + 1,
            np.append(0, is_peak.sum(axis=1).cumsum()),
        )
        result_indices[row_indices[is_valid]] = sum(map(len, results)) + inverse_indices
        results.append(
            pa.StructArray.from_arrays(
                [peak_bins, to_lists(parameters)], fields=_FIT_FIELDS
            )
        )
    return pa.concat_arrays(results).take(result_indices)
