"""End-to-end feature extraction from raw lab and field readouts, without precomputed correlation matrices.

Completed tables are reused if their inputs and settings are unchanged, so a restart resumes where the
last run stopped, and changing the selection thresholds does not recompute the fits or matrices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.comparison import feature_correlation
from cellfade.operators.correlation import CorrelationMatrix
from cellfade.operators.fleet import FIELD, LAB, union_with_origin
from cellfade.operators.grouping import (
    DEFAULT_SELECTION,
    Selection,
    collect_groups,
    group_features,
    settled,
)
from cellfade.operators.peak_fit import repartition_for_fitting, fit_readouts
from cellfade.operators.pls import pls_scores
from cellfade.operators.shapes import shape_variables
from cellfade.operators.variables import Variables, numeric_columns
from cellfade.plans.concurrency import run_concurrently
from cellfade.plans.features import shape_scores
from cellfade.plans.matrices import fleet_matrix
from cellfade.schema import BIN_COLUMNS, ORIGIN, VEHICLE
from cellfade.sources.inputs import LAB_READOUTS, READOUTS, Source
from cellfade.sources.tables import Table, fingerprint


@dataclass(frozen=True)
class _CorrelatedReadouts:
    """Field or lab readouts, their stored square correlation matrix, and the fingerprint of their inputs."""

    readouts: DataFrame
    matrix: DataFrame
    made_from: str


def extract_histogram_features(
    spark: SparkSession,
    readouts: str,
    lab_readouts: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Correlate and group the bin columns of lab and field readouts, then reduce each group to a PLS score.

    Writes ``field_correlation``, ``lab_correlation``, ``lab_field_groups``, ``lab_field_features`` and
    ``lab_field_features_correlation``, and returns the features.
    """
    variables = [selection.target, *BIN_COLUMNS]

    def prepare_readouts(origin: str, source: Source, path: str) -> _CorrelatedReadouts:
        df = source.read(spark, path, needs=variables)
        table = Table(spark, output, f"{origin}_correlation")
        correlation_cols = variables if origin == FIELD else numeric_columns(df)
        return _correlate(
            table, df, correlation_cols, fingerprint(spark, [path], selection.target)
        )

    return _extract_features(
        spark,
        prepare_readouts,
        pls_scores,
        readouts,
        lab_readouts,
        output,
        "lab_field",
        selection,
    )


def extract_shape_features(
    spark: SparkSession,
    readouts: str,
    lab_readouts: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Fit all lab and field histograms, then correlate, group and reduce their peak parameters to PLS scores.

    Writes ``field_fits``, ``lab_fits``, ``field_shape_correlation``, ``lab_shape_correlation``,
    ``lab_field_shape_groups``, ``lab_field_shape_features`` and ``lab_field_shape_features_correlation``,
    and returns the features.
    """

    def prepare_readouts(origin: str, source: Source, path: str) -> _CorrelatedReadouts:
        df = source.read(spark, path, needs=[selection.target, *BIN_COLUMNS])
        files_fingerprint = fingerprint(spark, [path])
        fits_df = Table(spark, output, f"{origin}_fits").ensure(
            files_fingerprint,
            lambda: fit_readouts(repartition_for_fitting(df)).drop("peak_bins"),
        )
        table = Table(spark, output, f"{origin}_shape_correlation")
        input_fingerprint = fingerprint(spark, [], files_fingerprint, selection.target)
        return _correlate(
            table,
            fits_df,
            shape_variables(fits_df, selection.target),
            input_fingerprint,
        )

    return _extract_features(
        spark,
        prepare_readouts,
        shape_scores,
        readouts,
        lab_readouts,
        output,
        "lab_field_shape",
        selection,
    )


def _correlate(
    table: Table,
    readouts: DataFrame,
    variables: Variables | Sequence[str],
    input_fingerprint: str,
) -> _CorrelatedReadouts:
    return _CorrelatedReadouts(
        readouts,
        table.ensure(
            input_fingerprint, lambda: fleet_matrix(readouts, variables).to_square()
        ),
        input_fingerprint,
    )


def _extract_features(
    spark: SparkSession,
    prepare_fn: Callable[[str, Source, str], _CorrelatedReadouts],
    score_fn: Callable[..., DataFrame],
    readouts: str,
    lab_readouts: str,
    output: str,
    table_prefix: str,
    selection: Selection,
) -> DataFrame:
    field, lab = run_concurrently(
        spark,
        partial(prepare_fn, FIELD, READOUTS, readouts),
        partial(prepare_fn, LAB, LAB_READOUTS, lab_readouts),
    )
    input_fingerprint = fingerprint(
        spark, [], field.made_from, lab.made_from, selection
    )

    def ensure_table(name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return Table(spark, output, f"{table_prefix}_{name}").ensure(
            input_fingerprint, build_fn
        )

    def build_groups() -> DataFrame:
        matrices = (
            settled(CorrelationMatrix.from_square(dataset.matrix))
            for dataset in (field, lab)
        )
        return group_features(*matrices, selection)

    def compute_scores() -> DataFrame:
        combined_df = union_with_origin(field.readouts, lab.readouts)
        return score_fn(
            combined_df, collect_groups(groups_df), selection.target, (ORIGIN, VEHICLE)
        )

    groups_df = ensure_table("groups", build_groups)
    features_df = ensure_table("features", compute_scores)
    ensure_table(
        "features_correlation",
        lambda: feature_correlation(features_df, selection.target).to_square(),
    )
    return features_df
