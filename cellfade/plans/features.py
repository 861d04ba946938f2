"""Build feature tables and their correlation matrices from readouts and precomputed field and lab matrices."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators.batches import create_local_df
from cellfade.operators.comparison import feature_correlation
from cellfade.operators.correlation import CorrelationMatrix
from cellfade.operators.grouping import (
    DEFAULT_SELECTION,
    FeatureGroup,
    Selection,
    all_members,
    collect_groups,
    group_features,
)
from cellfade.operators.pca import pooled_group_scores, vehicle_pca_scores
from cellfade.operators.pls import pls_models, pls_scores
from cellfade.operators.shapes import unpack_parameters
from cellfade.plans.concurrency import run_concurrently
from cellfade.plans.matrices import write_matrix
from cellfade.schema import READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import FIELD_MATRIX, LAB_MATRIX, READOUTS, SHAPE_READOUTS
from cellfade.sources.tables import Table, fingerprint

HISTOGRAM_FEATURES = "histogram_features"
SHAPE_FEATURES = "shape_features"
PLS_MODELS = "pls_models"


def group_from_matrices(
    spark: SparkSession,
    field_matrix: str,
    lab_matrix: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Run ``group_features`` on two stored square matrices. Both must contain the target column."""
    field_corr, lab_corr = (
        CorrelationMatrix.from_square(
            source.read(spark, path, needs=[selection.target])
        )
        for source, path in ((FIELD_MATRIX, field_matrix), (LAB_MATRIX, lab_matrix))
    )
    return group_features(field_corr, lab_corr, selection)


def read_groups(
    spark: SparkSession,
    field_matrix: str,
    lab_matrix: str,
    selection: Selection = DEFAULT_SELECTION,
) -> list[FeatureGroup]:
    """Return the feature groups derived from two stored square matrices, in group order."""
    return collect_groups(
        group_from_matrices(spark, field_matrix, lab_matrix, selection)
    )


def shape_scores(
    shapes: DataFrame,
    groups: Sequence[FeatureGroup],
    target: str = TARGET,
    keys: Sequence[str] = (VEHICLE,),
) -> DataFrame:
    """Compute ``pls_scores`` for groups of peak parameters, unpacking only those that belong to a group."""
    return pls_scores(
        unpack_parameters(shapes, [READOUT_ID, *keys, target], all_members(groups)),
        groups,
        target,
        keys,
    )


def build_histogram_features(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write ``histogram_features``: id, vehicle, target and a PLS score for each group of bin columns."""
    features_df = _histogram_features(
        spark, readouts, field_matrix, lab_matrix, selection
    )
    return Table(spark, output, HISTOGRAM_FEATURES).write(features_df)


def build_shape_features(
    spark: SparkSession,
    shape_readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write ``shape_features``: id, vehicle, target and a PLS score for each group of peak parameters."""
    features_df = _shape_features(
        spark, shape_readouts, field_matrix, lab_matrix, selection
    )
    return Table(spark, output, SHAPE_FEATURES).write(features_df)


def build_feature_correlation(
    spark: SparkSession,
    output: str,
    features: str = HISTOGRAM_FEATURES,
    target: str = TARGET,
) -> CorrelationMatrix:
    """Write ``{features}_correlation``: the fleet correlation matrix of a feature table in the output directory.

    It shows the collinearity left after dimensionality reduction and how each score relates to battery health.
    """
    matrix = feature_correlation(Table(spark, output, features).read(), target)
    return write_matrix(Table(spark, output, f"{features}_correlation"), matrix)


def build_feature_datasets(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    shape_readouts: str,
    field_shape_matrix: str,
    lab_shape_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Refresh both feature tables and their correlation matrices, and return a summary of the four tables.

    Completed tables are reused if their input files and selection thresholds are unchanged, so a restart
    builds only what is missing. If ``readouts`` also contains the fitted arrays, pass it as
    ``shape_readouts`` too.
    """

    def ensure_feature_tables(
        name: str, compute_fn: Callable[..., DataFrame], *input_paths: str
    ) -> list[tuple]:
        input_fingerprint = fingerprint(spark, input_paths, selection)
        features_df = Table(spark, output, name).ensure(
            input_fingerprint, lambda: compute_fn(spark, *input_paths, selection)
        )
        matrix_df = Table(spark, output, f"{name}_correlation").ensure(
            input_fingerprint,
            lambda: feature_correlation(features_df, selection.target).to_square(),
        )
        return [
            (name, None, features_df.count(), features_df.columns),
            (f"{name}_correlation", name, matrix_df.count(), matrix_df.columns),
        ]

    histogram_summary, shape_summary = run_concurrently(
        spark,
        partial(
            ensure_feature_tables,
            HISTOGRAM_FEATURES,
            _histogram_features,
            readouts,
            field_matrix,
            lab_matrix,
        ),
        partial(
            ensure_feature_tables,
            SHAPE_FEATURES,
            _shape_features,
            shape_readouts,
            field_shape_matrix,
            lab_shape_matrix,
        ),
    )
    schema = "dataset string, reads string, n_rows bigint, column_names array<string>"
    return create_local_df(spark, histogram_summary + shape_summary, schema)


def build_pca_features(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write ``pca_features``: like ``histogram_features``, but using per-vehicle first principal components."""
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    field_df = READOUTS.read(
        spark, readouts, needs=[selection.target, *all_members(groups)]
    )
    return Table(spark, output, "pca_features").write(
        vehicle_pca_scores(field_df, groups, selection.target)
    )


def build_global_pca_features(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write ``global_pca_features``: each complete readout's id and fleet-wide first principal component per group."""
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    field_df = READOUTS.read(spark, readouts, needs=all_members(groups))
    return Table(spark, output, "global_pca_features").write(
        pooled_group_scores(field_df, groups)
    )


def build_pls_models(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    output: str,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Write ``pls_models``: the models that produce the histogram features, for inspection or scoring new readouts."""
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    field_df = READOUTS.read(
        spark, readouts, needs=[selection.target, *all_members(groups)]
    )
    group_metadata = [(group.seed, group.members) for group in groups]
    return Table(spark, output, PLS_MODELS).write(
        pls_models(field_df, groups, selection.target), groups=group_metadata
    )


def load_pls_models(
    spark: SparkSession, models_path: str
) -> tuple[DataFrame, list[FeatureGroup]]:
    """Load a stored ``pls_models`` table and the feature groups it was fitted on."""
    table = Table(spark, models_path)
    return table.read(), [
        FeatureGroup(seed, tuple(members)) for seed, members in table.note("groups")
    ]


def _histogram_features(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    selection: Selection,
) -> DataFrame:
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    field_df = READOUTS.read(
        spark, readouts, needs=[selection.target, *all_members(groups)]
    )
    return pls_scores(field_df, groups, selection.target)


def _shape_features(
    spark: SparkSession,
    shape_readouts: str,
    field_matrix: str,
    lab_matrix: str,
    selection: Selection,
) -> DataFrame:
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    return shape_scores(
        SHAPE_READOUTS.read(spark, shape_readouts, needs=[selection.target]),
        groups,
        selection.target,
    )
