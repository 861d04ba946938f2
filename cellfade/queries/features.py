"""Feature extraction: grouping and dimensionality reduction jobs, and reports on their results."""

from pyspark.sql import DataFrame, SparkSession

from cellfade.operators import comparison, pca, pls
from cellfade.operators.scores import unpivot_scores
from cellfade.plans import end_to_end, features, refresh
from cellfade.queries.folder import matrix_paths, shape_matrix_paths, supplied_groups
from cellfade.schema import BLOCKS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import (
    LAB_READOUTS,
    READOUT_UPDATES,
    READOUTS,
    SHAPE_READOUTS,
)
from cellfade.sources.workspace import new_folder


def histogram_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each readout's PLS score for every group of collinear bin columns."""
    input_paths = (READOUTS.path_in(data_dir), *matrix_paths(data_dir))
    return unpivot_scores(
        features.build_histogram_features(spark, *input_paths, new_folder(spark))
    )


def histogram_features_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the histogram features and return the fleet correlation matrix of those features and SOH."""
    output = new_folder(spark)
    features.build_histogram_features(
        spark, READOUTS.path_in(data_dir), *matrix_paths(data_dir), output
    )
    return features.build_feature_correlation(
        spark, output, features.HISTOGRAM_FEATURES
    ).cells


def shape_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each readout's PLS score for every group of collinear peak parameters."""
    input_paths = (SHAPE_READOUTS.path_in(data_dir), *shape_matrix_paths(data_dir))
    return unpivot_scores(
        features.build_shape_features(spark, *input_paths, new_folder(spark))
    )


def shape_features_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shape features and return the fleet correlation matrix of those features and SOH."""
    output = new_folder(spark)
    features.build_shape_features(
        spark, SHAPE_READOUTS.path_in(data_dir), *shape_matrix_paths(data_dir), output
    )
    return features.build_feature_correlation(
        spark, output, features.SHAPE_FEATURES
    ).cells


def feature_datasets_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both feature tables and their matrices in one resumable run, and list their sizes and columns."""
    histogram_paths = (READOUTS.path_in(data_dir), *matrix_paths(data_dir))
    shape_paths = (SHAPE_READOUTS.path_in(data_dir), *shape_matrix_paths(data_dir))
    return features.build_feature_datasets(
        spark, *histogram_paths, *shape_paths, new_folder(spark)
    )


def lab_field_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract histogram features from lab and field readouts, grouped using their own correlation matrices."""
    input_paths = (READOUTS.path_in(data_dir), LAB_READOUTS.path_in(data_dir))
    return unpivot_scores(
        end_to_end.extract_histogram_features(spark, *input_paths, new_folder(spark))
    )


def shape_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the raw histograms of lab and field readouts and extract their shape features."""
    input_paths = (READOUTS.path_in(data_dir), LAB_READOUTS.path_in(data_dir))
    return unpivot_scores(
        end_to_end.extract_shape_features(spark, *input_paths, new_folder(spark))
    )


def score_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram features after applying the change feed, flagging the refitted vehicles."""
    input_paths = (
        READOUTS.path_in(data_dir),
        *matrix_paths(data_dir),
        [READOUT_UPDATES.path_in(data_dir)],
    )
    scores_df = unpivot_scores(
        refresh.refresh_scores(spark, *input_paths, new_folder(spark))
    )
    return scores_df.select(
        READOUT_ID, VEHICLE, TARGET, "feature", "score", "refreshed"
    )


def pls_vehicle_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means, standard deviations and weights of each vehicle's PLS models."""
    return features.build_pls_models(
        spark, READOUTS.path_in(data_dir), *matrix_paths(data_dir), new_folder(spark)
    )


def pls_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles and rows with a fitted score in each group, with fallback reasons for the rest."""
    return pls.pls_outcomes(
        READOUTS.load(spark, data_dir), supplied_groups(spark, data_dir)
    )


def pca_vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each readout's first principal component score for every group, fitted per vehicle."""
    input_paths = (READOUTS.path_in(data_dir), *matrix_paths(data_dir))
    return unpivot_scores(
        features.build_pca_features(spark, *input_paths, new_folder(spark))
    )


def pca_global_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete readout's first principal component score per block of bin columns, fitted fleet-wide."""
    blocks = {f"pca_{name}": columns for name, columns in BLOCKS.items()}
    return pca.pooled_pca_scores(READOUTS.load(spark, data_dir), blocks)


def pca_global_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complete readout's first principal component score per feature group, fitted fleet-wide."""
    input_paths = (READOUTS.path_in(data_dir), *matrix_paths(data_dir))
    return unpivot_scores(
        features.build_global_pca_features(spark, *input_paths, new_folder(spark))
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variance explained by each group's first principal component, fleet-wide and per vehicle."""
    return pca.explained_variance(
        READOUTS.load(spark, data_dir), supplied_groups(spark, data_dir)
    )


def compression_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each group's raw seed variable, PCA score and PLS score track SOH."""
    return comparison.compare_methods(
        READOUTS.load(spark, data_dir), supplied_groups(spark, data_dir)
    )


def masked_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare collinearity between groups before and after dimensionality reduction, over the same vehicles."""
    return comparison.compare_collinearity(
        READOUTS.load(spark, data_dir), supplied_groups(spark, data_dir)
    )
