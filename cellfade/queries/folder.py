"""Shared helpers for locating and reading analysis inputs in a data directory."""

from pyspark.sql import SparkSession

from cellfade.operators.grouping import FeatureGroup
from cellfade.plans.features import read_groups
from cellfade.sources.inputs import (
    FIELD_MATRIX,
    FIELD_SHAPE_MATRIX,
    LAB_MATRIX,
    LAB_SHAPE_MATRIX,
)


def matrix_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the supplied field and lab correlation matrices for the bin columns."""
    return FIELD_MATRIX.path_in(data_dir), LAB_MATRIX.path_in(data_dir)


def shape_matrix_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the supplied field and lab correlation matrices for the peak parameters."""
    return FIELD_SHAPE_MATRIX.path_in(data_dir), LAB_SHAPE_MATRIX.path_in(data_dir)


def supplied_groups(spark: SparkSession, data_dir: str) -> list[FeatureGroup]:
    """Group the bin columns using the supplied correlation matrices and the default thresholds."""
    return read_groups(spark, *matrix_paths(data_dir))
