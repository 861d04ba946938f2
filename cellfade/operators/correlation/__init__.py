"""Pearson, Spearman and Kendall correlation: per vehicle, averaged over the fleet, or pooled."""

from cellfade.operators.correlation.kernels import METHODS
from cellfade.operators.correlation.matrix import CorrelationMatrix, upper_pairs
from cellfade.operators.correlation.per_vehicle import (
    correlation_arrays,
    mask_partners,
    masked_mean_correlation,
    mean_correlation,
    mean_matrix,
    summarise_variables,
    target_correlations,
    vehicle_correlations,
)
from cellfade.operators.correlation.pooled import (
    approximate_spearman,
    pooled_correlation,
)

__all__ = [
    "METHODS",
    "CorrelationMatrix",
    "approximate_spearman",
    "correlation_arrays",
    "mask_partners",
    "masked_mean_correlation",
    "mean_correlation",
    "mean_matrix",
    "pooled_correlation",
    "summarise_variables",
    "target_correlations",
    "upper_pairs",
    "vehicle_correlations",
]
