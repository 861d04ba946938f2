"""Battery-ageing feature extraction from fleet and laboratory readouts, on Apache Spark.

This module exports the core DataFrame transformations. End-to-end jobs that read and write
tables are in ``cellfade.plans`` and ``cellfade.streaming``.
"""

import sys

from pyspark import cloudpickle

from cellfade.errors import InputError, SetupError
from cellfade.operators.correlation import (
    CorrelationMatrix,
    masked_mean_correlation,
    mean_correlation,
    pooled_correlation,
    vehicle_correlations,
)
from cellfade.operators.grouping import (
    FeatureGroup,
    Selection,
    collect_groups,
    group_features,
    relevant_variables,
)
from cellfade.operators.pca import (
    pooled_group_scores,
    pooled_pca_scores,
    vehicle_pca_scores,
)
from cellfade.operators.peak_fit import fit_readouts
from cellfade.operators.pls import pls_scores
from cellfade.operators.shapes import unpack_parameters
from cellfade.operators.variables import numeric_columns
from cellfade.sources.tables import read_table

__version__ = "0.1.0"

__all__ = [
    "CorrelationMatrix",
    "FeatureGroup",
    "InputError",
    "Selection",
    "SetupError",
    "collect_groups",
    "fit_readouts",
    "group_features",
    "masked_mean_correlation",
    "mean_correlation",
    "numeric_columns",
    "pls_scores",
    "pooled_correlation",
    "pooled_group_scores",
    "pooled_pca_scores",
    "read_table",
    "relevant_variables",
    "unpack_parameters",
    "vehicle_correlations",
    "vehicle_pca_scores",
]

# Pickle task code by value, so executors need numpy, pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
