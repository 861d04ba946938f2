"""Registry of the predefined analyses, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from cellfade.queries import (
    correlations,
    features,
    histograms,
    models,
    readouts,
    selection,
    streams,
)

ANALYSES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        features,
        correlations,
        selection,
        histograms,
        readouts,
        models,
        streams,
    )
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
