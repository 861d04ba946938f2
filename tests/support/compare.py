"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import datetime
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def plain(value):
    """Normalise a Spark, pandas, NumPy or DuckDB value to a native Python value for comparison."""
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(map(plain, value))
    if value is None or value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).isoformat()
    return value.item() if isinstance(value, np.generic) else value


def collect_rows(df: DataFrame) -> list[tuple]:
    return [
        plain(row)
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_rows(actual: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that ``actual`` contains exactly the expected rows, in any order.

    ``expected`` is a Spark DataFrame, a pandas DataFrame or an iterable of tuples. Its NaNs are treated as nulls.
    """
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected)
    elif isinstance(expected, pd.DataFrame):
        assert actual.columns == list(expected.columns)
        expected = expected.itertuples(index=False)
    expected, actual_rows = [
        _nan_as_null(plain(row)) for row in expected
    ], collect_rows(actual)
    assert len(actual_rows) == len(expected)

    key_indices = [
        k for k, (_, dtype) in enumerate(actual.dtypes) if "double" not in dtype
    ]
    unmatched = defaultdict(list)
    for row in expected:
        unmatched[tuple(row[k] for k in key_indices)].append(row)
    for row in actual_rows:
        candidates = unmatched[tuple(row[k] for k in key_indices)]
        match_index = next(
            (
                k
                for k, candidate in enumerate(candidates)
                if _close(row, candidate, tolerance)
            ),
            None,
        )
        assert (
            match_index is not None
        ), f"unexpected row {row}; nearest expected: {candidates[:2]}"
        del candidates[match_index]


def _nan_as_null(value):
    if isinstance(value, tuple):
        return tuple(map(_nan_as_null, value))
    return None if isinstance(value, float) and math.isnan(value) else value


def _close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    return actual == expected
