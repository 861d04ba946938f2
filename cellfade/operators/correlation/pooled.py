"""Pooled correlation matrices, computed over all rows regardless of vehicle.

Rows with any missing variable are excluded from every pair (listwise deletion). The diagonal is
always 1, and the off-diagonal cells of a constant variable are null.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.sql import integers, is_complete, numbers
from cellfade.functions.statistics import correlation_from_sums
from cellfade.operators.correlation.large_groups.spearman import spearman_sums
from cellfade.operators.correlation.matrix import CorrelationMatrix, pair_numbers
from cellfade.operators.correlation.pairs import Pairs
from cellfade.operators.moments import Moments, table_moments
from cellfade.operators.variables import Variables


def pooled_correlation(
    df: DataFrame, variables: Variables | Sequence[str], method: str = "pearson"
) -> CorrelationMatrix:
    """Return the exact Pearson or Spearman matrix, with the number of complete rows as ``n_rows``."""
    variables = Variables.of(df, variables)
    if method == "pearson":
        return _from_moments(df.sparkSession, table_moments(df, variables), variables)
    if method == "spearman":
        return _pooled_spearman(df, variables)
    raise ValueError(
        f"a pooled matrix takes the method pearson or spearman, not {method!r}"
    )


def approximate_spearman(
    df: DataFrame, variables: Variables | Sequence[str], n_quantiles: int = 256
) -> CorrelationMatrix:
    """Approximate the Spearman matrix with a quantile sketch, in two passes and without shuffling rows.

    A value is ranked by its position among ``n_quantiles`` quantiles, so the normalised rank error is
    about ``1 / n_quantiles``. Quantiles are not deduplicated, so a frequent value gets its average
    rank and does not tie with any other value.
    """
    variables = Variables.of(df, variables)
    probabilities_expr = numbers((np.arange(n_quantiles) + 0.5) / n_quantiles)
    quantiles_df = (
        _complete_rows(df, variables)
        .selectExpr("posexplode_outer(values) AS (variable_no, value)")
        .groupBy("variable_no")
        .agg(
            F.kll_sketch_get_quantile_double(
                F.kll_sketch_agg_double("value", 4 * n_quantiles),
                F.expr(probabilities_expr),
            )
        )
    )
    quantiles = [
        np.array(cut_points) for _, cut_points in sorted(quantiles_df.collect())
    ]

    def approximate_ranks(values: np.ndarray) -> np.ndarray:
        ranks = np.zeros_like(values)
        for index, cut_points in enumerate(quantiles):
            ranks[:, index] = sum(
                np.searchsorted(cut_points, values[:, index], side)
                for side in ("left", "right")
            )
        return np.where(np.isnan(values), np.nan, ranks)

    return _from_moments(
        df.sparkSession, table_moments(df, variables, approximate_ranks), variables
    )


def _complete_rows(df: DataFrame, variables: Variables) -> DataFrame:
    # explode blocks predicate pushdown, which would duplicate the packing expression inside the filter.
    return df.selectExpr(f"explode(array({variables.vector})) AS values").filter(
        is_complete("values")
    )


def _from_moments(
    spark: SparkSession, moments: Moments, variables: Variables
) -> CorrelationMatrix:
    pairs = Pairs.upper(len(variables.names))
    sums = {
        "pair_no": np.arange(len(pairs)),
        "xy": moments.scatter[pairs.left, pairs.right],
        "xx": moments.scatter[pairs.left, pairs.left],
        "yy": moments.scatter[pairs.right, pairs.right],
        "n_rows": np.full(len(pairs), moments.n),
    }
    return _from_sums(spark.createDataFrame(pa.table(sums)), variables)


def _pooled_spearman(df: DataFrame, variables: Variables) -> CorrelationMatrix:
    """Compute the Spearman matrix by ranking all complete rows as a single large group."""
    spark = df.sparkSession
    n_variables = len(variables.names)
    n_rows = df.count()
    complete_df = _complete_rows(df, variables).selectExpr(
        "values", f"{n_rows}L AS group_rows", f"{integers([])} AS alike"
    )
    sums_df = (
        spearman_sums(complete_df, [], n_variables, Pairs.upper(n_variables))
        .unionByName(
            pair_numbers(spark, n_variables).selectExpr("*", "0L AS n_rows"),
            allowMissingColumns=True,
        )
        .groupBy("pair_no")
        .agg(*(F.sum(name).alias(name) for name in ("xy", "xx", "yy", "n_rows")))
    )
    return _from_sums(sums_df, variables)


def _from_sums(sums_df: DataFrame, variables: Variables) -> CorrelationMatrix:
    upper_df = sums_df.selectExpr(
        "pair_no", f"{correlation_from_sums('xy', 'xx', 'yy')} AS r", "n_rows"
    )
    return CorrelationMatrix.from_upper(upper_df, variables.names).with_r(
        "IF(i = j, 1D, r)"
    )
