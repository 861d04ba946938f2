"""Exact correlations for groups that are too large for one task, such as an endurance car's data.

Each method aggregates a group into the sums ``xy``, ``xx`` and ``yy`` and the count ``n_rows`` per
``pair_no``. For all three methods, the correlation is xy / sqrt(xx * yy).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import quote_identifiers
from cellfade.functions.statistics import correlation_from_sums
from cellfade.operators.correlation.large_groups.kendall import kendall_sums
from cellfade.operators.correlation.large_groups.pearson import pearson_sums
from cellfade.operators.correlation.large_groups.spearman import (
    group_missing_patterns,
    spearman_sums,
)
from cellfade.operators.correlation.pairs import Pairs
from cellfade.operators.skew import HeavyKeys


def large_group_correlations(
    df: DataFrame, heavy: HeavyKeys, method: str, width: int, pairs: Pairs
) -> DataFrame:
    """Compute correlations from ``df``, which holds the keys and ``values`` of the heavy groups.

    The result has one row per group and pair: the keys, ``pair_no``, ``r`` and ``n_rows``.
    """
    if method == "pearson":
        sums_df = pearson_sums(heavy.clustered(df), heavy.keys, pairs)
    elif method == "kendall":
        sums_df = kendall_sums(
            heavy.with_sizes(df, "group_rows"), heavy.keys, width, pairs
        )
    else:
        with_patterns_df = heavy.join_heavy(
            df, group_missing_patterns(df, heavy.keys, width), "inner"
        )
        sums_df = spearman_sums(
            heavy.with_sizes(with_patterns_df, "group_rows"), heavy.keys, width, pairs
        )
    # An entirely missing variable produces no sums, so add placeholders to guarantee a row per group and pair.
    placeholders_df = heavy.listed.selectExpr(
        "*", f"explode(sequence(0, {len(pairs) - 1})) AS pair_no", "0L AS n_rows"
    )
    return (
        sums_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy(*quote_identifiers(heavy.keys), F.expr("int(pair_no) AS pair_no"))
        .agg(
            F.expr(f"{correlation_from_sums('sum(xy)', 'sum(xx)', 'sum(yy)')} AS r"),
            F.expr("bigint(sum(n_rows)) AS n_rows"),
        )
    )
