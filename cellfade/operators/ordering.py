"""Exact ranking without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.sql import quote_identifiers


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket_expr: str,
    order_by: Sequence[str],
    weight_expr: str = "1L",
) -> DataFrame:
    """Add ``position``: the cumulative sum of ``weight_expr`` per key, including the current row.

    Rows must be unique on ``order_by`` and keys must be non-null. ``bucket_expr`` must have bounded
    cardinality and be non-decreasing in that order. Rows are sorted only within their bucket, then
    offset by the total weight of the preceding buckets.
    """
    keys = quote_identifiers(keys)
    bucketed_df = df.selectExpr(
        "*", f"{bucket_expr} AS _bucket", f"{weight_expr} AS _weight"
    )
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(*keys, "_bucket")
        .agg(F.sum("_weight").alias("_total"))
        .select(
            *keys,
            "_bucket",
            F.coalesce(F.sum("_total").over(preceding_buckets), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    cumulative_window = Window.partitionBy(*keys, "_bucket").orderBy(
        *quote_identifiers(order_by)
    )
    return (
        bucketed_df.withColumn("_within", F.sum("_weight").over(cumulative_window))
        .join(offsets_df, offsets_df.columns[:-1])
        .selectExpr(*quote_identifiers(df.columns), "_offset + _within AS position")
    )
