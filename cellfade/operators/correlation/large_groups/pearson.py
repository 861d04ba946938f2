"""Pearson's r for large groups, computed by merging the per-batch moments of each pair."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from cellfade.functions.sql import quote_identifiers
from cellfade.operators.batches import (
    Batches,
    keyed_batch,
    keyed_schema,
    split_batches_by_key,
    to_matrix,
)
from cellfade.operators.correlation.kernels import pair_moments
from cellfade.operators.correlation.pairs import Pairs
from cellfade.operators.moments import MOMENTS_TYPE, merge_moments


def pearson_sums(df: DataFrame, keys: Sequence[str], pairs: Pairs) -> DataFrame:
    """Return the centred sums of products per group and pair. ``df`` must contain the keys and ``values``."""

    def compute_partial_moments(batches: Batches) -> Batches:
        pair_no = np.arange(len(pairs))
        for batch in split_batches_by_key(batches, keys):
            moments = pair_moments(to_matrix(batch["values"]).T, pairs)
            yield keyed_batch(
                batch,
                keys,
                np.zeros_like(pair_no),
                pair_no=pair_no,
                moments=moments.to_arrow(),
            )

    schema = keyed_schema(df, keys, f"pair_no bigint, moments {MOMENTS_TYPE}")
    moments_df = df.sortWithinPartitions(*quote_identifiers(keys)).mapInArrow(
        compute_partial_moments, schema
    )
    return merge_moments(moments_df, ["moments"], [*keys, "pair_no"]).selectExpr(
        *quote_identifiers(keys),
        "pair_no",
        "moments.scatter[1] AS xy",
        "moments.scatter[0] AS xx",
        "moments.scatter[3] AS yy",
        "moments.n AS n_rows",
    )
