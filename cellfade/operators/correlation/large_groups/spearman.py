"""Spearman's r for large groups: Pearson's r of ranks computed over pairwise-complete rows.

Partners with the same missingness pattern restrict a variable to the same rows, so they can share one
ranking. Patterns are detected per group, so a group's cost depends only on its own patterns.
Values are sorted once regardless of the number of patterns; each extra pattern adds one count per value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import is_complete, is_finite, quote_identifiers
from cellfade.operators.correlation.large_groups.ranking import (
    Columns,
    RankedBlock,
    map_ranked_blocks,
)
from cellfade.operators.correlation.pairs import (
    WORK_SIZE,
    Pairs,
    pair_sums,
    chunk_pairs,
)


def group_missing_patterns(df: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Compute ``alike`` per group, mapping each variable to the first one missing in exactly the same rows.

    Two variables match if they appear in the same sets of missing variables, compared using a 64-bit hash.
    """
    variables = f"sequence(0, {width - 1})"
    missing = f"IF({is_complete('values')}, array(), filter({variables}, k -> {is_finite('values[k]')} IS NOT TRUE))"
    return (
        df.selectExpr(*quote_identifiers(keys), f"{missing} AS gaps")
        .distinct()
        .selectExpr(
            *quote_identifiers(keys),
            "xxhash64(gaps) AS digest",
            "explode(array_append(gaps, -1)) AS variable_no",
        )
        .groupBy(*quote_identifiers(keys), "variable_no")
        .agg(F.expr("bit_xor(digest) AS digest"))
        .groupBy(*quote_identifiers(keys))
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(variable_no, digest))) AS found"
            )
        )
        .selectExpr(
            *quote_identifiers(keys),
            f"transform({variables}, k -> coalesce(found[k], 0)) AS digests",
        )
        .selectExpr(
            *quote_identifiers(keys),
            "transform(digests, digest -> int(array_position(digests, digest)) - 1) AS alike",
        )
    )


def spearman_sums(
    df: DataFrame, keys: Sequence[str], width: int, pairs: Pairs
) -> DataFrame:
    """Return each block's partial sums of rank products. See ``map_ranked_blocks`` for the input schema."""

    def compute_partial_sums(block: RankedBlock) -> Iterator[Columns]:
        has_value = ~np.isnan(block.values)
        for pair_no, sides in chunk_pairs(
            pairs, block.pattern, WORK_SIZE // has_value.shape[1]
        ):
            both_present = (
                has_value[sides.variable] & block.present[sides.partner_pattern]
            )
            ranks = block.ranks[
                block.entry[sides.variable], sides.partner_pattern[:, None]
            ]
            xy, xx, yy = pair_sums(np.where(both_present, ranks, 0.0), sides.pairs)
            yield {
                "pair_no": pair_no,
                "xy": xy,
                "xx": xx,
                "yy": yy,
                "n_rows": both_present.sum(axis=1)[sides.pairs.left],
            }

    ranks_per_row = f"{width} * greatest(size(array_distinct(alike)), 1)"
    columns = "pair_no bigint, xy double, xx double, yy double, n_rows bigint"
    return map_ranked_blocks(
        df, keys, ranks_per_row, compute_partial_sums, columns, with_ties=False
    )
