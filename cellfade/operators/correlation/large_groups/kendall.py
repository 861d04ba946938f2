"""Kendall's tau-b for large groups, counting each row pair once without enumerating the pairs.

Each variable's ranks are bucketed into ranges. Row pairs in the same range of the left variable are counted
within that range. Remaining pairs in the same range of the right variable are counted there. For all other
pairs, the range numbers determine the order on both sides, so cumulative sums of range counts are sufficient.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.sql import integers, quote_identifiers
from cellfade.operators.batches import get_row_key, to_lists, to_matrix
from cellfade.operators.correlation.large_groups.ranking import (
    Columns,
    RankedBlock,
    map_ranked_blocks,
    make_grouped_arrow_function,
)
from cellfade.operators.correlation.pairs import Pairs
from cellfade.operators.correlation.ranks import kendall_counts
from cellfade.operators.skew import group_row_limit

# With a range size of this factor times sqrt(group rows), each pair's range-by-range contingency table
# has one cell per 256 rows.
_RANGE_ROWS_SQRT_FACTOR = 16

_MEMBERS_SCHEMA = "variable_no int, group_rows bigint, range_no int, piece_no int, values array<double>"

# Each range contributes to the sum named by ``adds_to``: ``inside``, plus ``weight`` times the total
# ``passed_on`` of all lower ranges with the same ``lane``.
_TERMS_SCHEMA = "pair_no int, adds_to string, lane int, inside double, weight double, passed_on double"


def kendall_sums(
    df: DataFrame, keys: Sequence[str], width: int, pairs: Pairs
) -> DataFrame:
    """Return partial sums per group and pair: concordant minus discordant (xy) and untied (xx, yy) row pairs."""
    kwargs = {"pairs": pairs, "least_rows": group_row_limit(df.sparkSession)}
    df = df.withColumn("alike", F.expr(integers([])))
    members_df = map_ranked_blocks(
        df,
        keys,
        str(width + 2 * len(pairs)),
        partial(_assign_range_members, **kwargs),
        _MEMBERS_SCHEMA,
    )
    apply_args = make_grouped_arrow_function(
        members_df,
        [*keys, "range_no"],
        partial(_compute_range_terms, **kwargs),
        _TERMS_SCHEMA,
    )
    terms_df = members_df.groupBy(
        *quote_identifiers(keys), "variable_no", "range_no", "piece_no"
    ).applyInArrow(*apply_args)

    window = Window.partitionBy(
        *quote_identifiers(keys), "pair_no", "adds_to", "lane"
    ).orderBy("range_no")
    prefix_sum = F.coalesce(
        F.sum("passed_on").over(window.rangeBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    return terms_df.withColumn(
        "share", F.col("inside") + F.col("weight") * prefix_sum
    ).selectExpr(
        *quote_identifiers(keys),
        "pair_no",
        *(f"IF(adds_to = '{name}', share, 0) AS {name}" for name in ("xy", "xx", "yy")),
        "IF(adds_to = 'xx', bigint(weight), 0) AS n_rows",
    )


def _rows_per_range(group_rows: int, least_rows: int) -> int:
    return max(least_rows, _RANGE_ROWS_SQRT_FACTOR * math.isqrt(group_rows))


def _assign_range_members(
    block: RankedBlock, pairs: Pairs, least_rows: int
) -> Iterator[Columns]:
    """Assign each value to a range, with its rank, its right partners' ranks and its left partners' ranges.

    Using range numbers for left partners turns row pairs already counted on the left into ties. A value
    frequent enough to occupy a range alone has only ties there, so its rows can be split by ``piece_no``.
    """
    range_rows = _rows_per_range(block.group_rows, least_rows)
    ranks = np.where(
        np.isnan(block.values), np.nan, block.ranks[block.entry, 0] + block.group_rows
    )
    ranges = np.floor(ranks / (2 * range_rows))
    for variable in np.flatnonzero(~np.isnan(ranks).all(axis=1)):
        rows = np.flatnonzero(~np.isnan(ranks[variable]))
        right = ranks[pairs.right[pairs.left == variable]]
        left = ranges[pairs.left[pairs.right == variable]]
        yield {
            "variable_no": np.full(len(rows), variable),
            "group_rows": np.full(len(rows), block.group_rows),
            "range_no": ranges[variable, rows],
            "piece_no": block.number
            % np.maximum(block.ties[block.entry[variable, rows]] // range_rows, 1),
            "values": to_lists(np.vstack([ranks[variable], right, left]).T[rows]),
        }


def _compute_range_terms(
    members: pa.Table, pairs: Pairs, least_rows: int
) -> Iterator[Columns]:
    """Yield the terms that one range of a variable contributes to each pair containing that variable."""
    variable, group_rows = get_row_key(members, ["variable_no", "group_rows"])
    range_rows = _rows_per_range(group_rows, least_rows)
    n_ranges = -(-group_rows // range_rows)
    series = to_matrix(members["values"].combine_chunks()).T.copy()
    left_pairs = np.flatnonzero(pairs.left == variable)
    right_pairs = np.flatnonzero(pairs.right == variable)
    partners = np.arange(1, len(series))
    pair_no = np.concatenate([left_pairs, right_pairs])
    net_concordant, untied, _ = kendall_counts(
        series, Pairs(np.zeros_like(partners), partners)
    )
    n = (~np.isnan(series[1:])).sum(axis=1)
    yield _build_term_columns(
        pair_no, np.where(partners <= len(left_pairs), "xx", "yy"), 0, untied, n, n
    )
    yield _build_term_columns(pair_no, "xy", -1, net_concordant, 0, 0)
    for pair_index, ranks in zip(left_pairs, series[1:]):
        counts = np.bincount(
            (ranks[~np.isnan(ranks)] // (2 * range_rows)).astype(int),
            minlength=n_ranges,
        )
        yield _build_term_columns(
            pair_index,
            "xy",
            np.arange(n_ranges),
            0,
            counts,
            2 * counts.cumsum() - counts - counts.sum(),
        )


def _build_term_columns(*values) -> Columns:
    names = ("pair_no", "adds_to", "lane", "inside", "weight", "passed_on")
    return {
        name: column.copy() for name, column in zip(names, np.broadcast_arrays(*values))
    }
