"""Exact ranks within large groups, computed with a single Spark sort.

Rows are split into blocks of bounded size, and each block emits its distinct values with their counts,
so even a heavily skewed value produces at most one row per block. Spark sorts the value counts, cumulative
sums convert them to ranks, and the ranks are shuffled back to their blocks as arrays. The original rows are
not shuffled for this join: only each value's dense rank within its block is needed.

Ranks are centred and doubled, (values below) - (values above), so they remain integers when ties are averaged.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellfade.functions.sql import quote_identifiers
from cellfade.operators.batches import (
    Batches,
    coalesce_batches,
    get_row_key,
    keyed_batch,
    keyed_schema,
    to_ragged_array,
    run_bounds,
    split_batches_by_key,
    slice_batches,
    to_lists,
    to_matrix,
    align_batches_to_keys,
    with_columns,
)
from cellfade.operators.skew import PIECES_PER_LIMIT, group_row_limit
from cellfade.sources.workspace import materialize

_NUMBERS_PER_BLOCK = 1 << 22

# Blocks are not made smaller than this just to increase parallelism.
_MIN_BLOCK_ROWS = 1000

# Dense ranks within a block are stored as smallint. Using half its range leaves headroom for uneven blocks.
_MAX_BLOCK_ROWS = 1 << 14

# Bytes of ranks that a task buffers before packing them into per-block arrays.
_LISTED_BYTES = 1 << 23

_VALUE_COUNTS_SCHEMA = "variable_no int, value double, counts array<int>"
_DENSE_RANKS_SCHEMA = (
    "variable_no int, group_rows bigint, alike array<int>, places array<smallint>"
)

Columns = dict[str, np.ndarray | pa.Array]


@dataclass(frozen=True)
class RankedBlock:
    """A block of rows from one group, with ``values`` of shape (variable, row).

    Each value is encoded as its dense rank within the block for that variable, or NaN if it is missing.
    ``entry`` has the same shape and holds each value's row index into ``ranks`` and ``ties``. A row of ``ranks``
    has one rank per missingness pattern, computed over the group's rows that are non-missing in that pattern.
    """

    number: int
    group_rows: int
    values: np.ndarray
    pattern: np.ndarray
    present: np.ndarray
    entry: np.ndarray
    ranks: np.ndarray
    ties: np.ndarray | None


def map_ranked_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    elements_per_row: str,
    func: Callable[[RankedBlock], Iterable[Columns]],
    columns: str,
    with_ties: bool = True,
) -> DataFrame:
    """Apply ``func`` to each block with a non-missing value, returning the keys and the output ``columns``.

    ``rows`` must contain the keys, ``values``, ``group_rows`` and ``alike``. ``alike`` maps each variable to the
    first one with the same missingness pattern in the group, or is empty to rank over all rows only. Blocks are
    sized by ``elements_per_row``, an SQL expression for the number of array elements needed to process a row.
    ``RankedBlock.ties`` is None unless ``with_ties`` is set.
    """
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    max_rows = f"least({group_row_limit(spark)} / {PIECES_PER_LIMIT}, {_NUMBERS_PER_BLOCK} / ({elements_per_row}))"
    target_rows = f"greatest(group_rows / {2 * cores}, {_MIN_BLOCK_ROWS})"
    block_rows = f"least({max_rows}, {target_rows}, {_MAX_BLOCK_ROWS})"
    # Ungrouped data is split without a shuffle. A key may have few rows per task, so grouped data is shuffled by block.
    sequential_id = f"monotonically_increasing_id() div ceil({block_rows})"
    hashed_id = f"pmod(xxhash64(monotonically_increasing_id()), ceil(group_rows / {block_rows}))"
    blocks_df = materialize(
        rows.selectExpr("*", f"{hashed_id if keys else sequential_id} AS block_no")
    )
    # Spark would size the tasks by bytes, which underestimates the per-value compute cost.
    n_tasks = min(blocks_df.count() // _MIN_BLOCK_ROWS + cores, partitions)
    block_keys = [*keys, "block_no"]
    if keys:
        blocks_df = materialize(
            blocks_df.repartition(
                n_tasks, *quote_identifiers(block_keys)
            ).sortWithinPartitions(*quote_identifiers(block_keys))
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(n_tasks, *quote_identifiers(block_keys)).groupBy(
            *quote_identifiers(block_keys)
        )

    def process_block(
        dense_rank_table: pa.Table, rank_table: pa.Table
    ) -> Iterable[Columns]:
        return (
            func(_build_ranked_block(dense_rank_table, rank_table))
            if rank_table.num_rows
            else []
        )

    value_counts_df = _map_blocks(
        blocks_df, block_keys, _count_values, _VALUE_COUNTS_SCHEMA
    )
    ranks_df = _compute_global_ranks(value_counts_df, [*keys, "variable_no"], n_tasks)
    dense_ranks_df = _map_blocks(
        blocks_df, block_keys, _compute_dense_ranks, _DENSE_RANKS_SCHEMA
    )
    cogrouped = group_by_block(dense_ranks_df).cogroup(
        group_by_block(ranks_df if with_ties else ranks_df.drop("ties"))
    )
    return cogrouped.applyInArrow(
        *make_grouped_arrow_function(
            blocks_df, keys, process_block, columns, n_tables=2
        )
    )


def make_grouped_arrow_function(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Iterable[Columns]],
    columns: str,
    n_tables: int = 1,
) -> tuple[Callable[..., pa.Table], StructType]:
    """Build the function and schema for ``applyInArrow``, prepending the group's ``keys`` to the output of ``func``."""
    schema = StructType.fromDDL(keyed_schema(df, keys, columns))
    arrow_schema = to_arrow_schema(schema)

    def apply_func(group: pa.Table, *others: pa.Table) -> pa.Table:
        tables = [pa.table(output) for output in func(group, *others)]
        keyed_tables = (
            pa.table(
                [
                    *(pa.repeat(group[key][0], len(table)) for key in keys),
                    *table.columns,
                ],
                arrow_schema.names,
            )
            for table in tables
        )
        typed_tables = [
            arrow_schema.empty_table(),
            *(table.cast(arrow_schema) for table in keyed_tables),
        ]
        return pa.concat_tables(typed_tables).combine_chunks()

    # Spark uses the function's parameter count to decide whether to pass the grouping key.
    return (
        (lambda group: apply_func(group))
        if n_tables == 1
        else (lambda group, other: apply_func(group, other))
    ), schema


def _map_blocks(
    df: DataFrame,
    block: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    columns: str,
) -> DataFrame:
    """Apply ``func`` to each block to produce ``columns``, without a shuffle. A block's rows must be contiguous."""
    process_block, schema = make_grouped_arrow_function(df, block, func, columns)

    def process_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_key(
            align_batches_to_keys(slice_batches(batches), block), block
        ):
            yield from process_block(pa.Table.from_batches([batch])).to_batches()

    return df.mapInArrow(process_partition, schema)


def _read_block(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's values, each variable's pattern index, and each pattern's mask of non-missing rows."""
    # Adding zero turns -0.0 into 0.0.
    values = to_matrix(rows["values"].combine_chunks()).T + 0.0
    return values, *_decode_missing_patterns(values, rows["alike"][0].values)


def _decode_missing_patterns(
    values: np.ndarray, alike: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    representatives, pattern = np.unique(alike, return_inverse=True)
    if not len(representatives):
        return np.zeros(len(values), dtype=int), np.ones(
            (1, values.shape[1]), dtype=bool
        )
    return pattern, ~np.isnan(values[representatives])


def _compute_dense_ranks(rows: pa.Table) -> Iterable[Columns]:
    """Yield each variable's zero-based dense ranks within the block, with null for missing values."""
    values, _, _ = _read_block(rows)
    dense_ranks = np.array(
        [np.unique(series, return_inverse=True)[1] for series in values]
    )
    yield {
        "variable_no": np.arange(len(values)),
        "group_rows": pa.repeat(rows["group_rows"][0], len(values)),
        "alike": pa.repeat(rows["alike"][0], len(values)),
        "places": to_lists(np.where(np.isnan(values), np.nan, dense_ranks)),
    }


def _count_values(rows: pa.Table) -> Iterable[Columns]:
    """Yield each variable's distinct values, with their doubled counts over each pattern's non-missing rows.

    A leading sentinel at negative infinity holds the negated total counts, which centres the cumulative sums.
    """
    values, _, present = _read_block(rows)
    value_counts = []
    for variable, series in enumerate(values):
        order = np.argsort(series)[: np.count_nonzero(~np.isnan(series))]
        if len(order):
            distinct, starts = np.unique(series[order], return_index=True)
            counts = np.add.reduceat(present.T[order], starts, dtype=np.int32)
            increments = np.vstack([-counts.sum(axis=0, dtype=np.int32), 2 * counts])
            value_counts.append(
                (
                    np.full(len(increments), variable),
                    np.append(-np.inf, distinct),
                    increments,
                )
            )
    if value_counts:
        variables, distinct, increments = map(np.concatenate, zip(*value_counts))
        yield {
            "variable_no": variables,
            "value": distinct,
            "counts": to_lists(increments),
        }


def _compute_global_ranks(
    value_counts_df: DataFrame, series_keys: Sequence[str], n_tasks: int
) -> DataFrame:
    """Return arrays of delta-encoded ranks (``rises``) and tie counts (``ties``), keyed by series and block."""
    sort_keys = quote_identifiers([*series_keys, "value"])
    sorted_df = value_counts_df.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    sorted_df = materialize(sorted_df.withColumn("part", F.spark_partition_id()))
    offsets = sorted_df.sparkSession.sparkContext.broadcast(
        _partition_offsets(sorted_df, series_keys)
    )

    def assign_ranks(batches: Batches) -> Batches:
        current_key, running_total = None, 0
        for batch in split_batches_by_key(
            align_batches_to_keys(batches, [*series_keys, "value"]), series_keys
        ):
            if get_row_key(batch, series_keys) != current_key:
                running_total = (
                    0 if current_key else offsets.value.get(batch["part"][0].as_py(), 0)
                )
                current_key = get_row_key(batch, series_keys)
            bounds = run_bounds(batch, ["value"])
            increments = np.add.reduceat(
                _to_int_matrix(batch["counts"]), bounds[:-1], dtype=np.int64
            )
            totals, counts = running_total + increments.cumsum(axis=0), increments // 2
            ranks, ties = (
                array.repeat(np.diff(bounds), axis=0)
                for array in (totals - counts, counts.max(axis=1))
            )
            running_total = totals[-1]
            yield with_columns(
                batch,
                [*series_keys, "block_no"],
                {"ranks": to_lists(ranks), "ties": ties},
            ).filter(ties > 0)

    schema = keyed_schema(
        sorted_df, [*series_keys, "block_no"], "rises array<bigint>, ties array<bigint>"
    )
    return sorted_df.mapInArrow(
        lambda batches: _pack_ranks(assign_ranks(batches), series_keys), schema
    )


def _pack_ranks(batches: Batches, series_keys: Sequence[str]) -> Batches:
    """Pack the ranks for the same block into one row to reduce per-row overhead.

    Ranks are delta-encoded because the deltas are small and similar across patterns.
    """
    for batch in split_batches_by_key(
        coalesce_batches(batches, _LISTED_BYTES), series_keys
    ):
        batch = batch.sort_by("block_no")
        bounds = run_bounds(batch, ["block_no"])
        ranks = _to_int_matrix(batch["ranks"])
        starts = bounds[:-1]
        deltas = np.diff(ranks, axis=0, prepend=0)
        deltas[starts] = ranks[starts]
        arrays = {
            "rises": to_ragged_array(deltas, bounds * ranks.shape[1]),
            "ties": to_ragged_array(batch["ties"].to_numpy(), bounds),
        }
        yield keyed_batch(batch, [*series_keys, "block_no"], starts, **arrays)


def _unpack_ranks(
    rank_table: pa.Table, n_patterns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the delta-encoded arrays into each value's variable index and its rank for every pattern."""
    packed = rank_table["rises"].combine_chunks()
    deltas = packed.flatten().to_numpy().reshape(-1, n_patterns)
    lengths = packed.value_lengths().to_numpy() // n_patterns
    ranks = deltas.cumsum(axis=0)
    starts = lengths.cumsum() - lengths
    for pattern_ranks, pattern_deltas in zip(ranks.T, deltas.T):
        pattern_ranks -= (pattern_ranks[starts] - pattern_deltas[starts]).repeat(
            lengths
        )
    return rank_table["variable_no"].to_numpy().repeat(lengths), ranks


def _partition_offsets(
    sorted_df: DataFrame, series_keys: Sequence[str]
) -> dict[int, np.ndarray]:
    """Sum the counts of each partition's first series over earlier partitions. Collects at most a row per partition."""
    counts_df = sorted_df.selectExpr(
        *quote_identifiers(series_keys), "part", "posexplode(counts) AS (pattern, n)"
    )
    totals_df = counts_df.groupBy(
        *quote_identifiers(series_keys), "pattern", "part"
    ).agg(F.sum("n").alias("n"))
    window = (
        Window.partitionBy(*quote_identifiers(series_keys), "pattern")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums_df = totals_df.withColumn("n", F.sum("n").over(window)).where(
        "n IS NOT NULL"
    )
    offsets_df = prefix_sums_df.groupBy("part").agg(
        F.expr("sort_array(collect_list(struct(pattern, n))).n")
    )
    return {
        partition_id: np.array(offsets)
        for partition_id, offsets in offsets_df.collect()
    }


def _build_ranked_block(
    dense_rank_table: pa.Table, rank_table: pa.Table
) -> RankedBlock:
    """Match global ranks to values by sort order, since the sum of a value's ranks strictly increases with it."""
    dense_ranks = to_matrix(
        dense_rank_table.sort_by("variable_no")["places"].combine_chunks()
    )
    pattern, present = _decode_missing_patterns(
        dense_ranks, dense_rank_table["alike"][0].values
    )
    variables, ranks = _unpack_ranks(rank_table, len(present))
    order = np.lexsort((ranks.sum(axis=1), variables))
    starts = np.searchsorted(variables[order], np.arange(len(dense_ranks)))
    rank_indices = np.nan_to_num(starts[:, None] + dense_ranks).astype(np.int64)
    ties = (
        rank_table["ties"].combine_chunks().flatten().to_numpy()[order]
        if "ties" in rank_table.column_names
        else None
    )
    block_no, group_rows = get_row_key(dense_rank_table, ["block_no", "group_rows"])
    return RankedBlock(
        block_no,
        group_rows,
        dense_ranks,
        pattern,
        present,
        rank_indices,
        ranks[order],
        ties,
    )


def _to_int_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)
