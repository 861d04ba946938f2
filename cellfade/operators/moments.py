"""Single-pass counts, means and centred cross products for sets of variables.

Each task computes partial aggregates that are then merged (Chan, Golub and LeVeque, 1979), so no task
has to hold a whole vehicle or table. Values are shifted by a reference value taken from the data, which
makes the scatter of a constant column exactly zero.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from cellfade.functions.sql import quote_identifier, quote_identifiers
from cellfade.operators.batches import (
    Batches,
    keyed_batch,
    keyed_schema,
    run_bounds,
    slice_batches,
    stack_runs,
    to_lists,
    to_matrix,
)
from cellfade.operators.skew import HeavyKeys, repartition_and_sort
from cellfade.operators.variables import Variables

MOMENTS_TYPE = (
    "struct<n: bigint, skipped: bigint, mean: array<double>, scatter: array<double>>"
)

# Pooled summaries are first merged into this many buckets, which caps how many reach the final task.
_POOLED_MERGE_BUCKETS = 1024

# Maps each moments column name to the indices of its variables in the ``values`` array.
Subsets = Mapping[str, Sequence[int]]

# A shape-preserving function applied to a (row, variable) array before aggregation.
Transform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Moments:
    """The means and scatter matrix of ``n`` complete rows, for one group or a stack of groups.

    ``skipped`` counts the rows excluded because of missing values.
    """

    n: np.ndarray
    skipped: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, stack: np.ndarray) -> "Moments":
        """Compute moments from an array of shape (group, variable, row)."""
        is_complete = ~np.isnan(stack).any(axis=1)
        mean, deviations = centre(stack, is_complete[:, None, :])
        n = is_complete.sum(-1)
        return cls(n, stack.shape[-1] - n, mean, deviations @ deviations.mT)

    @classmethod
    def of_runs(cls, values: np.ndarray, bounds: np.ndarray) -> "Moments":
        """Compute moments for each contiguous group of rows in an array of shape (row, variable)."""
        starts = bounds[:-1]
        lengths = np.diff(bounds)
        n_variables = values.shape[1]
        is_complete = ~np.isnan(values).any(axis=1)
        n, mean, deviations = _centre_groups(
            values, is_complete.astype(np.int64), bounds
        )
        scatter = np.empty((len(starts), n_variables, n_variables))
        for group_indices, stack in stack_runs(deviations, bounds):
            scatter[group_indices] = stack @ stack.mT
        return cls(n, lengths - n, mean, scatter)

    @classmethod
    def empty(cls, n_variables: int) -> "Moments":
        """Return the moments of an empty dataset."""
        return cls(
            np.int64(0),
            np.int64(0),
            np.zeros(n_variables),
            np.zeros((n_variables, n_variables)),
        )

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Build moments from one collected value of a moments column."""
        mean = np.array(row["mean"], dtype=float)
        scatter = np.array(row["scatter"], dtype=float)
        return cls(
            np.int64(row["n"]),
            np.int64(row["skipped"]),
            mean,
            scatter.reshape(len(mean), -1),
        )

    @classmethod
    def from_arrow(cls, column: pa.StructArray) -> "Moments":
        """Build stacked moments from an Arrow moments column."""
        mean = to_matrix(column.field("mean"))
        scatter = to_matrix(column.field("scatter")).reshape(*mean.shape, -1)
        return cls(
            column.field("n").to_numpy(),
            column.field("skipped").to_numpy(),
            mean,
            scatter,
        )

    def to_arrow(self) -> pa.StructArray:
        """Convert stacked moments to an Arrow column of ``MOMENTS_TYPE``."""
        fields = [
            pa.array(self.n),
            pa.array(self.skipped),
            to_lists(self.mean),
            to_lists(self.scatter),
        ]
        return pa.StructArray.from_arrays(fields, ["n", "skipped", "mean", "scatter"])

    def merged(self, bounds: np.ndarray) -> "Moments":
        """Merge the stacked moments within each contiguous group delimited by ``bounds``."""
        n, mean, offset = _centre_groups(self.mean, self.n, bounds)
        between_scatter = (self.n[:, None] * offset)[:, :, None] * offset[:, None, :]
        skipped, scatter = (
            np.add.reduceat(field, bounds[:-1])
            for field in (self.skipped, self.scatter + between_scatter)
        )
        return Moments(n, skipped, mean, scatter)

    def __add__(self, other: "Moments") -> "Moments":
        combined = Moments(*map(np.stack, zip(astuple(self), astuple(other)))).merged(
            np.array([0, 2])
        )
        return Moments(*(field[0] for field in astuple(combined)))

    def select(self, positions: Sequence[int]) -> "Moments":
        """Return the moments of the variables at ``positions``, over the same rows."""
        return Moments(
            self.n,
            self.skipped,
            self.mean[list(positions)],
            self.scatter[np.ix_(positions, positions)],
        )


def centre(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the last-axis means of the values selected by ``mask``, and their deviations (0 if not selected)."""
    mask = np.broadcast_to(mask, values.shape)
    reference = np.nan_to_num(
        np.take_along_axis(values, mask.argmax(-1)[..., None], -1)
    )
    offset = np.where(mask, values - reference, 0.0)
    mean_offset = offset.sum(-1, keepdims=True) / np.maximum(
        mask.sum(-1, keepdims=True), 1
    )
    return (reference + mean_offset)[..., 0], np.where(mask, offset - mean_offset, 0.0)


def _centre_groups(
    values: np.ndarray, weights: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each contiguous group's total weight and weighted mean, and the row deviations (0 for zero weight)."""
    starts = bounds[:-1]
    lengths = np.diff(bounds)
    is_excluded = weights == 0
    total_weight = np.add.reduceat(weights, starts)
    last_valid_index = np.maximum.reduceat(
        np.where(is_excluded, 0, np.arange(len(values))), starts
    )
    reference = np.where(total_weight[:, None] > 0, values[last_valid_index], 0.0)
    deviations = values - reference.repeat(lengths, axis=0)
    deviations[is_excluded] = 0
    mean_offset = (
        np.add.reduceat(weights[:, None] * deviations, starts)
        / np.maximum(total_weight, 1)[:, None]
    )
    deviations -= mean_offset.repeat(lengths, axis=0)
    deviations[is_excluded] = 0
    return total_weight, reference + mean_offset, deviations


def keyed_moments(
    df: DataFrame,
    subsets: Subsets,
    heavy_keys: HeavyKeys,
    finalise: Callable[[Batches], Batches],
    output_ddl: str,
) -> DataFrame:
    """Compute moments per key from the ``values`` column and apply ``finalise`` to them.

    ``finalise`` receives one row per key, with a moments column for each subset. It must yield the keys
    followed by the columns defined in ``output_ddl``.
    """
    keys = heavy_keys.keys
    df = _sort_within_partitions(
        heavy_keys.clustered(df.select(*quote_identifiers(keys), "values")), keys
    )
    summarise = partial(_summarise, subsets=subsets, keys=keys)
    schema = keyed_schema(df, keys, output_ddl)
    if not heavy_keys:
        return df.mapInArrow(lambda batches: finalise(summarise(batches)), schema)
    partials_df = repartition_and_sort(
        df.mapInArrow(summarise, _schema(df, subsets, keys)), keys
    )
    return partials_df.mapInArrow(
        lambda batches: finalise(_merge_sorted_summaries(batches, subsets, keys)),
        schema,
    )


def pooled_moments(
    df: DataFrame,
    subsets: Subsets,
    by: Sequence[str] = (),
    transform: Transform = np.asarray,
) -> DataFrame:
    """Compute a moments column per subset, globally or by low-cardinality keys. Only summaries are shuffled."""
    df = _sort_within_partitions(df, by)
    summaries_df = df.mapInArrow(
        lambda batches: _summarise(batches, subsets, by, transform),
        _schema(df, subsets, by),
    )
    bucketed_df = summaries_df.selectExpr(
        "*", f"spark_partition_id() % {_POOLED_MERGE_BUCKETS} AS _branch"
    )
    return merge_moments(
        merge_moments(bucketed_df, subsets, [*by, "_branch"]), subsets, by
    )


def table_moments(
    df: DataFrame,
    variables: Variables | Sequence[str],
    transform: Transform = np.asarray,
) -> Moments:
    """Collect the moments of all complete rows. The result size depends only on the number of variables."""
    variables = Variables.of(df, variables)
    n_variables = len(variables.names)
    rows = pooled_moments(
        variables.pack(df), {"moments": range(n_variables)}, transform=transform
    ).collect()
    return Moments.from_row(rows[0]["moments"]) if rows else Moments.empty(n_variables)


def merge_moments(
    summaries_df: DataFrame, columns: Collection[str], keys: Sequence[str]
) -> DataFrame:
    """Merge the moments columns of all rows with the same keys."""
    summaries_df = summaries_df.select(*quote_identifiers([*keys, *columns]))
    partitioned_df = (
        repartition_and_sort(summaries_df, keys)
        if keys
        else summaries_df.repartition(1)
    )
    return partitioned_df.mapInArrow(
        lambda batches: _merge_sorted_summaries(batches, columns, keys),
        _schema(summaries_df, columns, keys),
    )


def _sort_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.sortWithinPartitions(*quote_identifiers(keys)) if keys else df


def _schema(df: DataFrame, columns: Collection[str], keys: Sequence[str]) -> str:
    return keyed_schema(
        df,
        keys,
        ", ".join(f"{quote_identifier(name)} {MOMENTS_TYPE}" for name in columns),
    )


def _summarise(
    batches: Batches,
    subsets: Subsets,
    keys: Sequence[str],
    transform: Transform = np.asarray,
) -> Batches:
    """Reduce a partition's sorted rows to one summary per key."""

    def summarise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = transform(to_matrix(batch["values"]))
        bounds = run_bounds(batch, keys)
        moments = {
            name: Moments.of_runs(values.take(indices, 1), bounds).to_arrow()
            for name, indices in subsets.items()
        }
        return keyed_batch(batch, keys, bounds[:-1], **moments)

    return _merge_sorted_summaries(
        map(summarise_batch, slice_batches(batches)), subsets, keys
    )


def _merge_sorted_summaries(
    batches: Batches, columns: Collection[str], keys: Sequence[str]
) -> Batches:
    """Merge a stream of summaries sorted by key, buffering only the last key's summary between batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches(
            [*(summary.cast(batch.schema) for summary in pending), batch]
        )
        bounds = run_bounds(batch, keys)
        if len(bounds) <= batch.num_rows:
            moments = {
                name: Moments.from_arrow(batch[name]).merged(bounds).to_arrow()
                for name in columns
            }
            batch = keyed_batch(batch, keys, bounds[:-1], **moments)
        pending = [batch.slice(batch.num_rows - 1)]
        if batch.num_rows > 1:
            yield batch.slice(0, batch.num_rows - 1)
    yield from pending
