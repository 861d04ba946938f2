"""Helpers for converting between Arrow batches and NumPy arrays within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellfade.functions.sql import quote_identifier

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 1 << 21
_MIN_SLICE_ROWS = 512


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def keyed_schema(df: DataFrame, keys: Sequence[str], extra_ddl: str) -> str:
    """Build a DDL schema from the key columns of ``df``, followed by the column definitions in ``extra_ddl``."""
    return ", ".join(
        [
            *(
                f"{quote_identifier(key)} {df.schema[key].dataType.simpleString()}"
                for key in keys
            ),
            extra_ddl,
        ]
    )


def keyed_batch(
    source: pa.RecordBatch,
    keys: Sequence[str],
    row_indices: np.ndarray,
    /,
    **extra_columns,
) -> pa.RecordBatch:
    """Build a batch from the key columns of ``source`` at ``row_indices``, followed by ``extra_columns``."""
    return pa.record_batch(
        {key: source[key].take(row_indices) for key in keys} | extra_columns
    )


def with_columns(
    source: pa.RecordBatch, column_names: Sequence[str], extra_columns: dict
) -> pa.RecordBatch:
    """Select ``column_names`` from ``source`` and append ``extra_columns``."""
    return pa.record_batch(
        {name: source[name] for name in column_names} | extra_columns
    )


def get_row_key(batch: pa.RecordBatch, keys: Sequence[str], row: int = 0) -> tuple:
    """Return the key of one row as a tuple of Python values."""
    return tuple(batch[key][row].as_py() for key in keys)


def to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length lists of doubles to matrix rows, replacing null and non-finite values with NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return np.where(np.isfinite(values), values, np.nan).reshape(len(lists), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to one flattened list per index along its first axis."""
    width = int(np.prod(matrix.shape[1:]))
    return to_ragged_array(matrix, np.arange(len(matrix) + 1) * width)


def to_ragged_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Split the flattened values into lists at the given offsets. NaN becomes null."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), nan_to_null(values.ravel())
    )


def nan_to_null(values: np.ndarray) -> pa.Array:
    """Convert values to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def run_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the total row count."""
    is_boundary = np.zeros(batch.num_rows + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_boundary[1:-1] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_boundary)


def slice_batches(batches: Batches) -> Batches:
    """Split batches into slices small enough for their arrays and intermediate copies to fit in CPU cache."""
    for batch in batches:
        n_rows = max(
            _MIN_SLICE_ROWS, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, n_rows):
            yield batch.slice(start, n_rows)


def coalesce_batches(batches: Batches, target_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_bytes``, skipping empty batches."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_batches(buffered)
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_batches(buffered)


def align_batches_to_keys(batches: Batches, keys: Sequence[str]) -> Batches:
    """Realign sorted batches so that rows with the same key are never split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows == 0:
            continue
        last_start = run_bounds(batch, keys)[-2]
        if last_start > 0 or (
            buffered and get_row_key(buffered[0], keys) != get_row_key(batch, keys)
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_start)])
            buffered = []
        buffered.append(batch.slice(last_start))
    if buffered:
        yield pa.concat_batches(buffered)


def split_batches_by_key(batches: Batches, keys: Sequence[str]) -> Batches:
    """Split sorted batches wherever the key changes."""
    for batch in batches:
        bounds = run_bounds(batch, keys)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def stack_runs(
    values: np.ndarray, bounds: np.ndarray, max_runs: int = 1 << 20
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stack equal-length runs so that NumPy can process many small vehicle groups in one vectorized call.

    Yields the indices of up to ``max_runs`` runs at a time, and their values with shape (run, variable, row).
    """
    lengths = np.diff(bounds)
    for length in np.unique(lengths):
        matching_runs = np.flatnonzero(lengths == length)
        for run_indices in np.array_split(
            matching_runs, -(-len(matching_runs) // max(max_runs, 1))
        ):
            rows = values[bounds[run_indices, None] + np.arange(length)]
            yield run_indices, np.ascontiguousarray(rows.transpose(0, 2, 1))
