"""Tune a stream's query plan for the file backlog at startup. This does not affect results or state."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.errors import InputError
from cellfade.operators.skew import HeavyKeys
from cellfade.schema import VEHICLE
from cellfade.sources.files import join
from cellfade.sources.tables import Table, read_files
from cellfade.streaming.arrivals import Pace


def repartition_by_vehicle_if_cheaper(
    stream: DataFrame, path: str, table: Table, options: Pace, summary_size: int
) -> DataFrame:
    """Repartition by vehicle before aggregating if that reduces the total shuffle size.

    Each task emits a partial aggregate per vehicle, equivalent in size to ``summary_size`` rows. Files in
    arrival order give each task only a few rows per vehicle, making the raw rows cheaper to shuffle. Hot keys
    are split across partitions. ``stream`` reads from ``path`` and writes to ``table``. A polling stream is
    returned unchanged, because the backlog is not representative of its later micro-batches.
    """
    if options.poll_seconds:
        return stream
    try:
        pending_df = _read_pending_rows(path, table)
    except InputError:
        # Either no files have arrived yet or one is invalid, which the stream itself will report.
        return stream
    n_rows, n_files, n_vehicles, n_summaries = pending_df.selectExpr(
        "count(*)",
        "approx_count_distinct(file_path)",
        f"approx_count_distinct(xxhash64({VEHICLE}))",
        f"approx_count_distinct(xxhash64({VEHICLE}, task))",
    ).first()
    n_saved = n_summaries - n_vehicles * math.ceil(n_files / options.files_per_batch)
    # Partial aggregates over few rows compress better, so repartitioning must eliminate at least half of them.
    if n_saved < n_summaries / 2 or n_saved * summary_size <= n_rows:
        return stream
    return HeavyKeys.find(pending_df, [VEHICLE]).clustered(stream)


def _read_pending_rows(path: str, table: Table) -> DataFrame:
    """Return the vehicle, file path and partition ID of each row that arrived since the table's last write."""
    df = read_files(table.spark, [join(path)])
    commit = table.latest()
    if commit:
        latest_files_df = table.spark.read.format("binaryFile").load(
            join(table.path, commit.used[-1])
        )
        last_write_micros = latest_files_df.selectExpr(
            "unix_micros(max(modificationTime))"
        ).first()[0]
        df = df.filter(
            F.unix_micros("_metadata.file_modification_time")
            >= F.lit(last_write_micros)
        )
    return df.selectExpr(VEHICLE, "_metadata.file_path", "spark_partition_id() AS task")
