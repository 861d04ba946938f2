"""Detect and repair resets of cumulative lifetime counters, such as after a workshop visit."""

from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellfade.functions.calendar import MICROS_PER_DAY
from cellfade.functions.sql import (
    valid_counter_or_null,
    double_array,
    is_complete,
    quote_identifier,
)
from cellfade.operators.increments import snapshot_intervals
from cellfade.operators.ordering import with_positions
from cellfade.operators.skew import lookup_join
from cellfade.schema import BIN_COLUMNS, BLOCKS, VEHICLE
from cellfade.sources.workspace import materialize

# Blocks of bin columns, keyed by the offset of their first bin.
_BLOCKS_BY_OFFSET = dict(
    zip(accumulate(map(len, BLOCKS.values()), initial=0), BLOCKS.values())
)

# Index of a synthetic bin that counts resets: each reset adds a loss of 1 to it.
_RESET_BIN = len(BIN_COLUMNS)

_MICROS = "unix_micros(readout_time) AS _micros"


def counter_resets(readouts: DataFrame) -> DataFrame:
    """Return one row per counter reset, with the vehicle, ``block``, readout time and ``lost`` counts.

    A block's snapshot is the per-bin maximum over rows with the same timestamp and no missing or negative bins
    in that block. A decrease in any bin marks a reset, and ``lost`` holds the previous snapshot's values.
    """
    array_exprs = (
        f"{double_array(columns)} AS block_{offset}"
        for offset, columns in _BLOCKS_BY_OFFSET.items()
    )
    block_columns = [f"block_{offset}" for offset in _BLOCKS_BY_OFFSET]
    valid_block_exprs = (
        f"IF({is_complete(name)} AND array_min({name}) >= 0, {name}, NULL) AS {name}"
        for name in block_columns
    )
    packed = readouts.selectExpr(VEHICLE, "readout_time", *array_exprs).selectExpr(
        VEHICLE, "readout_time", *valid_block_exprs
    )

    def aggregate_snapshots(grouped_by_time: GroupedData) -> DataFrame:
        block_structs = (
            f"struct({offset} AS block, {double_array(f'max(block_{offset}[{k}])' for k in range(len(columns)))} AS after)"
            for offset, columns in _BLOCKS_BY_OFFSET.items()
        )
        max_counts = grouped_by_time.agg(
            F.expr(f"array({', '.join(block_structs)}) AS blocks")
        )
        return max_counts.selectExpr(
            VEHICLE, "readout_time", "inline_outer(blocks)"
        ).filter("after[0] IS NOT NULL")

    intervals = snapshot_intervals(packed, aggregate_snapshots, [VEHICLE, "block"])
    resets = intervals.filter(
        "array_contains(zip_with(before, after, (a, b) -> b < a), true)"
    )
    return resets.selectExpr(VEHICLE, "block", "readout_time", "before AS lost")


def repair_counters(readouts: DataFrame) -> DataFrame:
    """Add the vehicle's cumulative reset losses as of each readout to its bins, and count the resets in ``n_resets``.

    Missing and negative bins become null. Rows without a vehicle or timestamp have no resets.
    """
    timestamped = readouts.selectExpr("*", _MICROS)
    joined = lookup_join(
        timestamped,
        _cumulative_losses(timestamped, materialize(counter_resets(readouts))),
        [VEHICLE, "_micros"],
    )
    repair_exprs = {
        name: f"{valid_counter_or_null(name)} + coalesce(_lost[{k}], 0) AS {name}"
        for k, name in enumerate(BIN_COLUMNS)
    }
    select_exprs = (
        repair_exprs.get(name, quote_identifier(name))
        for name in readouts.columns
        if name != "n_resets"
    )
    return joined.selectExpr(
        *select_exprs, f"bigint(coalesce(_lost[{_RESET_BIN}], 0)) AS n_resets"
    )


def _cumulative_losses(timestamped: DataFrame, resets: DataFrame) -> DataFrame:
    """Compute ``_lost``, the cumulative loss per bin, for each timestamp from a vehicle's first reset onwards.

    Running totals are computed only for bins with losses, and are bucketed by day so that
    no single task sorts a vehicle's full history.
    """
    losses = (
        resets.selectExpr(
            VEHICLE,
            _MICROS,
            "block",
            "posexplode(array_prepend(lost, 1D)) AS (place, amount)",
        )
        .filter("amount > 0")
        .selectExpr(
            VEHICLE,
            f"IF(place = 0, {_RESET_BIN}, block + place - 1) AS bin",
            "_micros",
            "amount",
        )
    )
    affected_bins = losses.groupBy(VEHICLE, "bin").agg(F.min("_micros").alias("since"))
    readout_times = lookup_join(
        timestamped.select(VEHICLE, "_micros"), affected_bins, [VEHICLE], "inner"
    ).filter("_micros >= since")
    increments = losses.union(readout_times.selectExpr(VEHICLE, "bin", "_micros", "0D"))
    increments = increments.groupBy(VEHICLE, "bin", "_micros").agg(
        F.sum("amount").alias("amount")
    )
    running_totals = with_positions(
        increments,
        [VEHICLE, "bin"],
        f"_micros div {MICROS_PER_DAY}",
        ["_micros"],
        "amount",
    )
    loss_map = F.expr("map_from_entries(collect_list(struct(bin, position))) AS by_bin")
    loss_array_sql = (
        f"transform(sequence(0, {_RESET_BIN}), bin -> by_bin[bin]) AS _lost"
    )
    return (
        running_totals.groupBy(VEHICLE, "_micros")
        .agg(loss_map)
        .selectExpr(VEHICLE, "_micros", loss_array_sql)
    )
