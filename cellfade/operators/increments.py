"""Changes between consecutive readouts of a vehicle. Differencing removes the trend that all counters share."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cellfade.errors import require_numeric
from cellfade.functions.sql import (
    double_array,
    finite_or_null,
    quote_identifier,
    round_half_even,
)
from cellfade.functions.statistics import pearson
from cellfade.operators.skew import HeavyKeys
from cellfade.operators.variables import with_variable_names, variable_numbers
from cellfade.schema import TARGET, VEHICLE
from cellfade.sources.workspace import materialize

CHANGE_DECIMALS = 6


def snapshot_intervals(
    readouts: DataFrame,
    aggregate: Callable[[GroupedData], DataFrame],
    series_keys: Sequence[str] = (VEHICLE,),
) -> DataFrame:
    """Return one row per pair of consecutive snapshots in a series.

    Each row has the later snapshot's time and the ``before`` and ``after`` arrays. ``aggregate`` must
    reduce rows with the same vehicle and time to one row per series, with an ``after`` array column.
    """
    valid_df = readouts.filter(f"{VEHICLE} IS NOT NULL AND readout_time IS NOT NULL")
    regular_df, skewed_df = HeavyKeys.find(valid_df, [VEHICLE]).split(valid_df)
    result = _with_previous_snapshot(
        aggregate(regular_df.repartition(VEHICLE).groupBy(VEHICLE, "readout_time")),
        series_keys,
    )
    if skewed_df is None:
        return result

    # Range-partition skewed vehicles by time. Most intervals fall within one partition; the rest run from
    # the last snapshot of a partition to the first snapshot of the next.
    ranged_df = aggregate(
        skewed_df.groupBy(VEHICLE, "readout_time")
    ).repartitionByRange(*series_keys, "readout_time")
    partitioned_df = materialize(
        ranged_df.withColumn("stretch", F.spark_partition_id())
    )
    boundaries_df = partitioned_df.groupBy(*series_keys, "stretch").agg(
        F.expr("min_by(after, readout_time) AS after"),
        F.expr("max_by(after, readout_time) AS last"),
        F.expr("min(readout_time) AS readout_time"),
    )
    within_partition_df = _with_previous_snapshot(
        partitioned_df, [*series_keys, "stretch"]
    ).drop("stretch")
    return result.union(within_partition_df).union(
        _with_previous_snapshot(boundaries_df, series_keys, "last")
    )


def increment_correlations(
    readouts: DataFrame, counters: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute Pearson's ``r`` between each counter's increment and the target's change over all intervals.

    Rows with the same vehicle and time are aggregated into one snapshot using each column's maximum. An
    interval in which the counter decreases is treated as a reset: it is counted in ``n_resets`` and excluded.
    """
    require_numeric(readouts, [*counters, target])
    max_values = F.expr(
        f"{double_array(f'max({finite_or_null(quote_identifier(name))})' for name in [*counters, target])} AS after"
    )
    is_valid = "growth >= 0 AND health_change IS NOT NULL"
    n_counters = len(counters)
    changes_df = (
        snapshot_intervals(readouts, lambda grouped: grouped.agg(max_values))
        .selectExpr(
            "before",
            f"after[{n_counters}] - before[{n_counters}] AS health_change",
            f"slice(after, 1, {n_counters}) AS after",
        )
        .selectExpr(
            "before", "health_change", "posexplode_outer(after) AS (variable_no, value)"
        )
        .selectExpr(
            "variable_no", "health_change", "value - before[variable_no] AS growth"
        )
        .withColumns(
            {
                name: F.expr(round_half_even(name, CHANGE_DECIMALS))
                for name in ("growth", "health_change")
            }
        )
        .selectExpr(
            "*",
            f"IF({is_valid}, growth, NULL) AS x",
            f"IF({is_valid}, health_change, NULL) AS y",
        )
    )
    stats_df = changes_df.groupBy("variable_no").agg(
        F.expr("count(x) AS n_intervals"),
        F.expr("count_if(growth < 0) AS n_resets"),
        F.expr(f"{pearson('x', 'y')} AS r"),
    )
    all_counters_df = variable_numbers(readouts.sparkSession, counters).join(
        stats_df, "variable_no", "left"
    )
    return with_variable_names(
        all_counters_df.fillna(0, ["n_intervals", "n_resets"]), counters
    )


def _with_previous_snapshot(
    snapshots: DataFrame, partition_keys: Sequence[str], lag_column: str = "after"
) -> DataFrame:
    before = F.lag(lag_column).over(
        Window.partitionBy(*partition_keys).orderBy("readout_time")
    )
    return snapshots.select(
        *partition_keys, "readout_time", before.alias("before"), "after"
    ).filter("before IS NOT NULL")
