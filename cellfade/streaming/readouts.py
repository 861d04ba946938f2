"""Structured Streaming jobs over incoming readout files."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from cellfade.functions.calendar import MICROS_PER_DAY, utc_week_start
from cellfade.functions.sql import (
    double_array,
    finite_or_null,
    is_complete,
    number,
    quote_identifier,
    quote_identifiers,
)
from cellfade.functions.statistics import pearson
from cellfade.operators.changes import HAS_ID
from cellfade.operators.fleet import label_summaries
from cellfade.operators.quality import is_plausible_health
from cellfade.operators.variables import melt_with_target, with_variable_names, pack
from cellfade.schema import BIN_COLUMNS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import READOUTS, STRING, VEHICLES
from cellfade.sources.tables import Table
from cellfade.streaming.arrivals import DEFAULT_STREAM_OPTIONS, FileStreamSource, Pace
from cellfade.streaming.backlog import repartition_by_vehicle_if_cheaper
from cellfade.streaming.sinks import Sink, run_stream

_READOUTS_WITH_OPTIONAL_ID = replace(
    READOUTS,
    required={VEHICLE: STRING},
    optional={READOUT_ID: STRING} | READOUTS.optional,
)
_TIMESTAMP_COLUMNS = ("readout_time", "received_at")
_WEEKLY_KEYS = ("week_start", "pack_type")
_WEEKLY_SUMS = ("n_rows", "n_late", "n_incomplete", "n_soh", "soh_sum")

_MICROS_PER_YEAR = 365.25 * MICROS_PER_DAY

# Measure timestamps from 2023, close to the readouts, to preserve floating-point precision in their means.
_ORIGIN_MICROS = 19_358 * MICROS_PER_DAY

# Minimum fade rate for a forecast, in percentage points per year.
_MIN_FADE = 0.001

# Spark's aggregation state: a count, four covariance values, and per side three for the stddev plus a min and a max.
_NUMBERS_PER_CORRELATION = 15


def take_in_readouts(
    spark: SparkSession,
    readouts: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
) -> DataFrame:
    """Upsert readouts into ``received_readouts``, deduplicating redeliveries and revisions by readout id.

    Keeps the latest delivery, along with the delivery count and first arrival time. Rows without an id
    are quarantined in ``unidentified_readouts``. State lives in the table, so the stream itself is stateless.
    """
    source = FileStreamSource(
        spark, READOUTS, readouts, [*_TIMESTAMP_COLUMNS, target], pace
    )
    quarantine = Sink(Table(spark, output, "unidentified_readouts"))
    deduplicate = partial(_latest_deliveries, target=target)

    def transform_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        quarantine.add(batch_df.filter(f"NOT {HAS_ID}"), batch_id)
        audit_columns = {
            "first_received_at": F.col("received_at"),
            "n_deliveries": F.expr("1L"),
        }
        return deduplicate(
            batch_df.filter(HAS_ID).withColumns(
                {target: F.expr(finite_or_null(quote_identifier(target)))}
                | audit_columns
            )
        )

    sink = _build_merge_sink(
        Table(spark, output, "received_readouts"), [READOUT_ID], deduplicate
    )
    return run_stream(source, source.rows, sink, transform_batch)


def track_vehicle_health(
    spark: SparkSession,
    readouts: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
) -> DataFrame:
    """Maintain ``vehicle_health``: each vehicle's first and latest state of health by event time.

    Ties on readout time are broken by latest delivery, then by lowest health.
    """
    source = FileStreamSource(
        spark, READOUTS, readouts, [*_TIMESTAMP_COLUMNS, target], pace
    )
    health_df = _group_health_by_vehicle(source.rows, target).agg(
        F.expr("min(readout_time) AS first_time"),
        F.expr(
            "max_by(soh, struct(-unix_micros(readout_time), received_at, -soh)) AS first_soh"
        ),
        F.expr("max(readout_time) AS last_time"),
        F.expr("max_by(soh, struct(readout_time, received_at, -soh)) AS last_soh"),
    )
    health_df = health_df.withColumn("soh_loss", F.expr("first_soh - last_soh"))
    return run_stream(
        source,
        health_df,
        Sink(Table(spark, output, "vehicle_health"), [VEHICLE]),
        output_mode="update",
    )


def forecast_fade(
    spark: SparkSession,
    readouts: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
    health_limit: float = 80.0,
) -> DataFrame:
    """Maintain ``fade_forecasts``: each vehicle's annual health loss and the years until it reaches ``health_limit``.

    Both come from a least-squares fit over all of the vehicle's plausible readouts. ``years_left`` is measured
    from the latest readout and is negative once the trend is below the limit. The streaming state holds a few
    statistical moments per vehicle.
    """
    source = FileStreamSource(
        spark, _READOUTS_WITH_OPTIONAL_ID, readouts, ["readout_time", target], pace
    )
    time_expr = f"double(unix_micros(readout_time) - {_ORIGIN_MICROS})"
    regression_df = _group_health_by_vehicle(source.rows, target).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("max(readout_time) AS last_time"),
        F.expr(
            f"IF(min(readout_time) < max(readout_time), regr_slope(soh, {time_expr}), NULL) AS slope"
        ),
        F.expr("avg(soh) AS mean_soh"),
        F.expr(f"max({time_expr}) - avg({time_expr}) AS since_mean"),
    )
    forecasts_df = regression_df.selectExpr(
        VEHICLE,
        "n_rows",
        "last_time",
        f"0 - slope * {number(_MICROS_PER_YEAR)} AS fade_per_year",
        "mean_soh + slope * since_mean AS trend_soh",
    )
    fade_rate = F.col("fade_per_year")
    years_left = F.when(
        fade_rate > _MIN_FADE, (F.col("trend_soh") - health_limit) / fade_rate
    )
    sink = Sink(Table(spark, output, "fade_forecasts"), [VEHICLE])
    return run_stream(
        source,
        forecasts_df.withColumn("years_left", years_left),
        sink,
        output_mode="update",
    )


def track_vehicle_correlations(
    spark: SparkSession,
    readouts: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
) -> DataFrame:
    """Maintain ``running_correlations``: the per-vehicle Pearson correlation between health and each bin column.

    The streaming state is a fixed set of moments per vehicle and column, regardless of the number of readouts.
    """
    source = FileStreamSource(spark, READOUTS, readouts, [target, *BIN_COLUMNS], pace)
    sink = Sink(Table(spark, output, "running_correlations"), [VEHICLE, "variable"])
    packed_df = pack(source.rows, BIN_COLUMNS, [VEHICLE, target])
    packed_df = repartition_by_vehicle_if_cheaper(
        packed_df, readouts, sink.table, pace, _NUMBERS_PER_CORRELATION
    )
    grouped = melt_with_target(packed_df, target).groupBy(VEHICLE, "variable_no")
    correlations_df = grouped.agg(
        F.expr("count(x) AS n_rows"), F.expr(f"{pearson('x', 'y')} AS r")
    )
    return run_stream(
        source,
        with_variable_names(correlations_df, BIN_COLUMNS),
        sink,
        output_mode="update",
    )


def monitor_weekly_health(
    spark: SparkSession,
    readouts: str,
    vehicles: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
) -> DataFrame:
    """Maintain ``weekly_health``: mean health and late and incomplete readout counts per UTC week and battery type.

    A readout is late if it arrives more than a day after it was taken. It still updates its event-time week.
    """
    vehicles_df = VEHICLES.read(spark, vehicles)
    source = FileStreamSource(
        spark, READOUTS, readouts, [*_TIMESTAMP_COLUMNS, target, *BIN_COLUMNS], pace
    )
    facts_df = (
        source.rows.filter("readout_time IS NOT NULL")
        .withColumn("bins", F.expr(double_array(BIN_COLUMNS)))
        .selectExpr(
            VEHICLE,
            f"{utc_week_start('readout_time')} AS week_start",
            f"unix_micros(received_at) - unix_micros(readout_time) > {MICROS_PER_DAY} AS is_late",
            f"NOT {is_complete('bins')} AS is_incomplete",
            f"IF({is_plausible_health(quote_identifier(target))}, double({quote_identifier(target)}), NULL) AS soh",
        )
    )

    def transform_batch(batch_df: DataFrame, _: int) -> DataFrame:
        # Pre-aggregate by vehicle and week so that high-volume vehicles cannot skew the join.
        per_vehicle_df = batch_df.groupBy(VEHICLE, "week_start").agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(is_late) AS n_late"),
            F.expr("count_if(is_incomplete) AS n_incomplete"),
            F.expr("count(soh) AS n_soh"),
            F.expr("sum(soh) AS soh_sum"),
        )
        return _weekly_totals(
            label_summaries(per_vehicle_df, vehicles_df, ["pack_type"])
        )

    sink = _build_merge_sink(
        Table(spark, output, "weekly_health"), _WEEKLY_KEYS, _weekly_totals
    )
    return run_stream(source, facts_df, sink, transform_batch)


def _group_health_by_vehicle(readouts: DataFrame, target: str) -> GroupedData:
    """Group readouts by vehicle, keeping those with a vehicle id, a readout time and a plausible ``soh``."""
    health_df = readouts.selectExpr(
        VEHICLE, *_TIMESTAMP_COLUMNS, f"double({quote_identifier(target)}) AS soh"
    )
    valid_df = health_df.filter(
        f"{VEHICLE} IS NOT NULL AND readout_time IS NOT NULL AND {is_plausible_health('soh')}"
    )
    return valid_df.groupBy(VEHICLE)


def _latest_deliveries(deliveries: DataFrame, target: str) -> DataFrame:
    audit_columns = ("first_received_at", "n_deliveries")
    payload_columns = quote_identifiers(
        column
        for column in deliveries.columns
        if column not in (READOUT_ID, *audit_columns)
    )
    ordering = (
        f"struct(received_at, {quote_identifier(target)}, readout_time, {VEHICLE})"
    )
    latest_df = deliveries.groupBy(READOUT_ID).agg(
        F.expr(f"max_by(struct({', '.join(payload_columns)}), {ordering}) AS kept"),
        F.expr("min(first_received_at) AS first_received_at"),
        F.expr("sum(n_deliveries) AS n_deliveries"),
    )
    return latest_df.select(READOUT_ID, "kept.*", *audit_columns)


def _weekly_totals(parts: DataFrame) -> DataFrame:
    totals_df = parts.groupBy(*_WEEKLY_KEYS).agg(
        *(F.sum(name).alias(name) for name in _WEEKLY_SUMS)
    )
    return totals_df.withColumn("mean_soh", F.expr("try_divide(soh_sum, n_soh)"))


def _build_merge_sink(
    table: Table, keys: Sequence[str], merge_fn: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Build an upsert sink that uses ``merge_fn`` to reduce the incoming and existing rows to one row per key."""

    def reconcile(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return merge_fn(
            existing_df.join(batch_df, list(keys), "left_semi").unionByName(
                batch_df, allowMissingColumns=True
            )
        )

    return Sink(table, keys, reconcile)
