"""Deterministic vehicle-level sampling and bootstrap confidence intervals for means across vehicles."""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.batches import to_lists
from cellfade.operators.ordering import with_positions
from cellfade.schema import VEHICLE

_HASH_BUCKET_BITS = 14
_VEHICLES_PER_BUCKET = 2048


def sample_vehicles(
    df: DataFrame, one_in: int, at_least: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample 1/``one_in`` of the vehicles, rounded up, with a minimum of ``at_least`` if available.

    Selects the vehicles with the smallest hashes, so the sample is reproducible and independent of row order.
    """
    vehicles = df.select(VEHICLE).distinct()
    fleet_size = vehicles.count()
    sample_size = max(math.ceil(fleet_size / one_in), at_least)
    if sample_size >= fleet_size:
        return vehicles
    hashed = vehicles.selectExpr(VEHICLE, f"{_vehicle_hash_sql(seed)} AS lot")
    ranked = with_positions(
        hashed, [], f"shiftright(lot, {64 - _HASH_BUCKET_BITS})", ["lot", VEHICLE]
    )
    return ranked.filter(f"position <= {sample_size}").select(VEHICLE)


def filter_to_sample(df: DataFrame, sample: DataFrame, seed: int = 0) -> DataFrame:
    """Filter to the vehicles from ``sample_vehicles``. They have the smallest hashes, so a scan-time cutoff suffices."""
    cutoff = sample.selectExpr(
        f"max(struct({_vehicle_hash_sql(seed)}, {VEHICLE}))"
    ).first()[0]
    if cutoff is None:
        return df.limit(0)
    vehicle_hash = F.expr(_vehicle_hash_sql(seed))
    vehicle = F.col(VEHICLE)
    return df.filter(
        (vehicle_hash < cutoff[0])
        | (vehicle_hash == cutoff[0])
        & (vehicle.isNull() | (vehicle <= F.lit(cutoff[1])))
    )


def bootstrap_bounds(
    correlations: DataFrame, level: float, n_replicates: int, seed: int = 0
) -> DataFrame:
    """Compute the bootstrap percentile interval (``r_low``, ``r_high``) of the mean ``r`` for each ``variable``.

    Vehicles are hashed into buckets. For each replicate, a multinomial sample allocates the draws across
    buckets, and each bucket resamples its own values. This is exactly equivalent to sampling all vehicles
    with replacement, at any scale. The input is read three times and should be materialized.
    """
    non_null = correlations.filter("r IS NOT NULL")
    # Safe to broadcast: one row per variable.
    sample_sizes = F.broadcast(
        non_null.groupBy("variable").agg(F.count("*").alias("n"))
    )
    bucket = F.pmod(
        F.xxhash64(*non_null.drop("r").columns),
        F.ceil(F.col("n") / _VEHICLES_PER_BUCKET),
    )
    bucketed = non_null.join(sample_sizes, "variable").select(
        "variable", bucket.alias("bucket"), "n", "r"
    )

    def create_rng(table: pa.Table, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng(
            [seed, zlib.crc32(table["variable"][0].as_py().encode()), *stream_ids]
        )

    def allocate_draws(buckets: pa.Table) -> pa.Table:
        buckets = buckets.sort_by("bucket")
        counts = buckets["count"].to_numpy()
        draws = create_rng(buckets, 0).multinomial(
            counts.sum(), counts / counts.sum(), n_replicates
        )
        return buckets.drop_columns("count").append_column("draws", to_lists(draws.T))

    def resample_bucket(bucket_rows: pa.Table, allocation: pa.Table) -> pa.Table:
        rng = create_rng(bucket_rows, bucket_rows["bucket"][0].as_py() + 1)
        r = np.sort(bucket_rows["r"].to_numpy())
        sums = np.array(
            [
                r[rng.integers(len(r), size=n_draws)].sum()
                for n_draws in allocation["draws"][0].as_py()
            ]
        )
        return pa.table(
            {
                "variable": allocation["variable"],
                "shares": to_lists(sums[None] / bucket_rows["n"][0].as_py()),
            }
        )

    def repartition_and_group(df: DataFrame):
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(n_partitions, "variable", "bucket").groupBy(
            "variable", "bucket"
        )

    bucket_counts = bucketed.groupBy("variable", "bucket").count()
    draws = bucket_counts.groupBy("variable").applyInArrow(
        allocate_draws, "variable string, bucket bigint, draws array<bigint>"
    )
    bounds = F.percentile("mean", [(1 - level) / 2, (1 + level) / 2])
    return (
        repartition_and_group(bucketed)
        .cogroup(repartition_and_group(draws))
        .applyInArrow(resample_bucket, "variable string, shares array<double>")
        .selectExpr("variable", "posexplode(shares) AS (replicate, share)")
        .groupBy("variable", "replicate")
        .agg(F.sum("share").alias("mean"))
        .groupBy("variable")
        .agg(bounds[0].alias("r_low"), bounds[1].alias("r_high"))
    )


def _vehicle_hash_sql(seed: int) -> str:
    return f"xxhash64({seed}L, {VEHICLE})"
