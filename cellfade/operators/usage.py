"""Battery usage profiles and lab test coverage of field conditions."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.functions.sql import (
    array_sum,
    valid_counter_or_null,
    double_array,
    number,
    numbers,
    quote_identifier,
    sum_terms,
)
from cellfade.operators.fleet import FIELD, LAB, union_with_origin, label_summaries
from cellfade.operators.histograms import explode_histograms, with_peak_bins
from cellfade.operators.neighbours import find_nearest_neighbours
from cellfade.operators.skew import lookup_join
from cellfade.operators.variables import melt, pack, variable_numbers
from cellfade.schema import (
    JOINT_COLUMNS,
    MAX_BINS,
    ORIGIN,
    SOC_TIME,
    TEMPERATURE,
    TEMPERATURE_TIME,
    VEHICLE,
)
from cellfade.sources.workspace import materialize

_PROFILE_FAMILIES = (SOC_TIME, TEMPERATURE_TIME)
_PROFILE_LENGTH = sum(family.grid.n_bins for family in _PROFILE_FAMILIES)
_CLUSTERING_ATTEMPTS = 10

# Minimum fraction of vehicles that must be closest to their own cluster's centroid.
_SETTLED_SHARE = 0.99

# Convergence tolerance for centroid movement, relative to the profiles' overall standard deviation.
_TOLERANCE = 1e-4


def lifetime_counters(readouts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each counter's maximum valid reading per non-null vehicle, defaulting to 0."""
    max_exprs = (
        F.expr(
            f"coalesce(max({valid_counter_or_null(quote_identifier(name))}), 0D) AS {quote_identifier(name)}"
        )
        for name in columns
    )
    return readouts.filter(f"{VEHICLE} IS NOT NULL").groupBy(VEHICLE).agg(*max_exprs)


def usage_coverage(field_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Compare the time that field and lab batteries spend in each (state of charge, temperature) bin."""

    def melt_joint_counters(readouts: DataFrame) -> DataFrame:
        return melt(pack(lifetime_counters(readouts, JOINT_COLUMNS), JOINT_COLUMNS))

    def share_of_total(seconds_col: str):
        return F.try_divide(seconds_col, F.sum(seconds_col).over(Window.partitionBy()))

    return (
        union_with_origin(melt_joint_counters(field_df), melt_joint_counters(lab_df))
        .unionByName(
            variable_numbers(field_df.sparkSession, JOINT_COLUMNS),
            allowMissingColumns=True,
        )
        .groupBy(
            F.expr(f"int(variable_no div {TEMPERATURE.n_bins}) + 1 AS soc_bin"),
            F.expr(f"variable_no % {TEMPERATURE.n_bins} + 1 AS temp_bin"),
        )
        .agg(
            F.expr(f"sum(IF({ORIGIN} = '{FIELD}', value, 0)) AS field_seconds"),
            F.expr(f"sum(IF({ORIGIN} = '{LAB}', value, 0)) AS lab_seconds"),
            F.expr(f"count_if({ORIGIN} = '{FIELD}' AND value > 0) AS field_vehicles"),
            F.expr(f"count_if({ORIGIN} = '{LAB}' AND value > 0) AS lab_packs"),
        )
        .withColumns(
            {
                "field_share": share_of_total("field_seconds"),
                "lab_share": share_of_total("lab_seconds"),
                "untested": F.expr("field_seconds > 0 AND lab_seconds = 0"),
            }
        )
    )


def peak_patterns(field_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Count field and lab rows and batteries for each family and combination of peak bins."""
    histograms_df = with_peak_bins(
        union_with_origin(
            explode_histograms(field_df, [VEHICLE]),
            explode_histograms(lab_df, [VEHICLE]),
        )
    )
    return (
        histograms_df.withColumn(
            "pattern",
            F.expr("IF(status = 'usable', array_join(peak_bins, ','), status)"),
        )
        .groupBy(ORIGIN, VEHICLE, "family", "pattern")
        .count()
        .groupBy("family", "pattern")
        .agg(
            F.expr(f"sum(IF({ORIGIN} = '{FIELD}', count, 0)) AS field_rows"),
            F.expr(
                f"count_if({ORIGIN} = '{FIELD}' AND {VEHICLE} IS NOT NULL) AS field_vehicles"
            ),
            F.expr(f"sum(IF({ORIGIN} = '{LAB}', count, 0)) AS lab_rows"),
            F.expr(
                f"count_if({ORIGIN} = '{LAB}' AND {VEHICLE} IS NOT NULL) AS lab_packs"
            ),
        )
    )


def mean_lifetime_histograms(
    readouts: DataFrame, vehicles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Average the vehicles' lifetime histograms into ``bin_values``, grouped by ``attributes`` and family."""
    bin_cols = [f"bin_{k}" for k in range(MAX_BINS)]
    per_vehicle_df = (
        explode_histograms(readouts.filter(f"{VEHICLE} IS NOT NULL"), [VEHICLE])
        .filter("status != 'unusable'")
        .groupBy(VEHICLE, "family", "grid")
        .agg(
            *(
                F.expr(f"max(get(bin_values, {k})) AS {name}")
                for k, name in enumerate(bin_cols)
            )
        )
    )
    means_sql = (
        f"array_compact(array({', '.join(f'avg({name})' for name in bin_cols)}))"
    )
    return (
        label_summaries(per_vehicle_df, vehicles, attributes)
        .groupBy(*attributes, "family", "grid")
        .agg(F.expr("count(*) AS n_vehicles"), F.expr(f"{means_sql} AS bin_values"))
    )


def usage_profiles(readouts: DataFrame) -> DataFrame:
    """Build a ``profile`` per vehicle with recorded time: time shares by state of charge, then by temperature."""
    total_cols = {family: f"{family.name}_sum" for family in _PROFILE_FAMILIES}
    share_exprs = (
        f"{column} / {total_cols[family]}"
        for family in _PROFILE_FAMILIES
        for column in family.columns
    )
    return (
        lifetime_counters(
            readouts,
            [column for family in _PROFILE_FAMILIES for column in family.columns],
        )
        .selectExpr(
            "*",
            *(
                f"{sum_terms(family.columns)} AS {name}"
                for family, name in total_cols.items()
            ),
        )
        .filter(" AND ".join(f"{name} > 0" for name in total_cols.values()))
        .selectExpr(VEHICLE, f"{double_array(share_exprs)} AS profile")
    )


def cluster_profiles(
    profiles_df: DataFrame, n_clusters: int, seed: int = 0
) -> DataFrame:
    """Assign ``cluster_no`` using k-means, with the cluster count capped at the number of distinct profiles.

    Profiles are centred and scaled by a common factor, so near-identical profiles are clustered as
    precisely as any others. If a cluster is empty or has not converged, the fit is retried with a
    tighter tolerance. Raises ``RuntimeError`` if every attempt fails.
    """
    distinct_df = materialize(profiles_df.groupBy("profile").count())
    share_exprs = [f"profile[{k}]" for k in range(_PROFILE_LENGTH)]
    stats_exprs = (
        double_array(f"avg({share})" for share in share_exprs),
        f"sqrt({sum_terms(f'var_pop({share})' for share in share_exprs)})",
    )
    n_distinct, centre, scale = distinct_df.selectExpr("count(*)", *stats_exprs).first()
    effective_k = min(n_clusters, n_distinct)
    if effective_k < 2:
        return profiles_df.withColumn("cluster_no", F.lit(0))
    scaled_profile = F.expr(
        f"zip_with(profile, {numbers(centre)}, (share, mean) -> (share - mean) / {number(scale)})"
    )
    features_col = array_to_vector(scaled_profile).alias("features")
    for attempt in range(_CLUSTERING_ATTEMPTS):
        # The default k-means|| initialization may find too few centroids; random picks distinct profiles.
        init_params = {
            "initMode": "random" if attempt % 2 else "k-means||",
            "seed": seed + attempt,
        }
        convergence_params = {"tol": _TOLERANCE / 30**attempt, "maxIter": 300}
        kmeans = KMeans(
            k=effective_k,
            weightCol="count",
            predictionCol="cluster_no",
            **init_params,
            **convergence_params,
        )
        model = kmeans.fit(distinct_df.select(features_col, "count"))
        clustered_df = model.transform(profiles_df.select("*", features_col)).drop(
            "features"
        )
        if _has_converged(clustered_df, effective_k):
            return clustered_df
    raise RuntimeError(
        f"k-means found no {effective_k} settled clusters in {_CLUSTERING_ATTEMPTS} attempts"
    )


def cluster_means(clustered_df: DataFrame) -> DataFrame:
    """Compute each cluster's centroid (``mean_profile``) and size (``n_vehicles``)."""
    centroid_sql = double_array(f"avg(profile[{k}])" for k in range(_PROFILE_LENGTH))
    return clustered_df.groupBy("cluster_no").agg(
        F.expr(f"{centroid_sql} AS mean_profile"), F.expr("count(*) AS n_vehicles")
    )


def with_distances(clustered_df: DataFrame, centroids_df: DataFrame) -> DataFrame:
    """Add each profile's Euclidean ``distance`` from its centroid. ``centroids_df`` has one row per cluster."""
    distance_expr = f"{_distance_sql('mean_profile')} AS distance"
    return clustered_df.join(F.broadcast(centroids_df), "cluster_no").selectExpr(
        *clustered_df.columns, distance_expr
    )


def nearest_packs(
    field_df: DataFrame, lab_df: DataFrame, slack: float = 1.05
) -> DataFrame:
    """Match each vehicle to a lab pack (``lab_van``) by approximate nearest-neighbour search on usage profiles.

    The match is at most ``slack`` times as far away as the true nearest pack. The result also includes
    the pack's first ``test_protocol`` in sort order and the exact ``distance`` between the two profiles.
    """
    packs_df = (
        usage_profiles(lab_df).groupBy("profile").agg(F.min(VEHICLE).alias("name"))
    )
    matches_df = find_nearest_neighbours(
        usage_profiles(field_df).toDF("name", "point"),
        packs_df.toDF("point", "name"),
        slack,
    )
    protocols_df = lab_df.groupBy(F.col(VEHICLE).alias("nearest")).agg(
        F.min("test_protocol").alias("test_protocol")
    )
    joined_df = lookup_join(materialize(matches_df), protocols_df, ["nearest"])
    return joined_df.selectExpr(
        f"name AS {VEHICLE}", "nearest AS lab_van", "test_protocol", "distance"
    )


def _has_converged(clustered_df: DataFrame, n_clusters: int) -> bool:
    """Check that no cluster is empty and nearly all vehicles are closest to their own cluster's centroid."""
    centroids = sorted(cluster_means(clustered_df).collect())
    if len(centroids) < n_clusters:
        return False
    distances_sql = double_array(
        _distance_sql(numbers(row["mean_profile"])) for row in centroids
    )
    distances_df = clustered_df.selectExpr(
        "cluster_no", f"{distances_sql} AS distances"
    )
    return (
        distances_df.selectExpr(
            "avg(int(distances[cluster_no] <= array_min(distances)))"
        ).first()[0]
        >= _SETTLED_SHARE
    )


def _distance_sql(other_profile: str) -> str:
    return f"sqrt({array_sum(f'zip_with(profile, {other_profile}, (a, b) -> pow(a - b, 2))')})"
