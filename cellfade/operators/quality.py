"""Data quality checks for readout issues that break or degrade fitting and compression."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import (
    INFINITY,
    double_array,
    finite_or_null,
    is_complete,
    is_finite,
    numbers,
    quote_identifier,
    text,
    sum_terms,
)
from cellfade.functions.statistics import has_variation
from cellfade.operators.skew import HeavyKeys, lookup_join
from cellfade.operators.variables import (
    melt,
    with_variable_names,
    numeric_columns,
    pack,
    variable_numbers,
)
from cellfade.schema import (
    BIN_COLUMNS,
    READOUT_ID,
    SOC_TIME,
    SOC_TIME_BY_TEMPERATURE,
    TARGET,
    TEMPERATURE_TIME,
    TEMPERATURE_TIME_BY_SOC,
    VEHICLE,
)

HEALTH_RANGE = (0, 100)
MARGINAL_TOLERANCE_SECONDS = 60

# Sketches are sized for a rank error below 0.1% and a distinct-count error of about 1%.
_QUANTILE_SKETCH_SIZE = 4_096
_DISTINCT_SKETCH_BITS = 14


def is_plausible_health(value: str) -> str:
    """Return a SQL predicate checking that a value is a valid state-of-health percentage."""
    return f"({value} BETWEEN {HEALTH_RANGE[0]} AND {HEALTH_RANGE[1]})"


def find_duplicate_ids(readouts: DataFrame) -> DataFrame:
    """Return the non-empty readout ids that appear in more than one row."""
    counts = readouts.filter(f"{READOUT_ID} != ''").groupBy(READOUT_ID).count()
    return counts.filter("count > 1").select(READOUT_ID)


def with_failure_reasons(
    readouts: DataFrame, duplicate_ids: DataFrame, target: str = TARGET
) -> DataFrame:
    """Add a ``reasons`` array of each row's failed checks, given the output of ``find_duplicate_ids``."""
    health = finite_or_null(quote_identifier(target))
    failure_conditions = {
        "no_id": f"coalesce({READOUT_ID}, '') = ''",
        "no_van": f"coalesce({VEHICLE}, '') = ''",
        "repeated_id": "_repeated",
        "missing_target": f"{health} IS NULL",
        "target_range": f"NOT {is_plausible_health(health)}",
        "missing_bin": f"NOT {is_complete('_bins')}",
        "negative_bin": f"array_min(_bins) < 0 AND array_min(array_remove(_bins, -{INFINITY})) < 0",
    }
    reasons_sql = ", ".join(
        f"IF({condition}, {text(reason)}, '')"
        for reason, condition in failure_conditions.items()
    )
    return (
        lookup_join(
            readouts, duplicate_ids.withColumn("_repeated", F.lit(True)), [READOUT_ID]
        )
        .withColumn("_bins", F.expr(double_array(BIN_COLUMNS)))
        .withColumn("reasons", F.expr(f"array_remove(array({reasons_sql}), '')"))
        .drop("_repeated", "_bins")
    )


def marginal_mismatches(
    readouts: DataFrame, tolerance: float = MARGINAL_TOLERANCE_SECONDS
) -> DataFrame:
    """Return one row per bin where a marginal histogram differs from the joint histogram summed over the other axis."""
    axes = (
        (SOC_TIME, TEMPERATURE_TIME_BY_SOC),
        (TEMPERATURE_TIME, SOC_TIME_BY_TEMPERATURE),
    )
    comparisons = ", ".join(
        f"struct({text(marginal.grid.name)} AS axis, {bin_no} AS bin, double({column}) AS marginal,"
        f" {sum_terms(f'double({joint_column})' for joint_column in joint.columns)} AS joint_sum)"
        for marginal, slices in axes
        for bin_no, column, joint in zip(marginal.grid.bins, marginal.columns, slices)
    )
    exploded = readouts.selectExpr(READOUT_ID, VEHICLE, f"inline(array({comparisons}))")
    finite_rows = exploded.filter(
        f"{is_finite('marginal')} AND {is_finite('joint_sum')}"
    )
    return finite_rows.filter(f"abs(marginal - joint_sum) > {tolerance}")


def profile_variables(readouts: DataFrame) -> DataFrame:
    """Profile each numeric column: completeness, summary statistics and the number of vehicles in which it varies."""
    columns = numeric_columns(readouts)
    clustered = HeavyKeys.find(readouts, [VEHICLE]).clustered(
        pack(readouts, columns, [VEHICLE])
    )
    vehicle_stats = (
        melt(clustered)
        .filter("value IS NOT NULL")
        .groupBy(VEHICLE, "variable_no")
        .agg(F.expr(f"{has_variation('value')} AS varies"))
        .groupBy("variable_no")
        .agg(F.expr("count(*) AS n_vehicles"), F.expr("count_if(varies) AS n_varying"))
    )
    value_stats = (
        melt(pack(readouts, columns))
        .groupBy("variable_no")
        .agg(
            F.expr("count(value) AS n_present"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.expr("count_if(value = 0) AS n_zero"),
            F.expr("min(value) AS min_value"),
            F.expr("max(value) AS max_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("stddev_samp(value) AS stddev_value"),
        )
    )
    profile = variable_numbers(readouts.sparkSession, columns)
    profile = profile.join(value_stats, "variable_no", "left").join(
        vehicle_stats, "variable_no", "left"
    )
    return with_variable_names(
        profile.fillna(0, [name for name in profile.columns if name.startswith("n_")]),
        columns,
    )


def approx_column_ranges(
    packed: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Estimate quantiles and the number of vehicles with a positive value, per ``by`` group and packed column."""
    # Hash the vehicle id because the HLL sketch ignores empty strings.
    hashed = packed.withColumn(
        "vehicle", F.when(F.col(VEHICLE).isNotNull(), F.xxhash64(VEHICLE))
    )
    # Build one row of sketches per group rather than grouping by column: Spark uses sort-based aggregation above 128 groups.
    sketches = ", ".join(
        f"struct(kll_sketch_agg_double({finite_or_null(value)}, {_QUANTILE_SKETCH_SIZE}) AS spread,"
        f" hll_sketch_agg(IF({value} > 0 AND {is_finite(value)}, vehicle, NULL), {_DISTINCT_SKETCH_BITS}) AS users)"
        for value in (f"values[{k}]" for k in range(len(columns)))
    )
    quantiles = f"IF(n_values > 0, kll_sketch_get_quantile_double(sketch.spread, {numbers([0.05, 0.5, 0.95])}), NULL)"
    ranges = (
        hashed.groupBy(quote_identifier(by))
        .agg(F.expr(f"array({sketches}) AS sketches"))
        .selectExpr(
            quote_identifier(by), "posexplode_outer(sketches) AS (variable_no, sketch)"
        )
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch.spread"))
        .withColumn("quantiles", F.expr(quantiles))
    )
    return with_variable_names(ranges, columns).selectExpr(
        quote_identifier(by),
        "variable",
        "n_values",
        *(f"quantiles[{k}] AS {name}" for k, name in enumerate(("p05", "p50", "p95"))),
        "hll_sketch_estimate(sketch.users) AS n_vehicles",
    )
