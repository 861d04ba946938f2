"""Robustness diagnostics for feature correlations with state of health and the groups derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import round_half_even
from cellfade.functions.statistics import pearson
from cellfade.operators.correlation import (
    summarise_variables,
    target_correlations,
    vehicle_correlations,
)
from cellfade.operators.grouping import (
    DECIMALS,
    DEFAULT_SELECTION,
    Selection,
    collect_groups,
)
from cellfade.operators.ordering import with_positions
from cellfade.operators.resampling import bootstrap_bounds
from cellfade.operators.skew import HeavyKeys
from cellfade.operators.variables import (
    melt_with_target,
    with_variable_names,
    pack,
    variable_numbers,
)
from cellfade.schema import TARGET, VEHICLE
from cellfade.sources.workspace import materialize

_MEDIAN_BUCKETS_PER_UNIT = 4_096


def mean_target_correlations(
    readouts: DataFrame, variables: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Return each variable's mean per-vehicle Spearman correlation ``r`` with the target, and ``n_vehicles``."""
    return summarise_variables(
        target_correlations(readouts, variables, target=target), variables
    )


def relevant_columns(
    lab_df: DataFrame,
    variables: Sequence[str],
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Filter ``mean_target_correlations`` by the relevance threshold, rounding ``r`` as in that comparison."""
    means = mean_target_correlations(lab_df, variables, selection.target)
    return means.filter(selection.is_relevant("r")).withColumn(
        "r", F.expr(round_half_even("r", DECIMALS))
    )


def relevance_gap(
    field_df: DataFrame,
    lab_df: DataFrame,
    variables: Sequence[str],
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Compare each variable's mean correlation in the lab and field data, and report where it is relevant."""
    lab_means, field_means = (
        mean_target_correlations(df, variables, selection.target).selectExpr(
            "variable", f"r AS {name}"
        )
        for df, name in ((lab_df, "lab_r"), (field_df, "field_r"))
    )
    relevant_in = f"""
        CASE WHEN {selection.is_relevant('lab_r')} AND {selection.is_relevant('field_r')} THEN 'both'
             WHEN {selection.is_relevant('lab_r')} THEN 'lab'
             WHEN {selection.is_relevant('field_r')} THEN 'field'
             ELSE 'neither' END
    """
    return lab_means.join(field_means, "variable").selectExpr(
        "*", "lab_r - field_r AS gap", f"{relevant_in} AS relevant_in"
    )


def correlation_spread(
    readouts: DataFrame,
    variables: Sequence[str],
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Summarise the distribution of each variable's per-vehicle target correlations, including the exact median."""
    correlations = _materialize_correlations(readouts, variables, selection.target)
    summary = summarise_variables(
        correlations,
        variables,
        "count(r) AS n_vehicles",
        "avg(r) AS mean_r",
        "stddev_samp(r) AS stddev_r",
        "min(r) AS min_r",
        "max(r) AS max_r",
        f"count_if({selection.is_relevant('r')}) AS n_relevant",
    )
    value_counts = correlations.filter("r IS NOT NULL").groupBy("variable", "r").count()
    median_condition = (
        "position >= (n_vehicles + 1) div 2 AND position - count < n_vehicles div 2 + 1"
    )
    medians = (
        with_positions(
            value_counts,
            ["variable"],
            f"floor(r * {_MEDIAN_BUCKETS_PER_UNIT})",
            ["r"],
            "count",
        )
        .join(_broadcast_summary(summary.select("variable", "n_vehicles")), "variable")
        .filter(median_condition)
        .groupBy("variable")
        .agg(F.expr("avg(r) AS median_r"))
    )
    return summary.join(medians, "variable", "left").select(
        "variable",
        "n_vehicles",
        "mean_r",
        "stddev_r",
        "min_r",
        "median_r",
        "max_r",
        "n_relevant",
    )


def leave_one_out(
    lab_df: DataFrame,
    variables: Sequence[str],
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return each variable's range of leave-one-pack-out mean correlations and how many of them flip its relevance."""
    correlations = _materialize_correlations(lab_df, variables, selection.target)
    summary = summarise_variables(
        correlations,
        variables,
        "avg(r) AS r",
        "count(r) AS n_vehicles",
        "sum(r) AS total",
    )
    leave_one_out_stats = (
        correlations.selectExpr("variable", "r AS own")
        .join(_broadcast_summary(summary), "variable")
        .filter("own IS NOT NULL AND n_vehicles > 1")
        .withColumn("of_others", F.expr("(total - own) / (n_vehicles - 1)"))
        .groupBy("variable")
        .agg(
            F.expr("min(of_others) AS min_r"),
            F.expr("max(of_others) AS max_r"),
            F.expr(
                f"count_if({selection.is_relevant('of_others')} != {selection.is_relevant('r')}) AS n_flips"
            ),
        )
    )
    return (
        summary.drop("total")
        .join(leave_one_out_stats, "variable", "left")
        .fillna(0, ["n_flips"])
    )


def bootstrap_intervals(
    lab_df: DataFrame,
    variables: Sequence[str],
    target: str = TARGET,
    level: float = 0.95,
    n_replicates: int = 2_000,
) -> DataFrame:
    """Return each variable's mean correlation and percentile interval (``r_low``, ``r_high``), bootstrapped over packs."""
    correlations = _materialize_correlations(lab_df, variables, target)
    bounds = bootstrap_bounds(correlations, level, n_replicates)
    return summarise_variables(correlations, variables).join(bounds, "variable", "left")


def correlation_levels(
    readouts: DataFrame, variables: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute each variable's pooled, within-vehicle and between-vehicle Pearson correlation with the target."""
    pooled = (
        melt_with_target(pack(readouts, variables, [target]), target)
        .groupBy("variable_no")
        .agg(F.expr("count(x) AS n_rows"), F.expr(f"{pearson('x', 'y')} AS r_pooled"))
    )
    clustered = HeavyKeys.find(readouts, [VEHICLE]).clustered(
        pack(readouts, variables, [VEHICLE, target])
    )
    vehicle_stats = (
        melt_with_target(clustered, target)
        .groupBy(VEHICLE, "variable_no")
        .agg(
            F.expr(f"{pearson('x', 'y')} AS r"),
            *(
                F.expr(
                    f"{round_half_even(f'avg({column})', DECIMALS)} AS mean_{column}"
                )
                for column in "xy"
            ),
        )
        .groupBy("variable_no")
        .agg(
            F.expr("count(r) AS n_vehicles"),
            F.expr("avg(r) AS r_within"),
            F.expr(f"{pearson('mean_x', 'mean_y')} AS r_between"),
        )
    )
    levels = variable_numbers(readouts.sparkSession, variables)
    levels = levels.join(pooled, "variable_no", "left").join(
        vehicle_stats, "variable_no", "left"
    )
    return with_variable_names(
        levels.fillna(0, ["n_rows", "n_vehicles"]), variables
    ).select("variable", "n_rows", "n_vehicles", "r_pooled", "r_within", "r_between")


def check_group_collinearity(
    readouts: DataFrame, groups_df: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Check whether each member from ``group_features`` is still collinear with its seed in ``readouts``."""
    groups_df = materialize(groups_df)
    groups = collect_groups(groups_df)
    pairs = [
        (member, group.seed)
        for group in groups
        for member in group.members
        if member != group.seed
    ]
    pair_stats = summarise_variables(
        vehicle_correlations(readouts, pairs, "spearman").withColumnRenamed(
            "var_i", "variable"
        ),
        [member for member, _ in pairs],
        "avg(r) AS r",
        "count(r) AS n_vehicles",
        f"count_if({selection.is_collinear('r')}) AS n_collinear",
    )
    return (
        groups_df.selectExpr("member", "seed", "field_r AS supplied_r")
        .join(pair_stats.withColumnRenamed("variable", "member"), "member")
        .withColumn("holds", F.expr(selection.is_collinear("r")))
    )


def _materialize_correlations(
    readouts: DataFrame, variables: Sequence[str], target: str
) -> DataFrame:
    return materialize(
        target_correlations(readouts, variables, target=target).filter("r IS NOT NULL")
    )


def _broadcast_summary(summary: DataFrame) -> DataFrame:
    """Broadcast a summary, which is safe because it has one row per variable regardless of fleet size."""
    return F.broadcast(summary)
