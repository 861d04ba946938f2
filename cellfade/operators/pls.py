"""Reduce each feature group to one partial least squares (PLS) component, fitted per vehicle.

With a single target, the weights of the first component are the members' correlations with the target,
normalised to unit length. Fitting therefore needs only moments, computed for all groups in one pass.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.errors import require_numeric
from cellfade.functions.sql import (
    array_sum,
    double_array,
    finite_or_null,
    is_complete,
    quote_identifier,
    quote_identifiers,
    text,
    texts,
)
from cellfade.operators.batches import (
    Batches,
    keyed_schema,
    create_local_df,
    to_lists,
    with_columns,
)
from cellfade.operators.grouping import FeatureGroup, all_members
from cellfade.operators.moments import Moments, keyed_moments
from cellfade.operators.scores import Score, normalise_signs, vehicle_scores
from cellfade.operators.skew import HeavyKeys, lookup_join
from cellfade.operators.variables import Variables
from cellfade.schema import TARGET, VEHICLE

# Correlations up to this magnitude are treated as floating-point noise.
NOISE_TOLERANCE = 1e-9


class _GroupFit(NamedTuple):
    """One group's fit for a batch of vehicles. The parameters are valid only where ``status`` is 'fitted'."""

    status: np.ndarray
    mean: np.ndarray
    stddev: np.ndarray
    weight: np.ndarray


def pls_score(group: FeatureGroup, target: str = TARGET) -> Score:
    """Define the score ``pls_n{size}_{seed}``, a weighted sum of the members' per-vehicle z-scores.

    Vehicles with a constant target score 0. Vehicles that cannot be fitted for any other reason fall
    back to the raw value of the seed feature.
    """
    members = sorted(group.members)
    return Score(
        group.score_name("pls"),
        (*members, target),
        partial(_centres_and_factors, members.index(group.seed)),
    )


def pls_scores(
    df: DataFrame,
    groups: Sequence[FeatureGroup],
    target: str = TARGET,
    keys: Sequence[str] = (VEHICLE,),
) -> DataFrame:
    """Build a feature table with the readout id, vehicle, target and each group's ``pls_score``."""
    return vehicle_scores(
        df, [pls_score(group, target) for group in groups], target, keys
    )


def pls_models(
    df: DataFrame, groups: Sequence[FeatureGroup], target: str = TARGET
) -> DataFrame:
    """Return the fitted mean, sample standard deviation and weight for each vehicle and group member."""
    fits = _fits(df, groups, target).filter("status = 'fitted'")
    terms = F.inline(F.arrays_zip("member", "mean_value", "stddev_value", "weight"))
    per_member = fits.select(VEHICLE, "seed", "n_rows", terms)
    return per_member.select(
        VEHICLE, "member", "seed", "n_rows", "mean_value", "stddev_value", "weight"
    )


def pls_outcomes(
    df: DataFrame, groups: Sequence[FeatureGroup], target: str = TARGET
) -> DataFrame:
    """Count vehicles and rows by seed and ``status``, which is 'fitted' or the reason the fit failed."""
    outcomes = _fits(df, groups, target).groupBy("seed", "status")
    return outcomes.agg(
        F.count("*").alias("n_vehicles"), F.sum("n_rows").alias("n_rows")
    )


def model_terms(models: DataFrame) -> DataFrame:
    """Aggregate ``pls_models`` to one row per vehicle and seed, with ``terms`` sorted by member name."""
    terms = F.expr(
        "sort_array(collect_list(struct(member, mean_value, stddev_value, weight))) AS terms"
    )
    return models.groupBy(VEHICLE, "seed").agg(terms)


def score_with_models(
    df: DataFrame,
    terms: DataFrame,
    groups: Sequence[FeatureGroup],
    passthrough_columns: Sequence[str],
) -> DataFrame:
    """Score new rows with the ``model_terms`` of stored models. The target column is not required.

    Returns ``passthrough_columns``, the vehicle, ``feature``, ``used_model`` and ``score``. If no model
    matches or a member value is missing, the score falls back to the raw value of the seed feature.
    """
    label_columns = quote_identifiers([*passthrough_columns, VEHICLE])
    group_structs = ", ".join(
        f"struct({text(group.seed)}, {text(group.score_name('pls'))}, double({quote_identifier(group.seed)}),"
        f" {double_array(quote_identifiers(sorted(group.members)))})"
        for group in groups
    )
    array_type = "ARRAY<STRUCT<seed: STRING, feature: STRING, seed_value: DOUBLE, values: ARRAY<DOUBLE>>>"
    exploded = df.selectExpr(
        *label_columns, f"inline(CAST(array({group_structs}) AS {array_type}))"
    )
    term_sql = "IF(term.stddev_value > 0, term.weight * (x - term.mean_value) / term.stddev_value, 0D)"
    score_sql = array_sum(f"zip_with(values, terms, (x, term) -> {term_sql})")
    return (
        lookup_join(exploded, terms, [VEHICLE, "seed"])
        .withColumn(
            "used_model", F.expr(f"terms IS NOT NULL AND {is_complete('values')}")
        )
        .selectExpr(
            *label_columns,
            "feature",
            "used_model",
            f"IF(used_model, {score_sql}, {finite_or_null('seed_value')}) AS score",
        )
    )


def _fit_group(moments: Moments) -> _GroupFit:
    """Fit a group from the moments of its members and the target, which must be the last column."""
    centred_norms = np.sqrt(np.diagonal(moments.scatter, axis1=1, axis2=2))
    denominator = centred_norms[:, :-1] * centred_norms[:, -1:]
    r = moments.scatter[:, :-1, -1] / np.where(denominator > 0, denominator, np.inf)
    failure_conditions = {
        "too_few_rows": moments.n + moments.skipped < 2,
        "missing_values": moments.skipped > 0,
        "constant_target": centred_norms[:, -1] == 0,
        "no_signal": ~(np.abs(r) > NOISE_TOLERANCE).any(axis=1),
    }
    return _GroupFit(
        status=np.select(
            list(failure_conditions.values()), list(failure_conditions), "fitted"
        ),
        mean=moments.mean[:, :-1],
        stddev=centred_norms[:, :-1] / np.sqrt(np.maximum(moments.n - 1, 1))[:, None],
        weight=normalise_signs(
            r / np.maximum(np.linalg.norm(r, axis=1, keepdims=True), NOISE_TOLERANCE)
        ),
    )


def _centres_and_factors(seed: int, moments: Moments) -> tuple[np.ndarray, np.ndarray]:
    fit = _fit_group(moments)
    is_fitted = fit.status == "fitted"
    factors = np.full_like(moments.mean, np.nan)
    factors[is_fitted, :-1] = (
        fit.weight / np.where(fit.stddev > 0, fit.stddev, np.nan)
    )[is_fitted]
    factors[~is_fitted & (fit.status != "constant_target"), seed] = 1
    return np.where(is_fitted[:, None], moments.mean, 0), factors


def _fits(df: DataFrame, groups: Sequence[FeatureGroup], target: str) -> DataFrame:
    """Return one fit per vehicle and group, with ``seed``, ``status``, ``n_rows`` and per-member arrays."""
    columns = [*all_members(groups), target]
    require_numeric(df, columns, "the readout table")
    variables = Variables.of(df, columns)
    members = [sorted(group.members) for group in groups]
    group_positions = {
        f"group_{k}": variables.positions([*names, target])
        for k, names in enumerate(members)
    }

    def fit_groups(batches: Batches) -> Batches:
        for batch in batches:
            for group_no, name in enumerate(group_positions):
                moments = Moments.from_arrow(batch[name])
                fit = _fit_group(moments)
                fields = {
                    "group_no": np.full(batch.num_rows, group_no, dtype=np.int32),
                    "status": fit.status,
                    "n_rows": moments.n + moments.skipped,
                    "mean_value": to_lists(fit.mean),
                    "stddev_value": to_lists(fit.stddev),
                    "weight": to_lists(fit.weight),
                }
                yield with_columns(batch, [VEHICLE], fields)

    array_fields = (
        "mean_value array<double>, stddev_value array<double>, weight array<double>"
    )
    fit_schema = f"group_no int, status string, n_rows bigint, {array_fields}"
    if groups:
        fits = keyed_moments(
            variables.pack(df, [VEHICLE]),
            group_positions,
            HeavyKeys.find(df, [VEHICLE]),
            fit_groups,
            fit_schema,
        )
    else:
        fits = create_local_df(
            df.sparkSession, [], keyed_schema(df, [VEHICLE], fit_schema)
        )
    return fits.selectExpr(
        "*",
        f"{texts(group.seed for group in groups)}[group_no] AS seed",
        f"CAST(array({', '.join(map(texts, members))}) AS ARRAY<ARRAY<STRING>>)[group_no] AS member",
    )
