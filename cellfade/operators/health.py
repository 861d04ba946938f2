"""Estimate state of health from usage, and measure the accuracy lost through feature reduction.

Models are single-row DataFrames, so they can be saved and loaded like any other table.
"""

from collections.abc import Mapping, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.errors import InputError, require_numeric
from cellfade.functions.sql import (
    array_sum,
    finite_or_null,
    is_complete,
    number,
    quote_identifier,
    quote_identifiers,
    sum_terms,
)
from cellfade.operators.batches import create_local_df, to_matrix
from cellfade.operators.moments import Moments, pooled_moments, table_moments
from cellfade.operators.quality import HEALTH_RANGE, is_plausible_health
from cellfade.operators.regression import fit_pls, fit_ridge, select_forward
from cellfade.operators.variables import Variables, melt
from cellfade.schema import TARGET, VEHICLE

_MODEL_SCHEMA = "features array<string>, coefficients array<double>, intercept double"


def train_pls_model(
    readouts: DataFrame,
    features: Sequence[str],
    n_components: int,
    target: str = TARGET,
) -> DataFrame:
    """Fit a partial least squares model on all complete rows. The intercept is null if there are none."""
    moments = table_moments(readouts, [*features, target])
    fit = fit_pls(moments, n_components)
    model_row = (
        list(compress(features, fit.used)),
        fit.coefficients[fit.used],
        fit.intercept if moments.n else None,
    )
    return create_local_df(readouts.sparkSession, [model_row], _MODEL_SCHEMA)


def predict_linear(readouts: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_soh``, which is null where any model feature is missing."""
    features, coefficients, intercept = model_df.select(
        "features", "coefficients", "intercept"
    ).first()
    require_numeric(readouts, features, "the table to score")
    terms = (
        f"{number(coefficient)} * {name}"
        for coefficient, name in zip(coefficients, quote_identifiers(features))
    )
    prediction_expr = (
        "double(NULL)" if intercept is None else sum_terms([number(intercept), *terms])
    )
    predictions_df = readouts.withColumn("predicted_soh", F.expr(prediction_expr))
    return predictions_df.withColumn(
        "predicted_soh", F.expr(finite_or_null("predicted_soh"))
    )


def train_usage_model(
    readouts: DataFrame, usage: Variables, penalty: float, target: str = TARGET
) -> DataFrame:
    """Fit a ridge regression on the square roots of the usage counters, using rows with a plausible target.

    Capacity fades roughly with the square root of time and throughput, so health is nearly linear in
    the transformed counters. Missing counters are imputed; see ``_imputed_sqrt_counters``.
    """
    train_df = usage.pack(
        readouts.filter(is_plausible_health(quote_identifier(target))), [target]
    )
    means_df = (
        melt(train_df)
        .filter("value >= 0")
        .groupBy("variable_no")
        .agg(F.avg(F.sqrt("value")))
    )
    mean_by_index = dict(means_df.collect())
    mean_roots = np.array(
        [mean_by_index.get(index, 0.0) for index in range(len(usage.names))]
    )
    usage_with_target = Variables(
        (*usage.names, target),
        f"array_append(values, double({quote_identifier(target)}))",
    )
    moments = table_moments(
        train_df,
        usage_with_target,
        lambda xy: np.column_stack(
            [_imputed_sqrt_counters(xy[:, :-1], mean_roots), xy[:, -1]]
        ),
    )
    fit = fit_ridge(moments, penalty)
    # With no training rows, fall back to predicting full health.
    intercept, target_mean = (
        (fit.intercept, moments.mean[-1]) if moments.n else (HEALTH_RANGE[1],) * 2
    )
    return create_local_df(
        readouts.sparkSession,
        [
            (
                usage.names,
                fit.coefficients,
                intercept,
                mean_roots,
                target_mean,
                moments.n,
            )
        ],
        f"{_MODEL_SCHEMA}, typical_roots array<double>, training_mean double, n_train bigint",
    )


def predict_from_usage(
    readouts: DataFrame, usage: Variables, model_df: DataFrame
) -> DataFrame:
    """Add ``predicted_soh``, which is never null and is clipped to ``HEALTH_RANGE``."""
    model_row = model_df.first()
    if tuple(model_row["features"]) != usage.names:
        raise InputError("the model was trained on other usage counters")
    intercept = model_row["intercept"]
    coefficients = np.array(model_row["coefficients"])
    mean_roots = np.array(model_row["typical_roots"])

    @F.arrow_udf("double")
    def predict_soh(counters: pa.Array) -> pa.Array:
        roots = _imputed_sqrt_counters(to_matrix(counters), mean_roots)
        return pa.array(
            np.clip(intercept + (roots * coefficients).sum(axis=1), *HEALTH_RANGE)
        )

    return readouts.withColumn("predicted_soh", predict_soh(F.expr(usage.vector)))


def prediction_errors(
    predictions_df: DataFrame, baseline: float, target: str = TARGET
) -> DataFrame:
    """Return the mean absolute error of the predictions and of a constant ``baseline``, on rows with a plausible target."""
    return predictions_df.filter(
        is_plausible_health(quote_identifier(target))
    ).selectExpr(
        "count(*) AS n_rows",
        f"avg(abs(predicted_soh - {quote_identifier(target)})) AS mae",
        f"avg(abs({number(baseline)} - {quote_identifier(target)})) AS baseline_mae",
    )


def forward_selection(
    readouts: DataFrame, features: Sequence[str], n_steps: int, target: str = TARGET
) -> DataFrame:
    """Run forward selection on the complete rows, adding the feature that most improves least-squares R-squared at each step."""
    steps = select_forward(table_moments(readouts, [*features, target]), n_steps)
    rows = [
        (step_no, features[index], r_squared)
        for step_no, (index, r_squared) in enumerate(steps, 1)
    ]
    return create_local_df(
        readouts.sparkSession, rows, "step_no int, variable string, r_squared double"
    )


def cross_validate(
    readouts: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    n_folds: int,
    penalty: float,
    target: str = TARGET,
) -> DataFrame:
    """Return ridge regression errors per feature set and fold, using rows that are complete in all sets.

    Folds are assigned by the last character of the vehicle key, so no vehicle leaks between train and
    test. One pass computes the per-fold moments used to fit all models, and a second evaluates them.
    """
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    variables = Variables.of(readouts, [*features, target])
    folds_df = readouts.filter(
        f"{VEHICLE} != '' AND {is_plausible_health(quote_identifier(target))}"
    ).selectExpr(
        f"ascii(right({VEHICLE}, 1)) % {n_folds} AS fold",
        f"{variables.vector} AS values",
    )
    moments_df = pooled_moments(
        folds_df, {"moments": range(len(variables.names))}, by=["fold"]
    )
    fold_moments = {
        fold: Moments.from_row(moments)
        for fold, moments in moments_df.filter("moments.n > 0").collect()
    }

    models = []
    for fold in fold_moments:
        train_moments = sum(
            (
                fold_moments[other_fold]
                for other_fold in fold_moments
                if other_fold != fold
            ),
            Moments.empty(len(variables.names)),
        )
        for name, feature_set in feature_sets.items():
            positions = [*map(features.index, feature_set), len(features)]
            fit = fit_ridge(train_moments.select(positions), penalty)
            # Give the target a coefficient of -1 so that the model evaluates to its prediction error.
            models.append(
                (
                    name,
                    fold,
                    len(feature_set),
                    train_moments.n,
                    positions,
                    [*fit.coefficients, -1.0],
                    fit.intercept,
                )
            )
    metadata_schema = "feature_set string, fold int, n_features int, n_train bigint"
    # One row per feature set and fold.
    params_schema = "positions array<int>, weights array<double>, intercept double"
    models = create_local_df(
        folds_df.sparkSession, models, f"{metadata_schema}, {params_schema}"
    )
    error_expr = f"intercept + {array_sum('zip_with(positions, weights, (k, weight) -> values[k] * weight)')}"
    return (
        folds_df.selectExpr("fold", "explode(array(values)) AS values")
        .filter(is_complete("values"))
        .join(F.broadcast(models), "fold")
        .withColumn("error", F.expr(error_expr))
        .groupBy("feature_set", "fold", "n_features", "n_train")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr("IF(n_train < 2, NULL, sqrt(avg(error * error))) AS rmse"),
            F.expr("IF(n_train < 2, NULL, avg(abs(error))) AS mae"),
        )
    )


def _imputed_sqrt_counters(counters: np.ndarray, mean_roots: np.ndarray) -> np.ndarray:
    """Return the square roots of a (row, counter) array, imputing missing or negative counters.

    The imputed value is the counter's mean root, scaled by the observed-to-expected ratio of the row's
    valid roots. A missing value is thus treated as typical usage for the battery's age, not as zero usage.
    """
    is_valid = counters >= 0
    roots = np.sqrt(np.where(is_valid, counters, 0))
    observed, expected = (
        values.sum(axis=1, keepdims=True) for values in (roots, is_valid * mean_roots)
    )
    scale = np.divide(
        observed, expected, out=np.ones_like(observed), where=expected > 0
    )
    return np.where(is_valid, roots, scale * mean_roots)
