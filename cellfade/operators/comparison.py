"""Measure how dimensionality reduction affects correlation with health and collinearity between feature groups."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import quote_identifier, round_half_even, texts
from cellfade.operators.batches import create_local_df
from cellfade.operators.correlation import (
    CorrelationMatrix,
    correlation_arrays,
    mean_correlation,
    mean_matrix,
    upper_pairs,
)
from cellfade.operators.grouping import DECIMALS, FeatureGroup
from cellfade.operators.pca import pca_score
from cellfade.operators.pls import pls_score
from cellfade.operators.scores import Score, score_columns, vehicle_scores
from cellfade.operators.variables import numeric_columns
from cellfade.schema import ORIGIN, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.workspace import materialize

# PCA scores have the same magnitude as the raw counters, so their floating-point error is larger too.
_COMPARISON_DECIMALS = 6


def feature_correlation(features: DataFrame, target: str = TARGET) -> CorrelationMatrix:
    """Compute the mean per-vehicle Spearman matrix of a feature table, excluding empty variables."""
    rounded_features = _round_scores(
        features, score_columns(features, target), DECIMALS
    )
    vehicle_keys = [ORIGIN, VEHICLE] if ORIGIN in features.columns else [VEHICLE]
    return mean_correlation(
        rounded_features, numeric_columns(features), "spearman", vehicle_keys
    ).without_empty_variables()


def compare_methods(
    readouts: DataFrame, groups: Sequence[FeatureGroup], target: str = TARGET
) -> DataFrame:
    """Compare how each group's raw seed feature, PCA score and PLS score correlate with the target.

    Spearman correlations are averaged over the vehicles for which all three are defined.
    """
    methods = {
        "seed": [_raw_seed_score(group) for group in groups],
        "pca": [pca_score(group) for group in groups],
        "pls": [pls_score(group, target) for group in groups],
    }
    scores_df = _score_table(
        readouts,
        methods["seed"],
        methods["pca"] + methods["pls"],
        target,
        _COMPARISON_DECIMALS,
    )
    pairs = {
        method: [(score.name, target) for score in scores]
        for method, scores in methods.items()
    }
    all_groups_df = create_local_df(
        readouts.sparkSession, zip(range(len(groups))), "pair_no int"
    )
    return (
        _correlate_complete_cases(scores_df, pairs)
        .unionByName(all_groups_df, allowMissingColumns=True)
        .unpivot("pair_no", list(methods), "method", "r")
        .groupBy(
            F.expr(f"{texts(group.seed for group in groups)}[pair_no] AS seed"),
            "method",
        )
        .agg(
            F.expr("count(r) AS n_vehicles"),
            F.expr("avg(r) AS mean_r"),
            F.expr("avg(abs(r)) AS mean_abs_r"),
        )
    )


def compare_collinearity(
    readouts: DataFrame, groups: Sequence[FeatureGroup], target: str = TARGET
) -> DataFrame:
    """Compare the mean Spearman matrices of the PLS scores (``r_scores``) and their raw seed features (``r_raw``).

    For each cell, both means use only the vehicles for which both correlations are defined.
    """
    seeds = [_raw_seed_score(group) for group in groups]
    scores = [pls_score(group, target) for group in groups]
    raw_columns, pls_columns = (
        [target, *(score.name for score in score_list)]
        for score_list in (seeds, scores)
    )
    scores_df = _score_table(readouts, seeds, scores, target, DECIMALS)
    correlations = _correlate_complete_cases(
        scores_df,
        {"r_scores": upper_pairs(pls_columns), "r_raw": upper_pairs(raw_columns)},
    )
    return mean_matrix(
        correlations.selectExpr("*", "1L AS n_vehicles"), pls_columns
    ).cells


def _raw_seed_score(group: FeatureGroup) -> Score:
    return Score(
        group.seed,
        (group.seed,),
        lambda moments: (np.zeros_like(moments.mean), np.ones_like(moments.mean)),
    )


def _score_table(
    readouts: DataFrame,
    raw_scores: list[Score],
    fitted_scores: list[Score],
    target: str,
    decimals: int,
) -> DataFrame:
    scores_df = materialize(
        vehicle_scores(readouts, raw_scores + fitted_scores, target).drop(READOUT_ID)
    )
    return _round_scores(scores_df, [score.name for score in fitted_scores], decimals)


def _correlate_complete_cases(
    df: DataFrame, pairs: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """Correlate equal-length lists of column pairs, dropping rows in which any correlation is undefined.

    Returns one row per vehicle and ``pair_no``, with one column per list.
    """
    arrays = correlation_arrays(
        df, [pair for pair_list in pairs.values() for pair in pair_list], "spearman"
    )
    n_pairs = len(next(iter(pairs.values())))
    return (
        arrays.select(
            *(
                F.slice("r", 1 + k * n_pairs, n_pairs).alias(name)
                for k, name in enumerate(pairs)
            )
        )
        .select(F.posexplode(F.arrays_zip(*pairs)).alias("pair_no", "cell"))
        .select("pair_no", "cell.*")
        .dropna()
    )


def _round_scores(
    df: DataFrame, score_names: Sequence[str], decimals: int
) -> DataFrame:
    """Round the score columns so that floating-point noise does not break ties during ranking."""
    return df.withColumns(
        {
            name: F.expr(round_half_even(quote_identifier(name), decimals))
            for name in score_names
        }
    )
