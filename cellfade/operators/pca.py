"""Reduce columns to their first principal component, per vehicle or over the whole fleet.

Columns are centred for the fit but not scaled. Rows are first aggregated into scatter matrices, so
the eigendecomposition runs on small matrices rather than on the raw data.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import (
    is_finite,
    number,
    quote_identifier,
    quote_identifiers,
    sum_terms,
)
from cellfade.operators.batches import (
    Batches,
    create_local_df,
    nan_to_null,
    with_columns,
)
from cellfade.operators.grouping import FeatureGroup, all_members
from cellfade.operators.moments import (
    Moments,
    keyed_moments,
    pooled_moments,
    table_moments,
)
from cellfade.operators.scores import Score, normalise_signs, vehicle_scores
from cellfade.operators.skew import HeavyKeys
from cellfade.operators.variables import Variables
from cellfade.schema import READOUT_ID, TARGET, VEHICLE


def first_principal_component(scatter: np.ndarray) -> np.ndarray:
    """Return the leading unit eigenvector of each scatter matrix, signed so that its largest entry is positive."""
    return normalise_signs(np.linalg.eigh(np.nan_to_num(scatter)).eigenvectors[..., -1])


def first_component_variance_ratio(scatter: np.ndarray) -> np.ndarray:
    """Return the explained variance ratio of the first component, or NaN if the total variance is zero."""
    scatter = np.nan_to_num(scatter)
    total_scatter = np.trace(scatter, axis1=-2, axis2=-1)
    return np.minimum(
        np.linalg.eigvalsh(scatter)[..., -1]
        / np.where(total_scatter > 0, total_scatter, np.nan),
        1,
    )


def pca_score(group: FeatureGroup) -> Score:
    """Define the centred score ``pca_n{size}_{seed}`` for a feature group.

    It is fitted on each vehicle's rows that have values for all group members. Other rows get a null score.
    """
    members = tuple(sorted(group.members))
    return Score(
        group.score_name("pca"),
        members,
        lambda moments: (moments.mean, first_principal_component(moments.scatter)),
    )


def vehicle_pca_scores(
    df: DataFrame,
    groups: Sequence[FeatureGroup],
    target: str = TARGET,
    keys: Sequence[str] = (VEHICLE,),
) -> DataFrame:
    """Build the feature table: id, vehicle, target and the ``pca_score`` of each group."""
    return vehicle_scores(df, [pca_score(group) for group in groups], target, keys)


def pooled_pca_scores(
    df: DataFrame,
    blocks: Mapping[str, Sequence[str]],
    keep_columns: Sequence[str] = (READOUT_ID,),
) -> DataFrame:
    """Return ``keep_columns`` and one score per named block, for rows that are complete in all blocks.

    Scores are projections of the raw, uncentred values, so an unused battery scores 0.
    """
    columns = list(
        dict.fromkeys(column for block in blocks.values() for column in block)
    )
    moments = table_moments(df, columns)
    block_moments = {
        name: moments.select([columns.index(column) for column in block])
        for name, block in blocks.items()
    }
    return _project_blocks(df, blocks, block_moments, keep_columns)


def pooled_group_scores(
    df: DataFrame,
    groups: Sequence[FeatureGroup],
    keep_columns: Sequence[str] = (READOUT_ID,),
) -> DataFrame:
    """Compute one ``pca_n{size}_{seed}`` score per feature group, as in ``pooled_pca_scores``.

    Each group is fitted on the rows that are complete in that group and all preceding groups. All groups
    are fitted in a single pass.
    """
    if not groups:
        return df.select(*quote_identifiers(keep_columns))
    variables = Variables.of(df, all_members(groups))
    blocks = {group.score_name("pca"): sorted(group.members) for group in groups}
    subsets = {
        name: variables.positions([*members, *all_members(groups[:index])])
        for index, (name, members) in enumerate(blocks.items())
    }
    # Collects a single row whose size depends only on the groups.
    pooled_row = pooled_moments(variables.pack(df), subsets).first()
    block_moments = {
        name: (
            Moments.from_row(pooled_row[name]).select(range(len(members)))
            if pooled_row
            else Moments.empty(len(members))
        )
        for name, members in blocks.items()
    }
    return _project_blocks(df, blocks, block_moments, keep_columns)


def explained_variance(df: DataFrame, groups: Sequence[FeatureGroup]) -> DataFrame:
    """Compute the first component's explained variance ratio for each group, globally and per vehicle."""
    variables = Variables.of(df, all_members(groups))
    subsets = {group.seed: variables.positions(group.members) for group in groups}
    # Collects a single row whose size depends only on the groups.
    pooled_row = pooled_moments(variables.pack(df), subsets).first() if groups else None

    def compute_global_stats(seed: str, size: int) -> tuple:
        moments = (
            Moments.from_row(pooled_row[seed]) if pooled_row else Moments.empty(size)
        )
        return seed, size, moments.n, first_component_variance_ratio(moments.scatter)

    def compute_vehicle_ratios(batches: Batches) -> Batches:
        for batch in batches:
            for seed in subsets:
                ratios = nan_to_null(
                    first_component_variance_ratio(
                        Moments.from_arrow(batch[seed]).scatter
                    )
                )
                yield with_columns(
                    batch,
                    [VEHICLE],
                    {"seed": pa.repeat(seed, len(ratios)), "share": ratios},
                )

    heavy_keys = HeavyKeys.find(df, [VEHICLE])
    vehicle_stats_df = (
        keyed_moments(
            variables.pack(df, [VEHICLE]),
            subsets,
            heavy_keys,
            compute_vehicle_ratios,
            "seed string, share double",
        )
        .groupBy("seed")
        .agg(
            *map(
                F.expr,
                (
                    "count(share) AS n_vehicles",
                    "avg(share) AS mean_share",
                    "min(share) AS min_share",
                ),
            )
        )
    )
    rows = [compute_global_stats(group.seed, len(group.members)) for group in groups]
    return (
        create_local_df(
            df.sparkSession,
            rows,
            "seed string, group_size int, n_rows bigint, global_share double",
        )
        .replace(np.nan, None)
        .join(vehicle_stats_df, "seed", "left")
        .fillna(0, ["n_vehicles"])
    )


def _project_blocks(
    df: DataFrame,
    blocks: Mapping[str, Sequence[str]],
    moments: Mapping[str, Moments],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Project each block onto its first principal component, keeping only rows that are complete in all blocks."""
    score_exprs = []
    for name, block in blocks.items():
        component = first_principal_component(moments[name].scatter)
        terms = (
            f"{number(weight)} * {quote_identifier(column)}"
            for weight, column in zip(component, block)
        )
        score_exprs.append(f"{sum_terms(terms)} AS {quote_identifier(name)}")
    # Missing values propagate to their block's score. The inline() generator prevents the filter from
    # being pushed down below the sums.
    scored_df = df.selectExpr(
        *quote_identifiers(keep_columns),
        f"inline(array(struct({', '.join(score_exprs)})))",
    )
    return scored_df.filter(
        " AND ".join(is_finite(name) for name in quote_identifiers(blocks))
    )
