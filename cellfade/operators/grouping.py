"""Feature selection, using lab data for relevance and field data for collinearity.

Lab data shows which counters drive battery ageing under controlled conditions, and fleet data shows
which of them are correlated in real use. All functions operate on correlation matrices, whose size
depends on the number of variables rather than the number of readouts.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import (
    number,
    numbers,
    quote_identifiers,
    round_half_even,
    text,
    texts,
)
from cellfade.operators.batches import create_local_df
from cellfade.operators.correlation import CorrelationMatrix
from cellfade.schema import TARGET

# Computed correlations are rounded to this many decimals before thresholding or sorting, so that
# the non-deterministic order of a distributed sum cannot affect which features are selected.
DECIMALS = 9


@dataclass(frozen=True)
class Selection:
    """Feature selection thresholds: ``corr_lim`` for relevance (inclusive), ``colin_lim`` for collinearity (exclusive)."""

    corr_lim: float = 0.8
    colin_lim: float = 0.9
    target: str = TARGET

    def is_relevant(self, r: str) -> str:
        """Return a SQL predicate for whether a target correlation meets the relevance threshold; false for null."""
        return f"coalesce(abs({round_half_even(r, DECIMALS)}) >= {number(self.corr_lim)}, false)"

    def is_collinear(self, r: str) -> str:
        """Return a SQL predicate for whether two features with correlation ``r`` are collinear; false for null."""
        return f"coalesce(abs({round_half_even(r, DECIMALS)}) > {number(self.colin_lim)}, false)"


DEFAULT_SELECTION = Selection()


@dataclass(frozen=True)
class FeatureGroup:
    """A group of features built around a relevant ``seed`` feature. ``members`` includes the seed."""

    seed: str
    members: tuple[str, ...]

    def __post_init__(self):
        if self.seed not in self.members:
            raise ValueError(
                f"the seed {self.seed} must be among the members of its group"
            )

    def score_name(self, method: str) -> str:
        """Return the name of the group's score column for a method such as pls."""
        return f"{method}_n{len(self.members)}_{self.seed}"


def all_members(groups: Sequence[FeatureGroup]) -> list[str]:
    """Return the members of all groups as a flat list, in group order."""
    return [member for group in groups for member in group.members]


def settled(matrix: CorrelationMatrix) -> CorrelationMatrix:
    """Round the matrix's correlations to ``DECIMALS`` decimal places."""
    return matrix.with_r(round_half_even("r", DECIMALS))


def relevant_variables(
    matrix: CorrelationMatrix, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return each ``variable`` whose absolute ``r`` with the target meets the relevance threshold."""
    return _target_correlations(matrix, selection.target).filter(
        f"abs(r) >= {number(selection.corr_lim)}"
    )


def group_features(
    field_matrix: CorrelationMatrix,
    lab_matrix: CorrelationMatrix,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Greedily form disjoint groups from the variables common to both matrices.

    Relevant variables are processed in ascending order of lab correlation, with ties broken by lab
    column order. Each one still unassigned seeds a group of all unassigned variables that are
    collinear with it in the field. The result has one row per grouped variable: ``member``,
    ``group_no``, ``seed``, ``lab_r`` and ``field_r``, after any ``by`` columns of the field matrix.
    """
    return _greedy_groups(
        field_matrix,
        lab_matrix,
        selection.target,
        number(selection.corr_lim),
        number(selection.colin_lim),
    )


def collect_groups(groups_df: DataFrame) -> list[FeatureGroup]:
    """Collect the result of ``group_features`` to the driver in group order, for use as column names."""
    rows = sorted(groups_df.select("group_no", "seed", "member").collect())
    return [
        FeatureGroup(seed, tuple(row["member"] for row in member_rows))
        for seed, member_rows in itertools.groupby(rows, lambda row: row["seed"])
    ]


def sweep_thresholds(
    field_matrix: CorrelationMatrix,
    lab_matrix: CorrelationMatrix,
    corr_lims: Sequence[float],
    colin_lims: Sequence[float],
    target: str = TARGET,
) -> DataFrame:
    """Return the group count, ``seeds`` and ``sizes`` for every combination of thresholds."""
    threshold_columns = ("corr_lim", "colin_lim")
    entries_df = (
        field_matrix.entries.filter(f"i = j OR abs(r) > {number(min(colin_lims))}")
        .withColumn("corr_lim", F.expr(f"explode({numbers(corr_lims)})"))
        .withColumn("colin_lim", F.expr(f"explode({numbers(colin_lims)})"))
    )
    groups_df = (
        _greedy_groups(
            CorrelationMatrix(entries_df, field_matrix.variables, threshold_columns),
            lab_matrix,
            target,
            *threshold_columns,
        )
        .groupBy(*threshold_columns, "group_no", "seed")
        .agg(F.expr("int(count(*)) AS size"))
        .groupBy(*threshold_columns)
        .agg(F.expr("sort_array(collect_list(struct(group_no, seed, size))) AS groups"))
    )
    threshold_grid = itertools.product(map(float, corr_lims), map(float, colin_lims))
    return (
        create_local_df(
            entries_df.sparkSession, threshold_grid, "corr_lim double, colin_lim double"
        )
        .join(groups_df, list(threshold_columns), "left")
        .selectExpr(
            *threshold_columns,
            "coalesce(groups.seed, array()) AS seeds",
            "coalesce(groups.size, array()) AS sizes",
        )
        .selectExpr(
            *threshold_columns,
            "size(seeds) AS n_groups",
            "aggregate(sizes, 0, (n, size) -> n + size) AS n_grouped",
            "seeds",
            "sizes",
        )
    )


def collinear_clusters(
    matrix: CorrelationMatrix, colin_lim: float = DEFAULT_SELECTION.colin_lim
) -> DataFrame:
    """Find the connected components of the collinearity graph, each named after the variable that sorts first.

    The result has one row per ``variable``, with ``cluster_name``, ``cluster_size`` and ``n_links``.
    """
    edge_condition = f"var_i != var_j AND abs(r) > {number(colin_lim)}"
    adjacency_df = matrix.cells.groupBy("var_i").agg(
        F.expr(f"collect_list(IF({edge_condition}, var_j, NULL)) AS links")
    )
    # Merge each variable and all clusters adjacent to it into a single cluster.
    clusters_expr = """
        aggregate(nodes, CAST(array() AS ARRAY<ARRAY<STRING>>), (clusters, node) -> array_append(
            filter(clusters, cluster -> NOT arrays_overlap(cluster, node.links)),
            array_append(flatten(filter(clusters, cluster -> arrays_overlap(cluster, node.links))), node.var_i)))
    """
    return (
        adjacency_df.agg(F.expr("collect_list(struct(var_i, links)) AS nodes"))
        .selectExpr("nodes", f"{clusters_expr} AS clusters")
        .selectExpr("clusters", "inline(nodes)")
        .withColumn(
            "cluster",
            F.expr("filter(clusters, cluster -> array_contains(cluster, var_i))[0]"),
        )
        .selectExpr(
            "var_i AS variable",
            "array_min(cluster) AS cluster_name",
            "size(cluster) AS cluster_size",
            "size(links) AS n_links",
        )
    )


def _target_correlations(matrix: CorrelationMatrix, target: str) -> DataFrame:
    cells_df = matrix.cells.filter(
        f"var_j = {text(target)} AND var_i != {text(target)}"
    )
    return cells_df.withColumnRenamed("var_i", "variable").drop("var_j")


def _greedy_groups(
    field_matrix: CorrelationMatrix,
    lab_matrix: CorrelationMatrix,
    target: str,
    corr_lim_expr: str,
    colin_lim_expr: str,
) -> DataFrame:
    """Group features using SQL thresholds. ``claims`` holds candidate (seed, member) pairs, including self-pairs."""
    by_columns = quote_identifiers(field_matrix.by)
    # Safe to broadcast: with one row per variable, this is no larger than the matrix's schema.
    lab_corr_df = _target_correlations(lab_matrix, target).selectExpr(
        "variable AS var_j",
        "r AS lab_r",
        f"array_position({texts(lab_matrix.variables)}, variable) AS position",
    )
    candidates_df = (
        field_matrix.cells.filter(f"var_i = var_j OR abs(r) > {colin_lim_expr}")
        .join(F.broadcast(lab_corr_df), "var_j")
        .groupBy(*by_columns)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(lab_r, position, var_i AS seed, var_j AS member, r))) AS claims"
            )
        )
    )
    assignments_expr = f"""
        aggregate(
            filter(claims, claim -> claim.seed = claim.member AND abs(claim.lab_r) >= {corr_lim_expr}).seed,
            filter(concat(claims, array(NULL)), claim -> false),
            (granted, seed) -> IF(array_contains(granted.member, seed), granted, concat(granted, filter(
                claims, claim -> claim.seed = seed AND NOT array_contains(granted.member, claim.member)))))
    """
    return (
        candidates_df.selectExpr(*by_columns, f"{assignments_expr} AS granted")
        .selectExpr(*by_columns, "granted", "explode(granted) AS claim")
        .selectExpr(
            *by_columns,
            "claim.member",
            "int(array_position(array_distinct(granted.seed), claim.seed)) AS group_no",
            "claim.seed",
            "claim.lab_r",
            "IF(claim.member = claim.seed, NULL, claim.r) AS field_r",
        )
    )
