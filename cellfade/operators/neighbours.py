"""Distributed nearest-neighbour search without a cross join or a broadcast of either input.

Pivots are sampled from the candidates, and each candidate is assigned to the Voronoi cell of its nearest
pivot. A query first searches its own cell to get an upper bound on the distance, then searches only the
cells that the triangle inequality cannot prune.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.operators.batches import to_ragged_array, to_matrix
from cellfade.operators.skew import group_row_limit
from cellfade.sources.workspace import materialize

# Limits the size of the pivot array and the per-cell tables, which are broadcast.
MAX_PIVOTS = 65_536

_DISTANCE_BATCH_SIZE = 1 << 21


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, approx_factor: float = 1.0
) -> DataFrame:
    """Return the ``nearest`` candidate for each query, along with its exact ``distance``.

    The match is at most ``approx_factor`` times as far away as the true nearest neighbour. Both inputs
    need a unique ``name`` and a ``point``, and candidate points must be distinct. The result is empty
    if there are no candidates.
    """
    queries = materialize(queries)
    candidates = materialize(candidates)
    n_pivots = min(math.ceil(math.sqrt(candidates.count())), MAX_PIVOTS)
    if not n_pivots:
        return queries.selectExpr("name", "name AS nearest", "0D AS distance").limit(0)
    sc = queries.sparkSession.sparkContext
    pivot_sample = (
        candidates.orderBy(F.xxhash64("name"), "name").limit(n_pivots).toArrow()
    )
    pivots = sc.broadcast(to_matrix(pivot_sample["point"].combine_chunks()))

    @F.arrow_udf("cell int, reach double")
    def assign_cell(points: pa.Array) -> pa.Array:
        cells, distances = _find_nearest(to_matrix(points), pivots.value)
        return pa.StructArray.from_arrays(
            [cells.astype(np.int32), distances], ["cell", "reach"]
        )

    indexed_df = materialize(
        candidates.withColumn("home", assign_cell("point")).select(
            "name", "point", "home.*"
        )
    )
    radius_by_cell = dict(indexed_df.groupBy("cell").agg(F.max("reach")).collect())
    radii = sc.broadcast(
        np.array([radius_by_cell.get(cell, 0.0) for cell in range(n_pivots)])
    )

    @F.arrow_udf("array<int>")
    def find_other_cells(points: pa.Array, max_distances: pa.Array) -> pa.Array:
        return _find_candidate_cells(
            to_matrix(points), max_distances.to_numpy(), pivots.value, radii.value
        )

    initial_matches = materialize(
        _best(
            _search_cells(
                queries.withColumn("cell", assign_cell("point").cell), indexed_df
            )
        )
    )
    other_cells = F.explode(
        find_other_cells("point", F.col("distance") / approx_factor)
    ).alias("cell")
    return _best(
        initial_matches.union(
            _search_cells(
                queries.join(initial_matches, "name").select(
                    "name", "point", other_cells
                ),
                indexed_df,
            )
        )
    )


def _search_cells(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find each query's nearest candidate in every salt bucket of its cell. Skewed cells are salted on both sides."""
    queries, row_limit = materialize(queries), group_row_limit(queries.sparkSession)

    def count_salt_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / row_limit).alias(name))

    bucket_counts = F.broadcast(
        count_salt_buckets(queries, "lanes").join(
            count_salt_buckets(candidates, "pieces"), "cell"
        )
    )

    def salt_and_group(df: DataFrame, salt_column: str, replica_column: str):
        salt_exprs = (
            f"pmod(xxhash64(name), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0L, {replica_column}s - 1)) AS {replica_column}",
        )
        return (
            df.join(bucket_counts, "cell")
            .selectExpr("name", "point", "cell", *salt_exprs)
            .groupBy("cell", "lane", "piece")
        )

    def match_nearest(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not candidate_table.num_rows or not query_table.num_rows:
            return pa.table(
                [query_table["name"][:0], candidate_table["name"][:0], np.zeros(0)],
                ["name", "nearest", "distance"],
            )
        candidate_table = candidate_table.sort_by("name")
        indices, distances = _find_nearest(
            *(
                to_matrix(table["point"].combine_chunks())
                for table in (query_table, candidate_table)
            )
        )
        return pa.table(
            {
                "name": query_table["name"],
                "nearest": candidate_table["name"].take(indices),
                "distance": distances,
            }
        )

    cogrouped = salt_and_group(queries, "lane", "piece").cogroup(
        salt_and_group(candidates, "piece", "lane")
    )
    return cogrouped.applyInArrow(
        match_nearest, "name string, nearest string, distance double"
    )


def _best(matches: DataFrame) -> DataFrame:
    best_df = matches.groupBy("name").agg(
        F.expr("min(struct(distance, nearest)) AS best")
    )
    return best_df.select("name", "best.nearest", "best.distance")


def _iter_distance_batches(
    points: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the Euclidean distance matrix in row batches.

    Subtracting before squaring avoids catastrophic cancellation for nearly identical points.
    """
    batch_size = max(_DISTANCE_BATCH_SIZE // candidates.size, 1)
    for start in range(0, len(points), batch_size):
        differences = points[start : start + batch_size, None] - candidates
        yield np.sqrt(np.vecdot(differences, differences))


def _find_nearest(
    points: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    results = [
        (distances.argmin(axis=1), distances.min(axis=1))
        for distances in _iter_distance_batches(points, candidates)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _find_candidate_cells(
    points: np.ndarray, max_distances: np.ndarray, pivots: np.ndarray, radii: np.ndarray
) -> pa.ListArray:
    """For each point, list the cells other than its own that may hold a candidate closer than its maximum distance.

    Pruning uses two lower bounds: a cell lies within its radius of its pivot, and beyond the hyperplane
    that bisects that pivot and the point's own pivot.
    """
    cells, counts, offset = [], [], 0
    for distances in _iter_distance_batches(points, pivots):
        own_cells = distances.argmin(axis=1)
        min_distances = distances.min(axis=1, keepdims=True)
        pivot_distances = next(_iter_distance_batches(pivots[own_cells], pivots))
        plane_distances = np.divide(
            distances**2 - min_distances**2,
            2 * pivot_distances,
            out=np.full_like(pivot_distances, np.inf),
            where=pivot_distances > 0,
        )
        needs_search = (
            np.maximum(plane_distances, distances - radii)
            < max_distances[offset : offset + len(own_cells), None]
        )
        cells.append(np.nonzero(needs_search)[1].astype(np.int32))
        counts.append(needs_search.sum(axis=1))
        offset += len(own_cells)
    return to_ragged_array(
        np.concatenate(cells), np.append(0, np.concatenate(counts).cumsum())
    )
