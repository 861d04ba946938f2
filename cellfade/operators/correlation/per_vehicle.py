"""Per-vehicle correlations and their unweighted means across the fleet.

Each pair of variables uses the vehicle's pairwise-complete rows, and Spearman ranks are computed
within those rows. The correlation is undefined with fewer than two rows or a constant variable.

Regular vehicles need one shuffle and are processed in vectorised batches. A vehicle with more rows
than ``group_row_limit`` is split across tasks to handle skew; see ``large_groups``.
"""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import integers, quote_identifiers, texts
from cellfade.operators.batches import (
    Batches,
    get_row_key,
    keyed_batch,
    keyed_schema,
    create_local_df,
    run_bounds,
    split_batches_by_key,
    slice_batches,
    stack_runs,
    to_lists,
    to_matrix,
    align_batches_to_keys,
)
from cellfade.operators.correlation.kernels import METHODS, MatrixTotals, correlate
from cellfade.operators.correlation.large_groups import large_group_correlations
from cellfade.operators.correlation.matrix import (
    CorrelationMatrix,
    pair_numbers,
    upper_pairs,
)
from cellfade.operators.correlation.pairs import WORK_SIZE, Pairs, pair_counts
from cellfade.operators.skew import HeavyKeys, repartition_and_sort
from cellfade.operators.variables import Variables, numeric_columns
from cellfade.schema import TARGET, VEHICLE

NamePairs = Sequence[tuple[str, str]]
Join = Callable[[DataFrame], DataFrame]


def correlation_arrays(
    df: DataFrame, pairs: NamePairs, method: str, keys: Sequence[str] = (VEHICLE,)
) -> DataFrame:
    """Return one row per vehicle, with arrays ``r`` and ``n_rows`` in the order of ``pairs``."""
    schema = keyed_schema(df, keys, "r array<double>, n_rows array<bigint>")
    if not pairs:
        return create_local_df(df.sparkSession, [], schema)
    index_by_name = {
        name: index for index, name in enumerate(dict.fromkeys(itertools.chain(*pairs)))
    }
    index_pairs = Pairs(
        *np.array(
            [(index_by_name[left], index_by_name[right]) for left, right in pairs]
        ).T
    )

    def correlate_vehicles(batches: Batches) -> Batches:
        for batch in align_batches_to_keys(slice_batches(batches), keys):
            bounds = run_bounds(batch, keys)
            for run_indices, stack in stack_runs(
                to_matrix(batch["values"]), bounds, WORK_SIZE // len(index_pairs)
            ):
                r = correlate(method, stack, index_pairs)
                n_rows = pair_counts(stack, index_pairs)
                yield keyed_batch(
                    batch,
                    keys,
                    bounds[run_indices],
                    r=to_lists(r),
                    n_rows=to_lists(n_rows),
                )

    regular_df, large_corr_df = _split_by_group_size(
        df, Variables.of(df, list(index_by_name)), keys, method, index_pairs
    )
    arrays_df = repartition_and_sort(regular_df, keys).mapInArrow(
        correlate_vehicles, schema
    )
    if large_corr_df is None:
        return arrays_df
    large_arrays_df = large_corr_df.groupBy(*quote_identifiers(keys)).agg(
        F.expr("sort_array(collect_list(struct(pair_no, r, n_rows))) AS pairs")
    )
    return arrays_df.union(
        large_arrays_df.select(*quote_identifiers(keys), "pairs.r", "pairs.n_rows")
    )


def vehicle_correlations(
    df: DataFrame, pairs: NamePairs, method: str, keys: Sequence[str] = (VEHICLE,)
) -> DataFrame:
    """Return one row per vehicle and pair, with the keys, ``var_i``, ``var_j``, ``r`` and ``n_rows``."""
    exploded_df = correlation_arrays(df, pairs, method, keys).selectExpr(
        *quote_identifiers(keys), "n_rows", "posexplode_outer(r) AS (pair_no, r)"
    )
    return exploded_df.selectExpr(
        *quote_identifiers(keys),
        f"{texts(left for left, _ in pairs)}[pair_no] AS var_i",
        f"{texts(right for _, right in pairs)}[pair_no] AS var_j",
        "r",
        "n_rows[pair_no] AS n_rows",
    )


def target_correlations(
    df: DataFrame,
    variables: Sequence[str],
    method: str = "spearman",
    target: str = TARGET,
) -> DataFrame:
    """Return one row per vehicle and ``variable``, with its correlation ``r`` to the target."""
    correlations_df = vehicle_correlations(
        df, [(variable, target) for variable in variables], method
    )
    return correlations_df.selectExpr(VEHICLE, "var_i AS variable", "r")


def summarise_variables(
    correlations_df: DataFrame, variables: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Aggregate ``r`` by ``variable``, returning a row for each of ``variables`` even if it has no data.

    The default aggregates are the mean ``r`` and ``n_vehicles``, the number of non-null values.
    """
    placeholder_df = create_local_df(
        correlations_df.sparkSession,
        [(name, None) for name in variables],
        "variable string, r double",
    )
    padded_df = correlations_df.unionByName(placeholder_df, allowMissingColumns=True)
    return padded_df.groupBy("variable").agg(
        *map(F.expr, agg_exprs or ("avg(r) AS r", "count(r) AS n_vehicles"))
    )


def mean_correlation(
    df: DataFrame,
    variables: Variables | Sequence[str],
    method: str = "pearson",
    keys: Sequence[str] = (VEHICLE,),
    by: Sequence[str] = (),
    join: Join | None = None,
) -> CorrelationMatrix:
    """Return the mean of the per-vehicle matrices, with the non-null count of each cell as ``n_vehicles``.

    Each task pre-aggregates its vehicles' matrices, so one matrix is shuffled per task rather than
    per vehicle. If ``by`` columns are given, a separate matrix is computed for each group.

    ``join`` joins a vehicle table on the keys, to filter vehicles or to add the ``by`` columns. It is
    applied after the rows are partitioned by vehicle, so it does not shuffle them again.
    """
    return _mean_vehicle_correlation(
        df, Variables.of(df, variables), method, keys, by, join, masked=[]
    )


def mean_matrix(
    partial_sums_df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> CorrelationMatrix:
    """Merge partial sums over vehicles into a mean correlation matrix.

    ``partial_sums_df`` has ``pair_no`` in ``upper_pairs`` order, ``n_vehicles`` and the sums to average.
    """
    sum_columns = [
        column
        for column in partial_sums_df.columns
        if column not in ("pair_no", "n_vehicles", *by)
    ]
    if not by:
        partial_sums_df = partial_sums_df.unionByName(
            pair_numbers(partial_sums_df.sparkSession, len(variables)),
            allowMissingColumns=True,
        )
    upper_df = partial_sums_df.groupBy(*quote_identifiers(by), "pair_no").agg(
        *(
            F.expr(f"try_divide(sum({name}), sum(n_vehicles)) AS {name}")
            for name in sum_columns
        ),
        F.expr("coalesce(sum(n_vehicles), 0) AS n_vehicles"),
    )
    return CorrelationMatrix.from_upper(
        upper_df, variables, by, correlations=sum_columns
    )


def mask_partners(variables: Sequence[str], mask_df: DataFrame) -> dict[str, str]:
    """Map each variable, in order, to the first unused numeric mask column that is a substring of its name, if any."""
    unused_columns = numeric_columns(mask_df)
    mask_columns = {}
    for variable in variables:
        match = next((column for column in unused_columns if column in variable), None)
        if match is not None:
            mask_columns[variable] = match
            unused_columns.remove(match)
    return mask_columns


def masked_mean_correlation(
    df: DataFrame, mask_df: DataFrame, variables: Sequence[str], method: str = "pearson"
) -> CorrelationMatrix:
    """Return the mean matrix over the vehicles and pairs that also have a correlation in ``mask_df``.

    This makes the means of the two datasets comparable. Only vehicles present in both are included.
    A pair is not masked if either variable has no matching column in ``mask_df``.
    """
    mask_columns = mask_partners(variables, mask_df)
    pairs = upper_pairs(variables)
    df, mask_df = (
        input_df.filter(f"{VEHICLE} IS NOT NULL") for input_df in (df, mask_df)
    )
    masked_pairs = {
        pair_no: pair
        for pair_no, pair in enumerate(pairs)
        if set(pair) <= set(mask_columns)
    }
    if masked_pairs:
        vehicle_masks_df = correlation_arrays(
            mask_df,
            [(mask_columns[a], mask_columns[b]) for a, b in masked_pairs.values()],
            method,
        )
        vehicle_masks_df = vehicle_masks_df.selectExpr(
            VEHICLE, "transform(r, value -> value IS NOT NULL) AS valid"
        )
    else:
        vehicle_masks_df = mask_df.select(VEHICLE).distinct()

    def join_masks(input_df: DataFrame) -> DataFrame:
        return input_df.join(vehicle_masks_df, VEHICLE)

    return _mean_vehicle_correlation(
        df,
        Variables.of(df, variables),
        method,
        [VEHICLE],
        [],
        join_masks,
        list(masked_pairs),
    )


def _mean_vehicle_correlation(
    df: DataFrame,
    variables: Variables,
    method: str,
    keys: Sequence[str],
    by: Sequence[str],
    join: Join | None,
    masked: list[int],
) -> CorrelationMatrix:
    """Average the per-vehicle matrices. With ``masked`` pairs, ``join`` must add ``valid``, an inclusion flag for each."""
    n_variables = len(variables.names)
    group_keys = keys if join else [*by, *keys]

    def aggregate_partition(batches: Batches) -> Batches:
        for _, group_batches in itertools.groupby(
            split_batches_by_key(
                align_batches_to_keys(slice_batches(batches), group_keys), by
            ),
            lambda batch: get_row_key(batch, by),
        ):
            totals = MatrixTotals(method, n_variables, masked)
            for batch in group_batches:
                bounds = run_bounds(batch, group_keys)
                for run_indices, stack in stack_runs(
                    to_matrix(batch["values"]), bounds, WORK_SIZE // max(len(masked), 1)
                ):
                    totals.add(stack)
                    if masked:
                        totals.add_masked(
                            stack, to_matrix(batch["valid"].take(bounds[run_indices]))
                        )
            sums, counts = (to_lists(cells[None]) for cells in totals.upper())
            yield keyed_batch(batch, by, np.array([0]), sums=sums, counts=counts)

    regular_df, large_corr_df = _split_by_group_size(
        df, variables, group_keys, method, Pairs.upper(n_variables)
    )
    regular_df = regular_df.repartition(*quote_identifiers(group_keys))
    if join:
        regular_df = join(regular_df)
        large_corr_df = None if large_corr_df is None else join(large_corr_df)
    partial_sums_df = (
        regular_df.sortWithinPartitions(*quote_identifiers([*by, *keys]))
        .mapInArrow(
            aggregate_partition,
            keyed_schema(regular_df, by, "sums array<double>, counts array<bigint>"),
        )
        .selectExpr(
            *quote_identifiers(by),
            "posexplode(arrays_zip(sums, counts)) AS (pair_no, cell)",
        )
        .selectExpr(
            *quote_identifiers(by),
            "pair_no",
            "cell.sums AS r",
            "cell.counts AS n_vehicles",
        )
    )
    if large_corr_df is not None:
        if masked:
            large_corr_df = large_corr_df.filter(
                f"get(valid, int(array_position({integers(masked)}, pair_no)) - 1) IS NOT FALSE"
            )
        partial_sums_df = partial_sums_df.union(
            large_corr_df.selectExpr(
                *quote_identifiers(by), "pair_no", "r", "bigint(r IS NOT NULL)"
            )
        )
    return mean_matrix(partial_sums_df, variables.names, by)


def _split_by_group_size(
    df: DataFrame, variables: Variables, keys: Sequence[str], method: str, pairs: Pairs
) -> tuple[DataFrame, DataFrame | None]:
    """Return the packed rows of regular groups and the correlations of large groups, if any."""
    if method not in METHODS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}, not {method!r}")
    heavy_keys = HeavyKeys.find(df, keys)
    regular_df, large_df = heavy_keys.split(variables.pack(df, keys))
    if large_df is not None:
        large_df = large_group_correlations(
            large_df, heavy_keys, method, len(variables.names), pairs
        )
    return regular_df, large_df
