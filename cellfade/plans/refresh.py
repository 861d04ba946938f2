"""Incremental table refreshes from change feeds of inserted, updated and deleted readouts.

Each table tracks the feeds already applied to it. A run reads and merges only unapplied feeds, so callers
can pass just the latest feed or all feeds to date, in any order. Once feeds have been applied, a table is
rebuilt from the readouts only with ``rebuild``, which discards all previously applied feeds.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.errors import InputError
from cellfade.functions.sql import quote_identifiers
from cellfade.operators.changes import (
    HAS_ID,
    apply_changes,
    initial_snapshot,
    drop_tombstones,
    newer_changes,
    get_affected_vehicles,
    get_latest_changes,
)
from cellfade.operators.correlation import summarise_variables, target_correlations
from cellfade.operators.grouping import DEFAULT_SELECTION, Selection, all_members
from cellfade.operators.pls import pls_scores
from cellfade.operators.skew import lookup_join, build_key_prefilter
from cellfade.plans.concurrency import run_concurrently
from cellfade.plans.features import HISTOGRAM_FEATURES, read_groups
from cellfade.schema import BIN_COLUMNS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import READOUT_UPDATES, READOUTS
from cellfade.sources.tables import Table, fingerprint
from cellfade.sources.workspace import materialize

# Column holding the path of each change's source feed.
_FEED_PATH_COLUMN = "feed_path"


def upsert_readouts(
    spark: SparkSession,
    readouts: str,
    feeds: Sequence[str],
    output: str,
    rebuild: bool = False,
) -> DataFrame:
    """Load the readouts into ``stored_readouts`` and upsert the change feeds.

    Changes without an ID go to ``quarantined_changes``. Returns the stored rows, excluding tombstones.
    """
    table = Table(spark, output, "stored_readouts")
    quarantine_table = Table(spark, output, "quarantined_changes")
    input_fingerprint = fingerprint(spark, [readouts])
    feeds_by_fingerprint = _fingerprint_feeds(spark, feeds)
    needs_rebuild = _needs_full_rebuild(table, input_fingerprint, rebuild)

    def merge_changes() -> None:
        if needs_rebuild:
            table.write(
                initial_snapshot(READOUTS.read(spark, readouts)),
                started_from=input_fingerprint,
                feeds=[],
            )
        if new_feeds := _get_unapplied_feeds(table, feeds_by_fingerprint):
            latest_changes_df = materialize(
                get_latest_changes(
                    _read_feeds(spark, new_feeds.values()).drop(_FEED_PATH_COLUMN)
                )
            )
            upserts_df = newer_changes(
                table.read(latest_changes_df, [READOUT_ID]), latest_changes_df
            )
            table.patch(
                upserts_df,
                [READOUT_ID],
                started_from=input_fingerprint,
                feeds=[*table.note("feeds"), *new_feeds],
            )

    def quarantine_invalid_changes() -> None:
        if needs_rebuild or quarantine_table.latest() is None:
            quarantine_table.write(
                _read_feeds(spark, feeds_by_fingerprint.values()).filter(
                    f"NOT {HAS_ID}"
                ),
                feeds=list(feeds_by_fingerprint),
            )
        elif new_feeds := _get_unapplied_feeds(quarantine_table, feeds_by_fingerprint):
            invalid_df = _read_feeds(spark, new_feeds.values()).filter(f"NOT {HAS_ID}")
            quarantine_table.patch(
                invalid_df,
                [_FEED_PATH_COLUMN, "update_id"],
                feeds=[*quarantine_table.note("feeds"), *new_feeds],
            )

    run_concurrently(spark, merge_changes, quarantine_invalid_changes)
    return drop_tombstones(table.read())


def refresh_scores(
    spark: SparkSession,
    readouts: str,
    field_matrix: str,
    lab_matrix: str,
    feeds: Sequence[str],
    output: str,
    selection: Selection = DEFAULT_SELECTION,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh ``histogram_features``, refitting only the vehicles affected by new changes.

    Returns the table with a ``refreshed`` flag, which is true for the vehicles in the most recent refresh.
    """
    groups = read_groups(spark, field_matrix, lab_matrix, selection)
    table = Table(spark, output, HISTOGRAM_FEATURES)
    input_fingerprint = fingerprint(
        spark, [readouts, field_matrix, lab_matrix], selection
    )
    compute_scores = partial(pls_scores, groups=groups, target=selection.target)
    columns = [selection.target, *all_members(groups)]
    affected_df = _refresh_vehicles(
        table, input_fingerprint, rebuild, readouts, feeds, columns, compute_scores
    )
    flagged_df = lookup_join(
        table.read(), affected_df.withColumn("refreshed", F.lit(True)), [VEHICLE]
    )
    return flagged_df.fillna(False, ["refreshed"])


def refresh_correlations(
    spark: SparkSession,
    readouts: str,
    feeds: Sequence[str],
    output: str,
    target: str = TARGET,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally refresh ``vehicle_correlations``, recomputing only the vehicles affected by new changes.

    Returns each bin column's mean correlation with the target before and after the most recent refresh.
    """
    table = Table(spark, output, "vehicle_correlations")
    baseline_table = Table(spark, output, "correlations_before_refresh")

    def compute_means(suffix: str) -> DataFrame:
        return summarise_variables(
            table.read(),
            BIN_COLUMNS,
            f"avg(r) AS r_{suffix}",
            f"count(r) AS n_{suffix}",
        )

    _refresh_vehicles(
        table,
        fingerprint(spark, [readouts], target),
        rebuild,
        readouts,
        feeds,
        [target, *BIN_COLUMNS],
        partial(target_correlations, variables=BIN_COLUMNS, target=target),
        before_replacing=lambda: baseline_table.write(compute_means("before")),
    )
    return baseline_table.read().join(compute_means("after"), "variable")


def _refresh_vehicles(
    table: Table,
    input_fingerprint: str,
    rebuild: bool,
    readouts: str,
    feeds: Sequence[str],
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    before_replacing: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Recompute the affected vehicles' rows with the per-vehicle ``transform`` and return those vehicles.

    Two state tables are written first: the latest change per readout across all feeds, and the affected vehicles.
    If ``table`` has applied fewer feeds than the changes table, its refresh is still pending, and a run with
    another new feed unions the pending vehicles with the newly affected ones.
    """
    spark = table.spark
    feeds_by_fingerprint = _fingerprint_feeds(table.spark, feeds)
    changes_table = Table(spark, f"{table.path}_changes")
    affected_table = Table(spark, f"{table.path}_refreshed_vehicles")
    quoted_columns = quote_identifiers([READOUT_ID, VEHICLE, *columns])
    base_df = READOUTS.read(spark, readouts, needs=columns).selectExpr(*quoted_columns)
    if _needs_full_rebuild(table, input_fingerprint, rebuild):
        table.write(
            transform(base_df),
            started_from=input_fingerprint,
            feeds=[],
            build=uuid.uuid4().hex,
        )
    metadata = {"started_from": input_fingerprint, "build": table.note("build")}
    if changes_table.note("build") != metadata["build"]:
        changes_table.write(initial_snapshot(base_df).limit(0), feeds=[], **metadata)

    if new_feeds := _get_unapplied_feeds(changes_table, feeds_by_fingerprint):
        feed_df = _read_feeds(spark, new_feeds.values(), columns).selectExpr(
            "update_id", "change_type", *quoted_columns
        )
        latest_changes_df = materialize(get_latest_changes(feed_df))
        stored_changes_df = changes_table.read(latest_changes_df, [READOUT_ID])
        upserts_df = newer_changes(stored_changes_df, latest_changes_df)
        affected_df = get_affected_vehicles(
            apply_changes(
                build_key_prefilter(latest_changes_df, [READOUT_ID])(base_df),
                stored_changes_df,
            ),
            upserts_df,
        )
        is_refresh_pending = table.note("feeds") != changes_table.note("feeds")
        affected_table.write(
            affected_df.union(affected_table.read()).distinct()
            if is_refresh_pending
            else affected_df
        )
        if changes_table.note("feeds"):
            changes_table.patch(
                upserts_df,
                [READOUT_ID],
                feeds=[*changes_table.note("feeds"), *new_feeds],
                **metadata,
            )
        else:
            changes_table.write(latest_changes_df, feeds=list(new_feeds), **metadata)

    affected_df = affected_table.read()
    if table.note("feeds") != changes_table.note("feeds"):
        prefilter = build_key_prefilter(affected_df, [VEHICLE])
        affected_readouts_df = lookup_join(
            prefilter(apply_changes(prefilter(base_df), changes_table.read())),
            affected_df,
            [VEHICLE],
            "left_semi",
        )
        _, recomputed_df = run_concurrently(
            spark,
            before_replacing,
            lambda: transform(materialize(affected_readouts_df)),
        )
        table.patch(
            recomputed_df,
            [VEHICLE],
            cleared=affected_df,
            feeds=changes_table.note("feeds"),
            **metadata,
        )
    return affected_df


def _read_feeds(
    spark: SparkSession, feeds: Iterable[str], required_columns: Sequence[str] = ()
) -> DataFrame:
    feed_dfs = (
        READOUT_UPDATES.read(spark, path, required_columns).withColumn(
            _FEED_PATH_COLUMN, F.lit(str(path))
        )
        for path in feeds
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)


def _fingerprint_feeds(spark: SparkSession, feeds: Sequence[str]) -> dict[str, str]:
    """Map fingerprints to feed paths. A modified feed counts as new, which is safe because merging is idempotent."""
    if isinstance(feeds, str) or not feeds:
        raise ValueError("feeds must be a list of one or more paths")
    return {fingerprint(spark, [path]): path for path in feeds}


def _get_unapplied_feeds(table: Table, feeds: dict[str, str]) -> dict[str, str]:
    applied = set(table.note("feeds"))
    return {
        feed_fingerprint: path
        for feed_fingerprint, path in feeds.items()
        if feed_fingerprint not in applied
    }


def _needs_full_rebuild(table: Table, input_fingerprint: str, rebuild: bool) -> bool:
    """Return whether a full rebuild is needed. Raise if it would discard applied feeds and ``rebuild`` is not set."""
    inputs_changed = table.note("started_from") != input_fingerprint
    if inputs_changed and table.note("feeds") and not rebuild:
        raise InputError(
            f"{table.path} holds feeds but was built from other inputs or limits; rebuild it with all feeds"
        )
    return rebuild or inputs_changed or table.note("feeds") is None
