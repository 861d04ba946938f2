"""Streaming jobs for the change feed, which may contain duplicate and out-of-order changes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cellfade.functions.sql import quote_identifiers
from cellfade.operators.batches import Batches
from cellfade.operators.changes import (
    HAS_ID,
    IS_DELETE,
    initial_snapshot,
    drop_tombstones,
    newer_changes,
    get_latest_changes,
)
from cellfade.operators.grouping import all_members
from cellfade.operators.peak_fit import (
    repartition_for_fitting,
    fit_readouts,
    unpivot_fits,
)
from cellfade.operators.pls import model_terms, score_with_models
from cellfade.operators.skew import build_key_prefilter
from cellfade.plans.features import load_pls_models
from cellfade.schema import BIN_COLUMNS, READOUT_ID, TARGET, VEHICLE
from cellfade.sources.inputs import READOUT_UPDATES, READOUTS
from cellfade.sources.tables import Table, fingerprint
from cellfade.sources.workspace import materialize
from cellfade.streaming.arrivals import DEFAULT_STREAM_OPTIONS, FileStreamSource, Pace
from cellfade.streaming.sinks import BEFORE_FIRST_BATCH, Sink, run_stream

_CHANGE_COLUMNS = ("update_id", READOUT_ID, VEHICLE)


def follow_changes(
    spark: SparkSession,
    readouts: str,
    feed: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
    target: str = TARGET,
) -> DataFrame:
    """Apply the change feed to ``current_readouts``, initialising the table from ``readouts`` on the first run.

    A late-arriving change never overwrites a newer one. Returns the current rows, excluding tombstones.
    """
    source = FileStreamSource(spark, READOUT_UPDATES, feed, [target], pace)
    table = Table(spark, output, "current_readouts")
    if table.latest() is None:
        table.write(
            initial_snapshot(READOUTS.read(spark, readouts, needs=[target])),
            batch_id=BEFORE_FIRST_BATCH,
        )
    sink = Sink(table, [READOUT_ID], newer_changes)
    return drop_tombstones(
        run_stream(
            source, source.rows, sink, lambda batch_df, _: get_latest_changes(batch_df)
        )
    )


def score_changes(
    spark: SparkSession,
    models: str,
    feed: str,
    output: str,
    pace: Pace = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Score inserted and updated readouts with the saved ``pls_models`` and append to ``change_scores``.

    The models are grouped once into ``scoring_models``, then prefiltered to the vehicles in each micro-batch.
    """
    fitted_models, groups = load_pls_models(spark, models)
    source = FileStreamSource(spark, READOUT_UPDATES, feed, all_members(groups), pace)
    terms = Table(spark, output, "scoring_models").ensure(
        fingerprint(spark, [models]), lambda: model_terms(fitted_models)
    )

    def score_batch(batch_df: DataFrame, _: int) -> DataFrame:
        batch_df = materialize(batch_df)
        return score_with_models(
            batch_df,
            build_key_prefilter(batch_df, [VEHICLE])(terms),
            groups,
            ["update_id", READOUT_ID],
        )

    changes = _deduplicate_readout_changes(source.rows, all_members(groups))
    return run_stream(
        source, changes, Sink(Table(spark, output, "change_scores")), score_batch
    )


def fit_changes(
    spark: SparkSession, feed: str, output: str, pace: Pace = DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Fit peaks for each inserted or updated readout and append one row per family to ``change_fits``."""
    source = FileStreamSource(spark, READOUT_UPDATES, feed, BIN_COLUMNS, pace)

    def fit_batch(batch_df: DataFrame, _: int) -> DataFrame:
        return unpivot_fits(
            fit_readouts(repartition_for_fitting(materialize(batch_df))),
            _CHANGE_COLUMNS,
        )

    changes = _deduplicate_readout_changes(source.rows, BIN_COLUMNS)
    return run_stream(
        source, changes, Sink(Table(spark, output, "change_fits")), fit_batch
    )


def _deduplicate_readout_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate inserts and updates by ``update_id``, however late duplicates arrive. Only the ID is kept in state."""
    changes = feed.filter(f"{HAS_ID} AND NOT {IS_DELETE}").selectExpr(
        *_CHANGE_COLUMNS, *quote_identifiers(columns)
    )
    return changes.mapInArrow(_deduplicate_locally, changes.schema).dropDuplicates(
        ["update_id"]
    )


def _deduplicate_locally(batches: Batches) -> Batches:
    """Deduplicate each Arrow batch by ``update_id`` to reduce skew.

    Streaming ``dropDuplicates`` runs only after the shuffle, which would send all duplicates of a change to one task.
    """
    for batch in batches:
        yield batch.take(
            np.unique(
                batch["update_id"].to_numpy(zero_copy_only=False), return_index=True
            )[1]
        )
