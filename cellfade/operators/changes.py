"""Change data capture (CDC) for readout inserts, updates and deletes, which may be duplicated or out of order.

Stored readouts carry the ``update_id`` and ``change_type`` of their latest change. Deletes are retained
as tombstones, so that a stale change in a later feed cannot restore a deleted readout.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import finite_or_null, quote_identifiers, sum_finite
from cellfade.operators.skew import lookup_join
from cellfade.schema import READOUT_ID, SOC_TIME, TARGET, VEHICLE

HAS_ID = f"{READOUT_ID} IS NOT NULL"
IS_DELETE = "change_type <=> 'delete'"


def initial_snapshot(readouts: DataFrame) -> DataFrame:
    """Build the initial snapshot by adding null ``update_id`` and ``change_type`` columns."""
    return readouts.selectExpr(
        "*", "bigint(NULL) AS update_id", "string(NULL) AS change_type"
    )


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the change with the highest ``update_id`` for each readout, ignoring null readout ids."""
    value_columns_sql = ", ".join(
        quote_identifiers(column for column in feed.columns if column != READOUT_ID)
    )
    latest_changes = (
        feed.filter(HAS_ID)
        .groupBy(READOUT_ID)
        .agg(F.expr(f"max_by(struct({value_columns_sql}), update_id) AS winner"))
    )
    return latest_changes.select(READOUT_ID, "winner.*")


def newer_changes(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Filter the output of ``get_latest_changes`` to changes newer than the stored version of each readout."""
    applied_versions = stored.filter("update_id IS NOT NULL").selectExpr(
        READOUT_ID, "update_id AS _applied"
    )
    return (
        winners.join(applied_versions, READOUT_ID, "left")
        .filter("_applied IS NULL OR update_id > _applied")
        .drop("_applied")
    )


def drop_tombstones(stored: DataFrame) -> DataFrame:
    """Remove tombstone rows and the ``change_type`` column from stored readouts."""
    return stored.filter(f"NOT {IS_DELETE}").drop("change_type")


def apply_changes(readouts: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply a feed's upserts and deletes. The latest change for each id replaces or deletes all rows with that id."""
    unchanged_readouts = lookup_join(
        readouts,
        feed.filter(HAS_ID).select(READOUT_ID).distinct(),
        [READOUT_ID],
        "left_anti",
    )
    return unchanged_readouts.unionByName(
        drop_tombstones(get_latest_changes(feed)), allowMissingColumns=True
    )


def summarize_changes(readouts: DataFrame) -> DataFrame:
    """Summarize each readout after applying a feed: state of health, total recorded time and source ``update_id``."""
    return readouts.selectExpr(
        READOUT_ID,
        VEHICLE,
        "readout_time",
        f"{finite_or_null(TARGET)} AS {TARGET}",
        f"{sum_finite(SOC_TIME.columns)} AS soc_seconds",
        "update_id",
    )


def get_affected_vehicles(readouts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the vehicles whose rows the feed changes. A reassigned readout affects its old and new vehicle."""
    latest_changes = get_latest_changes(
        feed.select(READOUT_ID, VEHICLE, "update_id", "change_type")
    )
    readout_vehicles = readouts.filter(HAS_ID).select(READOUT_ID, VEHICLE)
    superseded_readouts = lookup_join(
        readout_vehicles, latest_changes.select(READOUT_ID), [READOUT_ID], "left_semi"
    )
    return (
        superseded_readouts.select(VEHICLE)
        .union(latest_changes.filter(f"NOT {IS_DELETE}").select(VEHICLE))
        .distinct()
    )
