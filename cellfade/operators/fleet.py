"""Union lab and field readouts, and enrich them with vehicle attributes such as battery type and climate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import quote_identifiers
from cellfade.operators.skew import lookup_join
from cellfade.schema import ORIGIN, VEHICLE

FIELD, LAB = "field", "lab"
UNKNOWN = "unknown"


def union_with_origin(field_df: DataFrame, lab_df: DataFrame) -> DataFrame:
    """Union both DataFrames by name with a leading ``origin`` column. Missing columns are filled with null."""
    tagged_dfs = [
        df.select(F.lit(origin).alias(ORIGIN), "*")
        for origin, df in ((FIELD, field_df), (LAB, lab_df))
    ]
    return tagged_dfs[0].unionByName(tagged_dfs[1], allowMissingColumns=True)


def join_vehicle_attributes(
    readouts: DataFrame, vehicles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add vehicle attributes with a skew-tolerant join, filling missing values with 'unknown'."""
    joined_df = lookup_join(
        readouts, vehicles.select(VEHICLE, *quote_identifiers(attributes)), [VEHICLE]
    )
    return joined_df.fillna(UNKNOWN, list(attributes))


def label_summaries(
    summaries: DataFrame, vehicles: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Like ``join_vehicle_attributes``, but use a plain left join for tables that are not skewed by vehicle."""
    joined_df = summaries.join(
        vehicles.select(VEHICLE, *quote_identifiers(attributes)), VEHICLE, "left"
    )
    return joined_df.fillna(UNKNOWN, list(attributes))
