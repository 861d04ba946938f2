"""Helpers for adding columns to DataFrames with arbitrary column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.functions.sql import quote_identifier


def literal_col(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def text_of(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(literal_col(name).cast("string"), F.lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    tmp_col = unique_column_name(df, "_result")
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda computed: body(computed))[0]
