"""Named numeric variables, packed into a single array column to keep query plans narrow."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, FloatType, NumericType

from cellfade.errors import require_numeric
from cellfade.functions.sql import (
    double_array,
    finite_or_null,
    is_finite,
    quote_identifier,
    quote_identifiers,
    texts,
)


@dataclass(frozen=True)
class Variables:
    """Variable names and the SQL expression for an array of their values, in the same order."""

    names: tuple[str, ...]
    vector: str

    @classmethod
    def of(cls, df: DataFrame, variables: "Variables | Sequence[str]") -> "Variables":
        """Create ``Variables`` from numeric columns of ``df``, or return an existing instance unchanged."""
        if isinstance(variables, Variables):
            return variables
        require_numeric(df, variables)
        return cls(tuple(variables), double_array(quote_identifiers(variables)))

    def pack(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Select ``keep_cols`` and pack the variables into a ``values`` array."""
        return df.selectExpr(*quote_identifiers(keep_cols), f"{self.vector} AS values")

    def positions(self, names: Iterable[str]) -> list[int]:
        """Return the array indices of the given variables."""
        return [self.names.index(name) for name in names]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def pack(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep_cols`` and pack the numeric ``columns`` into a ``values`` array.

    Whole-stage codegen is limited to 100 columns, so wide rows are packed before any other step.
    """
    return Variables.of(df, columns).pack(df, keep_cols)


def melt(packed_df: DataFrame) -> DataFrame:
    """Unpivot ``values`` into ``variable_no`` and ``value`` (null if missing), keeping the other columns.

    Variables are identified by index, which is cheaper to group by than name; see ``with_variable_names``.
    """
    keep_cols = quote_identifiers(
        column for column in packed_df.columns if column != "values"
    )
    exploded_df = packed_df.selectExpr(
        *keep_cols, "posexplode_outer(values) AS (variable_no, value)"
    )
    return exploded_df.selectExpr(
        *keep_cols, "variable_no", f"{finite_or_null('value')} AS value"
    )


def melt_with_target(packed_df: DataFrame, target: str) -> DataFrame:
    """Unpivot like ``melt``, with the value as ``x`` and the target as ``y``. Both are null if either is missing."""
    require_numeric(packed_df, [target])
    keep_cols = quote_identifiers(
        column for column in packed_df.columns if column not in ("values", target)
    )
    both_finite = f"{is_finite('x')} AND {is_finite('y')}"
    exploded_df = packed_df.selectExpr(
        *keep_cols,
        f"double({quote_identifier(target)}) AS y",
        "posexplode_outer(values) AS (variable_no, x)",
    )
    return exploded_df.selectExpr(
        *keep_cols,
        "variable_no",
        f"IF({both_finite}, x, NULL) AS x",
        f"IF({both_finite}, y, NULL) AS y",
    )


def with_variable_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``variable_no`` with ``variable``, the name at that index in ``columns``."""
    name_expr = f"{texts(columns)}[variable_no] AS variable"
    return df.selectExpr(
        *(
            name_expr if column == "variable_no" else quote_identifier(column)
            for column in df.columns
        )
    )


def variable_numbers(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``variable_no``, so that columns with no data can still appear in results."""
    return spark.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS variable_no"
    )


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = {
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    }
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(quote_identifier(name))} AS {quote_identifier(name)}"
                if name in float_cols
                else quote_identifier(name)
            )
            for name in df.columns
        )
    )
