"""Correlation matrices in long format, with conversion to a square layout for display and export."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellfade.functions.sql import (
    double_array,
    integers,
    quote_identifier,
    quote_identifiers,
    texts,
)
from cellfade.operators.variables import numeric_columns
from cellfade.schema import ROW_LABEL
from cellfade.sources.workspace import materialize

_IS_VALID_OFF_DIAGONAL = "r IS NOT NULL AND i != j"


def upper_pairs(variables: Sequence[str]) -> list[tuple[str, str]]:
    """Return the variable pairs in the upper triangle, including the diagonal, in row-major order."""
    return [
        (first, second)
        for start, first in enumerate(variables)
        for second in variables[start:]
    ]


def pair_numbers(spark: SparkSession, width: int) -> DataFrame:
    """Return one row per ``pair_no`` of a matrix with ``width`` variables."""
    return spark.range(0, width * (width + 1) // 2, numPartitions=1).selectExpr(
        "int(id) AS pair_no"
    )


@dataclass(frozen=True)
class CorrelationMatrix:
    """A correlation matrix over ``variables``, or one matrix per group if ``by`` columns are given.

    ``entries`` has one row per ordered pair: the indices ``i`` and ``j``, ``r`` and any associated counts.
    """

    entries: DataFrame
    variables: tuple[str, ...]
    by: tuple[str, ...] = ()

    @classmethod
    def from_upper(
        cls,
        upper_df: DataFrame,
        variables: Sequence[str],
        by: Sequence[str] = (),
        correlations: Sequence[str] = ("r",),
    ) -> "CorrelationMatrix":
        """Build a symmetric matrix from upper-triangle entries indexed by ``pair_no`` in ``upper_pairs`` order.

        To remove rounding errors, ``correlations`` values on the diagonal or outside [-1, 1] are set to their sign.
        """
        value_exprs = [
            (
                f"IF(i = j OR abs({name}) > 1, signum({name}), {name}) AS {name}"
                if name in correlations
                else name
            )
            for name in upper_df.columns
            if name not in ("pair_no", *by)
        ]
        # Row i of the triangle starts at pair i * (span - i) / 2, which is solved here for i.
        span = 2 * len(variables) + 1
        entries = (
            upper_df.selectExpr(
                "*",
                f"int(floor(({span} - sqrt({span * span} - 8 * pair_no)) / 2)) AS i",
            )
            .selectExpr("*", f"int(i + pair_no - i * ({span} - i) div 2) AS j")
            .selectExpr("*", "explode(IF(i = j, array(i), array(i, j))) AS row_no")
            .selectExpr(
                *quote_identifiers(by),
                "row_no AS i",
                "i + j - row_no AS j",
                *value_exprs,
            )
        )
        return cls(entries, tuple(variables), tuple(by))

    @classmethod
    def from_square(cls, square_df: DataFrame) -> "CorrelationMatrix":
        """Build a matrix from a table with ``col_names`` and one numeric column per variable. NaN becomes null.

        Rows whose label does not match a numeric column are dropped.
        """
        variables = numeric_columns(square_df)
        row_no = f"int(array_position({texts(variables)}, {ROW_LABEL})) - 1"
        entries = (
            square_df.selectExpr(
                f"{row_no} AS i", f"{double_array(quote_identifiers(variables))} AS row"
            )
            .filter("i >= 0")
            .selectExpr("i", "posexplode_outer(row) AS (j, r)")
            .selectExpr("i", "j", "nanvl(r, NULL) AS r")
        )
        return cls(entries, tuple(variables))

    @property
    def cells(self) -> DataFrame:
        """The entries with the variable names ``var_i`` and ``var_j`` in place of the indices."""
        names = texts(self.variables)
        labels = {"i": f"{names}[i] AS var_i", "j": f"{names}[j] AS var_j"}
        columns = (
            labels.get(column, quote_identifier(column))
            for column in self.entries.columns
        )
        return self.entries.selectExpr(*columns)

    def with_r(self, expression: str) -> "CorrelationMatrix":
        """Return a copy with ``r`` replaced by an SQL expression over ``i``, ``j`` and ``r``."""
        return replace(self, entries=self.entries.withColumn("r", F.expr(expression)))

    def to_square(self, position: str | None = None) -> DataFrame:
        """Pivot to ``col_names`` and one column per variable, with rows in the same order as the columns.

        If given, ``position`` names an extra column holding the zero-based row index.
        """
        by = quote_identifiers(self.by)
        rows_df = self.entries.groupBy(*by, "i").agg(
            F.expr("sort_array(collect_list(struct(j, r))).r AS row")
        )
        # An ungrouped matrix has only one row per variable, and a single output file preserves their order.
        rows_df = (
            rows_df.orderBy(*by, "i")
            if by
            else rows_df.repartition(1).sortWithinPartitions("i")
        )
        return rows_df.selectExpr(
            *by,
            f"{texts(self.variables)}[i] AS {ROW_LABEL}",
            *([f"i AS {quote_identifier(position)}"] if position else []),
            *(
                f"get(row, {j}) AS {quote_identifier(name)}"
                for j, name in enumerate(self.variables)
            ),
        )

    def without_empty_variables(self) -> "CorrelationMatrix":
        """Drop variables whose off-diagonal correlations are all null.

        An ungrouped matrix is evaluated eagerly, because its remaining variables become column names.
        """
        if self.by:
            row_valid, column_valid = (
                F.max(F.expr(_IS_VALID_OFF_DIAGONAL)).over(
                    Window.partitionBy(*quote_identifiers(self.by), axis)
                )
                for axis in "ij"
            )
            return replace(
                self,
                entries=self.entries.withColumn("kept", row_valid & column_valid)
                .filter("kept")
                .drop("kept"),
            )
        entries = materialize(self.entries)
        valid_indices = sorted(
            i
            for (i,) in entries.filter(_IS_VALID_OFF_DIAGONAL)
            .select("i")
            .distinct()
            .collect()
        )
        index_map = dict(zip(valid_indices, range(len(valid_indices))))
        new_indices = integers(index_map.get(i, -1) for i in range(len(self.variables)))
        entries = entries.withColumns(
            {axis: F.expr(f"{new_indices}[{axis}]") for axis in "ij"}
        ).filter("i >= 0 AND j >= 0")
        return CorrelationMatrix(
            entries, tuple(self.variables[i] for i in valid_indices)
        )
