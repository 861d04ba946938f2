"""Reshape histograms into rows, detect their peaks and prepare the points for curve fitting."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from cellfade.errors import require_numeric
from cellfade.functions import histograms as expressions
from cellfade.functions.sql import (
    double_array,
    nullify_non_finite,
    number,
    numbers,
    quote_identifiers,
    round_half_even,
    texts,
)
from cellfade.peak_model import (
    AMP_FACTOR,
    AMP_MARGIN,
    ERROR_DECIMALS,
    SEGMENT_LENGTH,
    START_ALPHA,
    START_SIGMA,
    STEPS,
    peak_height,
)
from cellfade.schema import FAMILIES, READOUT_ID, VEHICLE, Family, Grid

_ROW_COLUMNS = ("grid", "bin_values", "status", "peak_bins")


def explode_histograms(
    df: DataFrame,
    id_columns: Sequence[str] = (READOUT_ID, VEHICLE),
    families: Sequence[Family] = FAMILIES,
) -> DataFrame:
    """Return one row per readout and family, with the ID columns, ``family``, ``grid``, ``bin_values`` and ``status``."""
    require_numeric(
        df,
        (column for family in families for column in family.columns),
        "the readout table",
    )
    histogram_exprs = ", ".join(
        double_array(quote_identifiers(family.columns)) for family in families
    )
    exploded_df = (
        df.selectExpr(
            *quote_identifiers(id_columns), f"array({histogram_exprs}) AS histograms"
        )
        .selectExpr(
            *quote_identifiers(id_columns),
            "posexplode_outer(histograms) AS (family_no, bin_values)",
        )
        .selectExpr(
            *quote_identifiers(id_columns),
            f"{texts(family.name for family in families)}[family_no] AS family",
            f"{texts(family.grid.name for family in families)}[family_no] AS grid",
            "bin_values",
        )
    )
    return exploded_df.selectExpr("*", f"{expressions.status('bin_values')} AS status")


def with_totals(rows: DataFrame) -> DataFrame:
    """Replace non-finite bins with null and add each histogram's ``total``, which is null if it is unusable."""
    total_expr = expressions.sum_over_bins(lambda k: f"get(bin_values, {k})")
    return rows.selectExpr(
        *_label_columns(rows),
        "grid",
        f"{nullify_non_finite('bin_values')} AS bin_values",
        "status",
        f"IF(status = 'unusable', NULL, {total_expr}) AS total",
    )


def with_peak_bins(rows: DataFrame) -> DataFrame:
    """Add ``peak_bins``, the peaks' bin numbers in ascending order; empty unless the histogram is usable."""
    return (
        rows.selectExpr(
            "*",
            "IF(status = 'usable', array_max(bin_values), NULL) AS largest",
            f"{expressions.SEGMENT_WIDTHS} AS widths",
        )
        .selectExpr(
            *quote_identifiers(rows.columns),
            f"{expressions.slopes('bin_values', 'largest', 'widths')} AS slopes",
        )
        .selectExpr(
            *quote_identifiers(rows.columns),
            f"{expressions.peak_bins('slopes')} AS peak_bins",
        )
    )


def peak_rows(rows: DataFrame) -> DataFrame:
    """Return one row per peak, with its ``bin``, ``centre``, ``height`` and fit parameter bounds."""
    label_columns = _label_columns(rows)
    return (
        with_peak_bins(rows.filter("status = 'usable'"))
        .selectExpr(
            *label_columns, "grid", "bin_values", "explode_outer(peak_bins) AS bin"
        )
        .selectExpr(
            "*",
            f"{expressions.CENTRES}[bin - 1] AS centre",
            "bin_values[bin - 1] AS height",
        )
        .selectExpr(
            *label_columns,
            "bin",
            "centre",
            "height",
            f"{AMP_FACTOR} * height + {number(AMP_MARGIN)} AS amp_max",
            f"centre - {expressions.SEARCH_WIDTH} AS mean_min",
            f"centre + {expressions.SEARCH_WIDTH} AS mean_max",
        )
    )


def start_errors(rows: DataFrame) -> DataFrame:
    """Return ``n_peaks`` and the curve errors at the initial peak parameters for each usable histogram."""

    def build_unit_peaks_expr(grid: Grid) -> str:
        """Return a SQL array with an initial unit-height peak per bin, evaluated at all bin centres."""
        peak_profiles = (
            peak_height(grid.centres, 1, centre, START_SIGMA, START_ALPHA)
            for centre in grid.centres
        )
        return f"array({', '.join(map(numbers, peak_profiles))})"

    curve_expr = """
        aggregate(peak_bins, array_repeat(0D, size(bin_values)), (curve, bin) ->
            zip_with(curve, unit_peaks[bin - 1], (y, unit) -> y + unit * bin_values[bin - 1]))
    """
    curves_df = (
        with_peak_bins(rows.filter("status = 'usable'"))
        .selectExpr(
            "*", f"{expressions.case_by_grid(build_unit_peaks_expr)} AS unit_peaks"
        )
        .selectExpr(
            *_label_columns(rows),
            "size(peak_bins) AS n_peaks",
            "bin_values",
            f"{curve_expr} AS curve",
        )
    )
    return curve_errors(curves_df)


def curve_errors(curves_df: DataFrame) -> DataFrame:
    """Replace ``bin_values`` and ``curve`` (evaluated at the bin centres) with error metrics comparing them.

    ``mse`` is the mean squared error over all bins. ``mape`` is the mean absolute percentage error
    over the non-zero bins, expressed as a fraction.
    """

    def build_residual_expr(k: int) -> str:
        return f"(get(curve, {k}) - get(bin_values, {k}))"

    squared_error_sum = expressions.sum_over_bins(
        lambda k: f"pow({build_residual_expr(k)}, 2)"
    )
    relative_error_sum = expressions.sum_over_bins(
        lambda k: f"abs(try_divide({build_residual_expr(k)}, get(bin_values, {k})))"
    )
    label_columns = quote_identifiers(
        column for column in curves_df.columns if column not in ("bin_values", "curve")
    )
    errors_df = curves_df.selectExpr(
        *label_columns,
        f"{squared_error_sum} / size(bin_values) AS mse",
        f"try_divide({relative_error_sum}, size(array_remove(bin_values, 0D))) AS mape",
    )
    return errors_df.selectExpr(
        *label_columns,
        *(
            f"{round_half_even(name, ERROR_DECIMALS)} AS {name}"
            for name in ("mse", "mape")
        ),
    )


def interpolate_fit_points(rows: DataFrame) -> DataFrame:
    """Return the curve-fitting points ``xs`` and ``ys`` for every histogram not marked unusable.

    The points are linearly interpolated between bins, after zero-padding the histogram at both ends.
    """

    def build_xs_expr(grid: Grid) -> str:
        segments = pairwise(grid.padded_centres)
        return numbers(
            x
            for start, end in segments
            for x in start + (end - start) * STEPS / SEGMENT_LENGTH
        )

    ys_expr = f"""
        flatten(zip_with(array_prepend(bin_values, 0D), array_append(bin_values, 0D),
            (y0, y1) -> transform({numbers(STEPS)}, step -> y0 + (y1 - y0) * step / {SEGMENT_LENGTH})))
    """
    valid_df = rows.filter("status != 'unusable'")
    return valid_df.selectExpr(
        *_label_columns(rows),
        f"{expressions.case_by_grid(build_xs_expr)} AS xs",
        f"{ys_expr} AS ys",
    )


def _label_columns(rows: DataFrame) -> list[str]:
    return quote_identifiers(
        column for column in rows.columns if column not in _ROW_COLUMNS
    )
