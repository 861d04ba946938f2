"""SQL expressions for histograms and their peaks. The ``grid`` column must hold each row's grid name."""

from collections.abc import Callable
from itertools import pairwise

from cellfade.functions.sql import is_complete, number, numbers, text, sum_terms
from cellfade.peak_model import GAUSS_NORM, GAUSS_SPREAD, LORENTZ_NORM, SLOPE_SCALE
from cellfade.schema import GRIDS, MAX_BINS, Grid


def case_by_grid(build_expr: Callable[[Grid], str]) -> str:
    """Build a CASE expression that selects ``build_expr(grid)`` for the row's grid."""
    cases = " ".join(
        f"WHEN {text(grid.name)} THEN {build_expr(grid)}" for grid in GRIDS
    )
    return f"CASE grid {cases} END"


CENTRES = case_by_grid(lambda grid: numbers(grid.centres))
SEGMENT_WIDTHS = case_by_grid(
    lambda grid: numbers(end - start for start, end in pairwise(grid.padded_centres))
)
SEARCH_WIDTH = case_by_grid(lambda grid: number(grid.search_width))


def status(bins: str) -> str:
    """Classify a histogram as 'unusable' (any missing or negative bin), 'empty' (all zeros) or 'usable'."""
    return f"""
        CASE WHEN NOT {is_complete(bins)} OR array_min({bins}) < 0 THEN 'unusable'
             WHEN array_max({bins}) = 0 THEN 'empty'
             ELSE 'usable' END
    """


def padded_bin_value(bins: str, bin_no: int | str) -> str:
    """Return the value at a 1-based bin number, or 0 if it is out of range."""
    return f"coalesce(get({bins}, {bin_no} - 1), 0D)"


def sum_over_bins(build_term: Callable[[int], str]) -> str:
    """Sum a term over the longest grid's bin indices. Nulls, e.g. past the end of a shorter grid, count as 0."""
    return sum_terms(f"coalesce({build_term(index)}, 0D)" for index in range(MAX_BINS))


def slopes(bins: str, max_value: str, widths: str) -> str:
    """Compute a padded histogram's rounded slopes, normalised by its maximum. Slopes past its end are null."""
    deltas = (
        f"{padded_bin_value(bins, k + 1)} - {padded_bin_value(bins, k)}"
        for k in range(MAX_BINS + 1)
    )
    terms = (
        f"rint(({delta}) / get({widths}, {k}) / {max_value} * {SLOPE_SCALE})"
        for k, delta in enumerate(deltas)
    )
    return f"array({', '.join(terms)})"


def peak_bins(slope_array: str) -> str:
    """Find the bins where the slope decreases: maxima, shoulders and both ends of a plateau."""
    bin_exprs = (
        f"IF(get({slope_array}, {k - 1}) > get({slope_array}, {k}), {k}, 0)"
        for k in range(1, MAX_BINS + 1)
    )
    return f"array_remove(array({', '.join(bin_exprs)}), 0)"


def peak_terms(amp: str, mean: str, sigma: str, alpha: str) -> str:
    """Precompute the terms of a peak's formula that do not depend on x, as a struct."""
    return f"""
        struct({mean} AS mean,
               {sigma} * {sigma} AS width_squared,
               (1 - {alpha}) * {amp} / ({number(GAUSS_NORM)} * {sigma}) AS gauss,
               {alpha} * {amp} / {number(LORENTZ_NORM)} * {sigma} AS lorentz)
    """


def evaluate_curve(peaks: str, xs: str) -> str:
    """Evaluate the sum of ``peaks``, an array of ``peak_terms`` structs, at each point in ``xs``."""
    squared_distance = "((x - peak.mean) * (x - peak.mean))"
    gauss = f"peak.gauss * exp({squared_distance} / ({number(-GAUSS_SPREAD)} * peak.width_squared))"
    lorentz = f"peak.lorentz / ({squared_distance} + peak.width_squared)"
    return f"transform({xs}, x -> aggregate({peaks}, 0D, (height, peak) -> height + ({gauss} + {lorentz})))"
