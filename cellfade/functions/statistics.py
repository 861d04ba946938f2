"""Aggregate expressions that return null for a constant column instead of an error or floating-point noise."""


def has_variation(value: str) -> str:
    """Check for at least two distinct values in the group. Unlike a variance check, this has no rounding error."""
    return f"coalesce(min({value}) < max({value}), false)"


def pearson(x: str, y: str) -> str:
    """Compute the Pearson correlation of two columns, which must be null in the same rows."""
    ratio = f"try_divide(covar_samp({x}, {y}), stddev_samp({x}) * stddev_samp({y}))"
    return f"IF({has_variation(x)} AND {has_variation(y)}, {ratio}, NULL)"


def correlation_from_sums(xy: str, xx: str, yy: str) -> str:
    """Compute a correlation from the centred sums of cross-products and squares."""
    return f"IF({xx} > 0 AND {yy} > 0, greatest(-1D, least(1D, {xy} / sqrt({xx} * {yy}))), NULL)"


def regression_slope(y: str, x: str) -> str:
    """Compute the least-squares slope of ``y`` on ``x``. The columns must be null in the same rows."""
    return (
        f"IF({has_variation(x)}, try_divide(covar_pop({x}, {y}), var_pop({x})), NULL)"
    )
