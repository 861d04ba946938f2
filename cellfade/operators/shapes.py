"""Expose stored peak parameters as named variables, individual peaks and reconstructed curves.

An array that is null, or whose length does not match its family's grid, is treated as entirely missing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfade.errors import InputError, require_numeric
from cellfade.functions.calendar import MICROS_PER_DAY
from cellfade.functions.histograms import CENTRES, evaluate_curve, peak_terms
from cellfade.functions.sql import (
    array_sum,
    double_array,
    finite_or_null,
    nullify_non_finite,
    integers,
    is_complete,
    is_finite,
    quote_identifier,
    quote_identifiers,
    texts,
)
from cellfade.functions.statistics import regression_slope
from cellfade.operators.batches import create_local_df
from cellfade.operators.variables import Variables
from cellfade.peak_model import FAILED
from cellfade.schema import (
    FAMILIES,
    FIT_ERRORS,
    MAX_BINS,
    PEAK_PARAMETERS,
    READOUT_ID,
    SHAPE_PARAMETERS,
    TARGET,
    VEHICLE,
    Family,
)

_DAYS_PER_YEAR = 365.25
_QUANTILE_ACCURACY = 1_000
_BIN_NUMBERS = range(1, MAX_BINS + 1)
_FIT_OUTCOMES = ("broken", "failed", "undefined", "fitted")

# Checking more parameters than this individually would exceed Spark's whole-stage codegen size limit.
_MAX_SINGLE_CHECKS = 90


def shape_variables(df: DataFrame, target: str = TARGET) -> Variables:
    """Return the target and all parameters as variables, without unpacking the arrays into scalar columns."""
    require_numeric(df, [target])
    arrays_sql = ", ".join(
        f"IF({_has_expected_length(family)}, {family.name}, array_repeat(float(NULL), {len(family.parameters)}))"
        for family in FAMILIES
    )
    # Upcast once after concatenating, rather than per array, to keep the generated code small enough to compile.
    return Variables(
        (target, *SHAPE_PARAMETERS),
        f"concat({double_array([quote_identifier(target)])}, concat({arrays_sql}))",
    )


def unpack_parameters(
    df: DataFrame, keep_cols: Sequence[str], names: Sequence[str] = SHAPE_PARAMETERS
) -> DataFrame:
    """Select ``keep_cols`` and one scalar column per requested parameter, with missing values as null."""
    locations = {
        name: (family, k)
        for family in FAMILIES
        for k, name in enumerate(family.parameters)
    }
    if unknown := [name for name in names if name not in locations]:
        raise InputError(
            f"the shape readouts have no parameters named {', '.join(unknown)}"
        )
    families = dict.fromkeys(locations[name][0] for name in names)
    arrays_df = df.selectExpr(
        *quote_identifiers(keep_cols),
        *(f"{_valid_array_or_null(family)} AS {family.name}" for family in families),
    )
    value_exprs = [
        f"get({locations[name][0].name}, {locations[name][1]})" for name in names
    ]
    if len(names) <= _MAX_SINGLE_CHECKS:
        value_exprs = [finite_or_null(expr) for expr in value_exprs]
    else:
        cleaned_exprs = (
            f"{nullify_non_finite(family.name)} AS {family.name}" for family in families
        )
        arrays_df = arrays_df.selectExpr(*quote_identifiers(keep_cols), *cleaned_exprs)
    return arrays_df.selectExpr(
        *quote_identifiers(keep_cols),
        *(f"{expr} AS {name}" for expr, name in zip(value_exprs, names)),
    )


def parameter_rows(
    df: DataFrame, keep_cols: Sequence[str] = (READOUT_ID, VEHICLE)
) -> DataFrame:
    """Explode to one row per readout and family, with ``keep_cols``, ``family``, ``grid`` and the ``pars`` array."""
    arrays_sql = ", ".join(
        f"IF({_has_expected_length(family)}, {family.name}, NULL)"
        for family in FAMILIES
    )
    return df.selectExpr(
        *quote_identifiers(keep_cols),
        f"posexplode(array({arrays_sql})) AS (family_no, pars)",
    ).selectExpr(
        *quote_identifiers(keep_cols),
        f"{texts(family.name for family in FAMILIES)}[family_no] AS family",
        f"{texts(family.grid.name for family in FAMILIES)}[family_no] AS grid",
        "CAST(pars AS ARRAY<DOUBLE>) AS pars",
    )


def stored_peaks(
    df: DataFrame, keep_cols: Sequence[str] = (READOUT_ID, VEHICLE)
) -> DataFrame:
    """Return one row per ``bin`` with a positive amplitude, including its peak parameters and fit errors."""
    value_exprs = {name: _parameter(name, "bin") for name in PEAK_PARAMETERS} | {
        name: _error(name) for name in FIT_ERRORS
    }
    return (
        parameter_rows(df, keep_cols)
        .selectExpr("*", f"explode(sequence(1, {MAX_BINS})) AS bin")
        .filter(_has_peak("bin"))
        .selectExpr(
            *quote_identifiers(keep_cols),
            "family",
            "bin",
            *(
                f"{finite_or_null(expr)} AS {name}"
                for name, expr in value_exprs.items()
            ),
        )
    )


def reconstruct(
    df: DataFrame, keep_cols: Sequence[str] = (READOUT_ID, VEHICLE)
) -> DataFrame:
    """Evaluate the stored curve at the bin centres, returning ``bin_values`` per readout and family.

    ``bin_values`` is null if the fit failed, a parameter is missing or a width is not positive.
    """
    widths_sql = ", ".join(_parameter("sigma", bin_no) for bin_no in _BIN_NUMBERS)
    peak_params_sql = f"slice(pars, {len(FIT_ERRORS) + 1}, size(pars))"
    is_valid = f"pars IS NOT NULL AND NOT {_error('mse')} <=> {FAILED} AND {is_complete(peak_params_sql)} AND least({widths_sql}) > 0"
    nonzero_bins_sql = ", ".join(
        f"IF({_parameter('amp', bin_no)} != 0, {bin_no}, 0)" for bin_no in _BIN_NUMBERS
    )
    terms_sql = peak_terms(*(_parameter(name, "bin") for name in PEAK_PARAMETERS))
    return (
        parameter_rows(df, keep_cols)
        .selectExpr(
            "*",
            f"IF({is_valid}, array_remove(array({nonzero_bins_sql}), 0), NULL) AS bins",
        )
        .selectExpr("*", f"transform(bins, bin -> {terms_sql}) AS peaks")
        .withColumn(
            "bin_values",
            F.expr(f"IF(peaks IS NULL, NULL, {evaluate_curve('peaks', CENTRES)})"),
        )
        .select(*quote_identifiers(keep_cols), "family", "bin_values")
    )


def fit_quality(df: DataFrame) -> DataFrame:
    """Count broken, failed, undefined and fitted arrays per family, and summarize the errors of the fitted ones."""
    outcome_sql = f"""
        CASE WHEN pars IS NULL THEN 'broken'
             WHEN {_error('mse')} = {FAILED} THEN 'failed'
             WHEN {is_finite(_error('mse'))} AND {is_finite(_error('mape'))} THEN 'fitted'
             ELSE 'undefined' END
    """
    all_families_df = create_local_df(
        df.sparkSession, [(family.name,) for family in FAMILIES], "family string"
    )
    return (
        parameter_rows(df, ())
        .selectExpr("*", f"{outcome_sql} AS outcome")
        .selectExpr(
            "family",
            "outcome",
            *(f"IF(outcome = 'fitted', {_error(e)}, NULL) AS {e}" for e in FIT_ERRORS),
        )
        .unionByName(all_families_df, allowMissingColumns=True)
        .groupBy("family")
        .agg(
            *(
                F.expr(f"count_if(outcome = '{name}') AS n_{name}")
                for name in _FIT_OUTCOMES
            ),
            F.expr("avg(mape) AS mean_mape"),
            F.expr(f"percentile_approx(mse, 0.5, {_QUANTILE_ACCURACY}) AS mse_p50"),
            F.expr(
                f"percentile_approx(mape, array(0.5, 0.95), {_QUANTILE_ACCURACY}) AS mape_quantiles"
            ),
        )
        .selectExpr(
            "* EXCEPT (mape_quantiles)",
            "mape_quantiles[0] AS mape_p50",
            "mape_quantiles[1] AS mape_p95",
        )
    )


def peak_drift(df: DataFrame) -> DataFrame:
    """Compute the mean position and annual drift of the highest-amplitude peak per vehicle and family."""
    amplitudes_sql = ", ".join(
        f"IF({_has_peak(bin_no)} AND {is_finite(_parameter('mean', bin_no))}, {_parameter('amp', bin_no)}, NULL)"
        for bin_no in _BIN_NUMBERS
    )
    valid_df = df.filter(f"{VEHICLE} IS NOT NULL AND readout_time IS NOT NULL")
    return (
        parameter_rows(
            valid_df.withColumn("time", F.expr("double(unix_micros(readout_time))")),
            [VEHICLE, "time"],
        )
        .selectExpr("*", f"explode(array(array({amplitudes_sql}))) AS amps")
        .selectExpr("*", "int(array_position(amps, array_max(amps))) AS bin")
        .filter("bin > 0")
        .selectExpr(
            VEHICLE, "family", "time", "bin", f"{_parameter('mean', 'bin')} AS position"
        )
        .groupBy(VEHICLE, "family")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("bit_count(bit_or(shiftleft(1, bin))) AS n_bins"),
            F.expr("avg(position) AS mean_position"),
            F.expr(
                f"{regression_slope('position', 'time')} * {_DAYS_PER_YEAR * MICROS_PER_DAY}D AS drift_per_year"
            ),
        )
    )


def peak_areas() -> Variables:
    """Return one variable per family: the sum of its peak amplitudes, which grows with the histogram total."""

    def area_sql(family: Family) -> str:
        amplitude_sum = array_sum(
            f"transform({integers(family.grid.bins)}, bin -> {_parameter('amp', 'bin', family.name)})"
        )
        return f"IF({_has_expected_length(family)} AND NOT get({family.name}, 0) <=> {FAILED}, {amplitude_sum}, NULL)"

    return Variables(
        tuple(f"{family.name}_area" for family in FAMILIES),
        double_array(map(area_sql, FAMILIES)),
    )


def _has_expected_length(family: Family) -> str:
    return f"size({family.name}) = {len(family.parameters)}"


def _valid_array_or_null(family: Family) -> str:
    return f"IF({_has_expected_length(family)}, CAST({family.name} AS ARRAY<DOUBLE>), NULL)"


def _error(name: str) -> str:
    return f"get(pars, {FIT_ERRORS.index(name)})"


def _parameter(name: str, bin_no: int | str, params_col: str = "pars") -> str:
    return f"get({params_col}, {len(FIT_ERRORS) + PEAK_PARAMETERS.index(name)} + {len(PEAK_PARAMETERS)} * ({bin_no} - 1))"


def _has_peak(bin_no: int | str) -> str:
    amp = _parameter("amp", bin_no)
    return f"({amp} > 0 AND {is_finite(amp)})"
