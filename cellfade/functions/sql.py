"""Literals, identifiers and arithmetic. Null, NaN and infinite values all count as missing."""

from collections.abc import Iterable

INFINITY = "double('Infinity')"

_TERMS_PER_CHAIN = 16


def quote_identifier(name: str) -> str:
    """A column name as an identifier, whatever characters it holds."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Column names as identifiers."""
    return [quote_identifier(name) for name in names]


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def number(value: float) -> str:
    """A double literal."""
    return f"({float(value)!r}D)"


def texts(values: Iterable[str]) -> str:
    """A literal array of strings."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def integers(values: Iterable[int]) -> str:
    """A literal array of integers."""
    return f"CAST(array({', '.join(map(str, values))}) AS ARRAY<INT>)"


def numbers(values: Iterable[float]) -> str:
    """A literal array of doubles."""
    return double_array(map(number, values))


def double_array(expressions: Iterable[str]) -> str:
    """An array of doubles made of numeric expressions. Casting the first widens all the others."""
    items = (
        f"double({item})" if position == 0 else item
        for position, item in enumerate(expressions)
    )
    return f"CAST(array({', '.join(items)}) AS ARRAY<DOUBLE>)"


def is_finite(value: str) -> str:
    """True for a present value, and false or null for a missing one. NaN sorts above infinity."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """The value, or null if it is missing."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def valid_counter_or_null(value: str) -> str:
    """The value of a lifetime counter, or null if it is missing or negative."""
    return f"IF({value} >= 0 AND {value} < {INFINITY}, {value}, NULL)"


def is_complete(values: str) -> str:
    """Whether no element of an array is missing. A vain search gives null if the array holds a null."""
    return f"(array_contains({values}, -{INFINITY}) <=> false AND array_max({values}) < {INFINITY})"


def nullify_non_finite(values: str) -> str:
    """The array with null for each missing element. Most arrays have none and are not rebuilt."""
    return f"IF({is_complete(values)}, {values}, transform({values}, item -> {finite_or_null('item')}))"


def count_missing(values: str) -> str:
    """The number of missing elements in an array."""
    return f"IF({is_complete(values)}, 0, size({values}) - size(filter({values}, item -> {is_finite('item')})))"


def round_half_even(value: str, decimals: int) -> str:
    """Round halves to even in double precision, without the decimal conversion of ``bround``."""
    scale = number(10**decimals)
    return f"IF(abs({value}) < {number(2**53)} / {scale}, rint(({value}) * {scale}) / {scale}, {value})"


def sum_terms(terms: Iterable[str]) -> str:
    """The sum of the terms. Long sums are bracketed in halves to keep the expression tree shallow."""
    terms = list(terms)
    if len(terms) <= _TERMS_PER_CHAIN:
        return f"({' + '.join(terms) or '0D'})"
    half = len(terms) // 2
    return f"({sum_terms(terms[:half])} + {sum_terms(terms[half:])})"


def sum_finite(values: Iterable[str]) -> str:
    """The sum of the values that are not missing, or null if all are."""
    present = [finite_or_null(value) for value in values]
    return f"IF(coalesce({', '.join(present)}) IS NULL, NULL, {sum_terms(f'coalesce({value}, 0D)' for value in present)})"


def array_sum(values: str) -> str:
    """The sum of an array's elements; null if one is."""
    return f"aggregate({values}, 0D, (partial, item) -> partial + item)"
