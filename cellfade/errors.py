"""User-facing exceptions and input validation."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


class InputError(ValueError):
    """Raised when an input does not exist, or a required column is missing or has the wrong type."""


class SetupError(RuntimeError):
    """Raised when the Spark session is missing required configuration."""


def require_numeric(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Raise an ``InputError`` listing any of ``columns`` that are missing or not numeric."""
    types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} is {types[name].simpleString() if name in types else 'absent'}"
        for name in dict.fromkeys(columns)
        if not isinstance(types.get(name), NumericType)
    ]
    if errors:
        raise InputError(f"{input_name} lacks numeric columns: {', '.join(errors)}")
