"""SQL expressions for the UTC calendar fields of a timestamp, independent of the session time zone."""

MICROS_PER_DAY = 86_400_000_000

# Day 0 of the Unix epoch is a Thursday.
_EPOCH_DAYS_AFTER_MONDAY = 3


def _epoch_day(timestamp: str) -> str:
    micros = f"unix_micros({timestamp})"
    return f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY})"


def utc_week_start(timestamp: str) -> str:
    """Return the Monday of the timestamp's UTC week."""
    day = _epoch_day(timestamp)
    return f"date_from_unix_date({day} - pmod({day} + {_EPOCH_DAYS_AFTER_MONDAY}, 7))"


def utc_month(timestamp: str) -> str:
    """Format the timestamp's UTC month as ``yyyy-MM``."""
    return f"date_format(date_from_unix_date({_epoch_day(timestamp)}), 'yyyy-MM')"
