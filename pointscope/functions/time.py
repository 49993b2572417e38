"""Spark SQL expression builders for time arithmetic independent of the session time zone."""

from datetime import timedelta


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_start(timestamp: str, period: timedelta) -> str:
    """Return SQL that floors a timestamp to a multiple of ``period`` since the epoch (UTC)."""
    epoch_micros = f"unix_micros({timestamp})"
    return (
        f"timestamp_micros({epoch_micros} - pmod({epoch_micros}, {to_micros(period)}))"
    )


def period_number(timestamp: str, period: timedelta) -> str:
    """Return SQL for the number of whole periods between the epoch and the timestamp."""
    return f"(unix_micros({period_start(timestamp, period)}) DIV {to_micros(period)})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the timestamp's date in UTC."""
    return f"date_from_unix_date(int({period_number(timestamp, timedelta(days=1))}))"


def micros_between(start: str, end: str) -> str:
    """Return SQL for the number of microseconds from ``start`` to ``end``."""
    return f"(unix_micros({end}) - unix_micros({start}))"
