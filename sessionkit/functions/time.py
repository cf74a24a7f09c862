"""Time helpers on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_second(ts: Column | str) -> Column:
    """Whole epoch second of a timestamp, rounded toward minus infinity."""
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def floor_div(c: Column, n: int) -> Column:
    """``floor(c / n)`` as a long, exact for whole numbers below 2**53."""
    return F.floor(c / F.lit(n)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(epoch_second(ts), 86400).cast("int"))


def hour_start(ts: Column | str, hours: int = 1) -> Column:
    """Start of the whole UTC hour (or block of ``hours``) holding the instant."""
    size = 3600 * hours
    return F.timestamp_seconds(floor_div(epoch_second(ts), size) * size)


def parse_utc(text: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Instant of wall-clock text in UTC whatever the session time zone; null when invalid.

    The offset is appended to the text so the parser never applies the
    session zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit(fmt + "XXX"))


def utc_instant(text: str) -> Column:
    """The instant of a ``yyyy-MM-dd HH:mm:ss`` wall-clock text read as UTC."""
    return parse_utc(F.lit(text))
