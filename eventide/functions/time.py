"""Event-time arithmetic on Spark columns.

Window sizes are given as milliseconds (int), ``datetime.timedelta`` or
Spark interval text such as ``"5 seconds"`` or ``"1 hour"``.  Windows are
tumbling, aligned to 1970-01-01 00:00:00 UTC, start inclusive and end
exclusive, matching ``F.window``.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MS = {
    "ms": 1,
    "millisecond": 1,
    "milliseconds": 1,
    "s": 1000,
    "sec": 1000,
    "second": 1000,
    "seconds": 1000,
    "m": 60_000,
    "min": 60_000,
    "minute": 60_000,
    "minutes": 60_000,
    "h": 3_600_000,
    "hour": 3_600_000,
    "hours": 3_600_000,
    "d": 86_400_000,
    "day": 86_400_000,
    "days": 86_400_000,
}


def duration_ms(size, least: int = 1) -> int:
    """Window size in whole milliseconds, at least ``least``."""
    if isinstance(size, bool):
        raise TypeError("window size must be a duration, not a bool")
    if isinstance(size, int):
        ms = size
    elif isinstance(size, dt.timedelta):
        ms = int(size / dt.timedelta(milliseconds=1))
    else:
        match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(size))
        if not match or match.group(2).lower() not in _UNIT_MS:
            raise ValueError(f"cannot read window size {size!r}")
        ms = int(match.group(1)) * _UNIT_MS[match.group(2).lower()]
    if ms < least:
        raise ValueError("window size must be positive" if least else "delay must not be negative")
    return ms


def window_start(event_time: Column, size) -> Column:
    """Start of the tumbling window holding ``event_time``."""
    size_us = duration_ms(size) * 1000
    micros = F.unix_micros(event_time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size_us)))


def window_end(start: Column, size) -> Column:
    """End (exclusive) of the window starting at ``start``."""
    return F.timestamp_micros(F.unix_micros(start) + F.lit(duration_ms(size) * 1000))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole milliseconds (BIGINT)."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("bigint")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its whole UTC hour (any era)."""
    return window_start(ts, 3_600_000)


def after(at: Column, delay) -> Column:
    """The time ``delay`` after ``at``."""
    return at + F.expr(f"INTERVAL {duration_ms(delay, least=0) / 1000} SECONDS")
