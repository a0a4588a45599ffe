"""Event-time helpers.

Report times are whole seconds.  Windows are tumbling, half-open and aligned
to time 0, so the window of ``t`` for length ``n`` is ``floor(t / n)``.  The
arithmetic stays integral (exact for the whole 64-bit range) instead of
going through doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import HOUR_SECONDS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(n) -> Column:
    return n if isinstance(n, Column) else F.lit(n)


def floor_div(c, n) -> Column:
    """``floor(c / n)`` for integers and positive ``n``, exact over the whole 64-bit range."""
    c, n = _col(c), _lit(n)
    return F.call_function("div", c, n) - F.when(c % n < 0, 1).otherwise(0)


def window_index(time="time", seconds=HOUR_SECONDS) -> Column:
    """Index of the tumbling window holding ``time``."""
    return floor_div(time, seconds)


def window_start(time="time", seconds=HOUR_SECONDS) -> Column:
    """First second of the tumbling window holding ``time``."""
    t = _col(time)
    return t - F.pmod(t, _lit(seconds))


def hour_of(time="time") -> Column:
    """Hour index of a report time."""
    return window_index(time, HOUR_SECONDS)


def event_time(time="time") -> Column:
    """Seconds since 1970-01-01 UTC as a timestamp instant (zone independent)."""
    return F.timestamp_seconds(_col(time))
