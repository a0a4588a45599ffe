"""Aggregate expressions used by the report queries.

All of them are Spark built-ins with fixed-width buffers where possible, so
the planner keeps a hash aggregate with a map-side partial step: a hot
group (vehicle 0, expressway 0) is combined inside each task before the
shuffle instead of being gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def report_count() -> Column:
    """Number of reports; repeated rows count each time."""
    return F.count(F.lit(1))


def first_time(time="time") -> Column:
    """Time of the earliest report in the group."""
    return F.min(_col(time))


def time_xway_order(time="time", xway="xway") -> Column:
    """Single sortable key for the pair (time, xway).

    Packed into a 38-digit decimal (time * 2^32 + xway offset) so that a
    min_by over it keeps a fixed-width hash-aggregate buffer, which a struct
    ordering would not.
    """
    t = _col(time).cast("decimal(38,0)")
    x = _col(xway).cast("long") + F.lit(_TWO_31)
    return t * F.lit(_TWO_32) + x


def credited_xway(time="time", xway="xway") -> Column:
    """Expressway of the group's report with the smallest (time, xway)."""
    return F.min_by(_col(xway), time_xway_order(time, xway))


def integer_average(speed="speed") -> Column:
    """sum(speed) / count truncated toward zero, as an int; sums are 64-bit."""
    return F.call_function("div", F.sum(_col(speed).cast("long")), F.count(F.lit(1))).cast("int")


def ordered_vids(time="time", vid="vid") -> Column:
    """Array of vehicle ids ordered by (time, vid), one entry per report."""
    pairs = F.sort_array(F.collect_list(F.struct(_col(time).alias("t"), _col(vid).alias("v"))))
    return F.transform(pairs, lambda p: p["v"])


def render_vid_list(vids) -> Column:
    """Render an id array as ``[a - b - c]``."""
    as_text = F.transform(_col(vids), lambda v: v.cast("string"))
    return F.concat(F.lit("["), F.array_join(as_text, " - "), F.lit("]"))


def speed_rank_key(avg_speed="avg_speed", vid="vid") -> Column:
    """Long key ordering vehicles by avg_speed descending, then vid ascending.

    The larger key wins: ``avg * 2^32 + (2^32 - 1 - (vid + 2^31))`` fits a
    signed 64-bit value for every int pair, so max() over it is a plain
    fixed-width aggregate.
    """
    a = _col(avg_speed).cast("long")
    v = _col(vid).cast("long") + F.lit(_TWO_31)
    return a * F.lit(_TWO_32) + (F.lit(_TWO_32 - 1) - v)


def vid_from_rank_key(key) -> Column:
    """Recover the vid packed by :func:`speed_rank_key`."""
    low = F.pmod(_col(key), F.lit(_TWO_32))
    return (F.lit(_TWO_32 - 1) - low - F.lit(_TWO_31)).cast("int")


def avg_from_rank_key(key) -> Column:
    """Recover the avg_speed packed by :func:`speed_rank_key`."""
    k = _col(key)
    return F.call_function("div", k - F.pmod(k, F.lit(_TWO_32)), F.lit(_TWO_32)).cast("int")


def aggregate_lists(df, keys: list, aggregates: list):
    """Group ``df`` by ``keys`` for aggregates that build per-group lists.

    A map-side partial step cannot shrink a list (a partial list is as
    large as its rows), so the rows are hash-partitioned by the group key
    first and each list is built once, after the shuffle, in parallel.
    """
    return df.repartition(*keys).groupBy(*keys).agg(*aggregates)
