"""Row filters and projections over position reports.

Each is a plain predicate so Catalyst can merge them and push them into the
Parquet scan (they show up as PushedFilters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import EASTBOUND, EXIT_LANE


def exit_lane(df: DataFrame) -> DataFrame:
    """Reports made in the exit lane (lane 4)."""
    return df.where(F.col("lane") == EXIT_LANE)


def eastbound(df: DataFrame) -> DataFrame:
    """Reports travelling east (direction 0)."""
    return df.where(F.col("dir") == EASTBOUND)


def segment_range(df: DataFrame, start_segment: int, end_segment: int) -> DataFrame:
    """Reports with start_segment <= seg <= end_segment; a reversed range keeps nothing."""
    return df.where((F.col("seg") >= F.lit(start_segment)) & (F.col("seg") <= F.lit(end_segment)))


def over_speed(df: DataFrame, speed_limit: int) -> DataFrame:
    """Reports whose instantaneous speed is strictly above the limit."""
    return df.where(F.col("speed") > F.lit(speed_limit))


def segment(df: DataFrame, seg: int) -> DataFrame:
    """Reports from one segment, any lane or direction."""
    return df.where(F.col("seg") == F.lit(seg))


def vehicle_speed(df: DataFrame) -> DataFrame:
    """Project a per-vehicle average to (vid, xway, avg_speed), dropping its time."""
    return df.select("vid", "xway", "avg_speed")


def require_int(name: str, value) -> int:
    """Validate a job parameter up front, before any data is read."""
    if value is None or isinstance(value, bool) or not isinstance(value, int):
        raise ValueError(f"parameter {name} must be an integer, got {value!r}")
    return value
