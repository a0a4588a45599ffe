"""Approximate aggregates for very large inputs.

All are mergeable sketches that Spark builds per task and combines, so the
state per group is bounded no matter how many reports the group holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, relative_sd: float) -> Column:
    """HyperLogLog++ distinct count with the given relative standard deviation."""
    return F.approx_count_distinct(F.col(col), rsd=relative_sd)


def quantile_estimates(col: str, percentages: list[float], accuracy: int = 10000) -> Column:
    """Greenwald-Khanna quantiles; rank error at most 1/accuracy of the group size."""
    return F.percentile_approx(F.col(col), percentages, accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float, max_error_share: float) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated counts.

    Uses a frequent-items sketch (``approx_top_k``) instead of an exact count
    of every distinct value.  The sketch tracks enough items that each
    estimate is within ``max_error_share`` of the row count; a value is
    listed when its estimate reaches ``min_share - max_error_share / 2``, so
    every true heavy hitter is listed and nothing far below the bar is.
    """
    if not 0 < max_error_share < min_share < 1:
        raise ValueError("need 0 < max_error_share < min_share < 1")
    # The sketch's worst-case error is about 3.5 * rows / tracked items; track twice
    # what the bound needs so the error stays well inside max_error_share / 2.
    tracked = 1
    while 3.5 / tracked > max_error_share / 4:
        tracked *= 2
    # More than 1 / (bar) values cannot all reach the bar.
    bar = min_share - max_error_share / 2
    k = int(1 / (bar - max_error_share)) + 1
    summary = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.call_function("approx_top_k", F.col(col), F.lit(k), F.lit(tracked)).alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_it"))
    return items.where(F.col("_it.count") >= F.col("_n") * F.lit(bar)).select(
        F.col("_it.item").alias(col), F.col("_it.count").cast("long").alias("report_count_est")
    )
