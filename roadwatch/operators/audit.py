"""Data-quality checks on reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import DOMAINS, REPORT_COLUMNS


def _violation(name: str):
    low, high = DOMAINS[name]
    c = F.col(name)
    bad = F.lit(False)
    if low is not None:
        bad = bad | (c < F.lit(low))
    if high is not None:
        bad = bad | (c > F.lit(high))
    # A missing value is not a domain violation (only pos may be null).
    return F.coalesce(bad, F.lit(False))


def domain_problems(reports: DataFrame) -> DataFrame:
    """Reports with a value outside the documented domains.

    ``problems`` lists the failing column names in field order, comma
    separated without spaces (e.g. ``speed`` for a 255 mph sensor error).
    """
    flags = [F.when(_violation(name), F.lit(name)) for name in REPORT_COLUMNS]
    return (
        reports.select(*REPORT_COLUMNS, F.concat_ws(",", *flags).alias("problems"))
        .where(F.col("problems") != "")
    )
