"""Retransmitted reports: find them and collapse them.

Two reports are copies when all eight fields are equal, a null ``pos``
matching a null ``pos`` (Spark's grouping and distinct treat nulls as equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_COLUMNS


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """One row per set of identical reports arriving more than once, with ``copies``."""
    return (
        reports.groupBy(*REPORT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedup_reports(reports: DataFrame) -> DataFrame:
    """Each distinct report once; reports differing in any field all stay."""
    return reports.select(*REPORT_COLUMNS).distinct()
