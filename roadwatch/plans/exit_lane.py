"""Exit-lane reports per expressway and hour: where and when vehicles leave.

Counts are of reports, not distinct vehicles: a vehicle reporting twice in
the exit lane counts twice, as does a retransmitted report.  Hours are
half-open and aligned to time 0.  Each group is stamped with the time of its
first exit-lane report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import aggregate_lists, first_time, ordered_vids, report_count
from roadwatch.functions.time import hour_of
from roadwatch.operators import filters
from roadwatch.operators.dedup import dedup_reports
from roadwatch.operators.sketches import distinct_estimate
from roadwatch.schema import EXIT_LANE
from roadwatch.sources.tables import read_reports


def exit_lane_counts(reports: DataFrame) -> DataFrame:
    """(first_time, xway, lane, report_count) per hour and expressway."""
    return (
        filters.exit_lane(reports)
        .groupBy(hour_of("time").alias("_hour"), "xway")
        .agg(first_time().alias("first_time"), report_count().alias("report_count"))
        .select("first_time", "xway", F.lit(EXIT_LANE).cast("int").alias("lane"), "report_count")
    )


def exit_lane_counts_by_segment(reports: DataFrame) -> DataFrame:
    """Exit-lane counts broken down further by direction and segment."""
    return (
        filters.exit_lane(reports)
        .groupBy(hour_of("time").alias("hour"), "xway", "dir", "seg")
        .agg(first_time().alias("first_time"), report_count().alias("report_count"))
    )


def exit_lane_distinct_vehicles(reports: DataFrame) -> DataFrame:
    """Distinct vehicles (and reports) in the exit lane per hour and expressway."""
    return (
        filters.exit_lane(reports)
        .groupBy(hour_of("time").alias("_hour"), "xway")
        .agg(
            first_time().alias("first_time"),
            F.countDistinct("vid").alias("vehicles"),
            report_count().alias("reports"),
        )
        .select("first_time", "xway", "vehicles", "reports")
    )


def exit_lane_distinct_vehicles_approx(reports: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`exit_lane_distinct_vehicles` with a HyperLogLog estimate, for huge inputs."""
    return (
        filters.exit_lane(reports)
        .groupBy(hour_of("time").alias("_hour"), "xway")
        .agg(first_time().alias("first_time"), distinct_estimate("vid", relative_sd).alias("vehicles_est"))
        .select("first_time", "xway", F.greatest(F.col("vehicles_est"), F.lit(1)).cast("long").alias("vehicles_est"))
    )


def exit_lane_counts_dedup(reports: DataFrame) -> DataFrame:
    """Exit-lane counts after collapsing retransmitted copies of reports.

    The lane filter runs before the distinct so only exit-lane rows are
    shuffled for de-duplication.
    """
    return exit_lane_counts(dedup_reports(filters.exit_lane(reports)))


def window_vehicle_lists(reports: DataFrame) -> DataFrame:
    """Per hour and expressway, the exit-lane vehicle ids ordered by (time, vid), repeats kept.

    The list holds one entry per report and is never truncated, so its size
    grows with the busiest hour of the busiest expressway.
    """
    exits = filters.exit_lane(reports).withColumn("hour", hour_of("time"))
    return aggregate_lists(exits, ["hour", "xway"], [ordered_vids().alias("vids")])


def run_exit_lane_counts(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_counts(read_reports(spark, folder))


def run_exit_lane_counts_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_counts_by_segment(read_reports(spark, folder))


def run_exit_lane_distinct_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_distinct_vehicles(read_reports(spark, folder))


def run_exit_lane_distinct_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_distinct_vehicles_approx(read_reports(spark, folder))


def run_exit_lane_counts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return exit_lane_counts_dedup(read_reports(spark, folder))


def run_window_vehicle_lists(spark: SparkSession, folder: str) -> DataFrame:
    return window_vehicle_lists(read_reports(spark, folder))


EXIT_LANE_COUNTS_SQL = """
SELECT min("time") AS first_time, xway, CAST(4 AS INTEGER) AS lane, count(*) AS report_count
FROM position_reports
WHERE lane = 4
GROUP BY CAST(floor("time" / 3600) AS BIGINT), xway
"""

EXIT_LANE_COUNTS_BY_SEGMENT_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, xway, dir, seg,
       min("time") AS first_time, count(*) AS report_count
FROM position_reports
WHERE lane = 4
GROUP BY 1, 2, 3, 4
"""

EXIT_LANE_DISTINCT_VEHICLES_SQL = """
SELECT min("time") AS first_time, xway, count(DISTINCT vid) AS vehicles, count(*) AS reports
FROM position_reports
WHERE lane = 4
GROUP BY CAST(floor("time" / 3600) AS BIGINT), xway
"""

EXIT_LANE_COUNTS_DEDUP_SQL = """
SELECT min("time") AS first_time, xway, CAST(4 AS INTEGER) AS lane, count(*) AS report_count
FROM (SELECT DISTINCT * FROM position_reports) AS d
WHERE lane = 4
GROUP BY CAST(floor("time" / 3600) AS BIGINT), xway
"""

WINDOW_VEHICLE_LISTS_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, xway,
       list(vid ORDER BY "time", vid) AS vids
FROM position_reports
WHERE lane = 4
GROUP BY 1, 2
"""
