"""Traffic summaries per expressway and time window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import report_count, time_xway_order
from roadwatch.functions.time import event_time, hour_of, window_start
from roadwatch.operators.sketches import distinct_estimate, quantile_estimates
from roadwatch.plans import params
from roadwatch.schema import EASTBOUND, EXIT_LANE, HOUR_SECONDS
from roadwatch.sources.tables import read_reports


def windowed_report_counts(reports: DataFrame, window_seconds: int) -> DataFrame:
    """All reports per expressway in tumbling windows: (window_start, xway, report_count, vehicles)."""
    if not isinstance(window_seconds, int) or window_seconds <= 0:
        raise ValueError("window_seconds must be a positive integer")
    return reports.groupBy(window_start("time", window_seconds).alias("window_start"), "xway").agg(
        report_count().alias("report_count"), F.countDistinct("vid").alias("vehicles")
    )


def window_first_reports(reports: DataFrame) -> DataFrame:
    """Per hour and expressway, the first report: smallest time, then vid, speed, lane, dir, seg.

    Two steps keep the heavy part a hash aggregate: find each group's first
    time, then choose among the (few) reports made at exactly that time.
    The per-group table joined back is small (one row per hour and
    expressway) and adaptive execution broadcasts it.
    """
    keyed = reports.withColumn("hour", hour_of("time"))
    starts = keyed.groupBy("hour", "xway").agg(F.min("time").alias("time"))
    at_start = keyed.join(starts, on=["hour", "xway", "time"], how="left_semi")
    first = at_start.groupBy("hour", "xway").agg(
        F.min(F.struct("time", "vid", "speed", "lane", "dir", "seg")).alias("_r")
    )
    return first.select("hour", "xway", *[F.col(f"_r.{c}").alias(c) for c in ("time", "vid", "speed", "lane", "dir", "seg")])


def report_event_times(reports: DataFrame) -> DataFrame:
    """Each distinct report time with its event timestamp, hour start and report count."""
    return reports.groupBy("time").agg(report_count().alias("reports")).select(
        "time",
        event_time("time").alias("event_time"),
        window_start("time", HOUR_SECONDS).alias("hour_start"),
        "reports",
    )


def xway_hour_summary(reports: DataFrame) -> DataFrame:
    """Reports, vehicles, mean and top speed, exit-lane and eastbound reports per hour and expressway."""
    return reports.groupBy(hour_of("time").alias("hour"), "xway").agg(
        report_count().alias("reports"),
        F.countDistinct("vid").alias("vehicles"),
        F.avg(F.col("speed").cast("double")).alias("mean_speed"),
        F.max("speed").alias("max_speed"),
        F.count(F.when(F.col("lane") == EXIT_LANE, F.lit(1))).alias("exit_reports"),
        F.count(F.when(F.col("dir") == EASTBOUND, F.lit(1))).alias("eastbound_reports"),
    )


def top_vehicle_reporters(reports: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vehicle ids with the most reports: (rank, vid, report_count, share).

    Per-vehicle counts are combined map-side; the top ``n`` are taken with a
    bounded per-task top-n; the share divides by the total row count, which
    Spark evaluates once as a scalar subquery.
    """
    counts = reports.groupBy("vid").agg(report_count().alias("report_count"))
    total = reports.agg(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("report_count").desc(), F.col("vid").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("report_count").desc(), F.col("vid").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "vid", "report_count",
        (F.col("report_count") / total.cast("double")).alias("share"),
    )


def vehicle_xway_switches(reports: DataFrame) -> DataFrame:
    """Vehicles reporting on two or more expressways within one hour.

    Aggregates per (hour, vid, xway) first, so the distinct count is a
    second small aggregation rather than a distinct over all reports.
    """
    per_xway = reports.groupBy(hour_of("time").alias("hour"), "vid", "xway").agg(
        report_count().alias("_n"), F.min(time_xway_order()).alias("_first")
    )
    return (
        per_xway.groupBy("hour", "vid")
        .agg(
            F.count(F.lit(1)).alias("xways"),
            F.min_by("xway", "_first").alias("credited_xway"),
            F.sum("_n").alias("reports"),
        )
        .where(F.col("xways") >= 2)
    )


def segment_speed_quantiles_approx(reports: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile speed per hour, expressway and segment.

    Rank error is at most ``reports / accuracy`` per group.
    """
    q = quantile_estimates("speed", [0.5, 0.9], accuracy)
    return (
        reports.groupBy(hour_of("time").alias("hour"), "xway", "seg")
        .agg(report_count().alias("reports"), q.alias("_q"))
        .select("hour", "xway", "seg", "reports", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def distinct_vehicles_per_xway_approx(reports: DataFrame, relative_sd: float = 0.005) -> DataFrame:
    """Per expressway: exact report count and estimated distinct vehicles."""
    return reports.groupBy("xway").agg(
        report_count().alias("reports"),
        F.greatest(distinct_estimate("vid", relative_sd), F.lit(1)).cast("long").alias("vehicles_est"),
    )


def run_windowed_report_counts(spark: SparkSession, folder: str) -> DataFrame:
    return windowed_report_counts(read_reports(spark, folder), params.COUNT_WINDOW_SECONDS)


def run_window_first_reports(spark: SparkSession, folder: str) -> DataFrame:
    return window_first_reports(read_reports(spark, folder))


def run_report_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return report_event_times(read_reports(spark, folder))


def run_xway_hour_summary(spark: SparkSession, folder: str) -> DataFrame:
    return xway_hour_summary(read_reports(spark, folder))


def run_top_vehicle_reporters(spark: SparkSession, folder: str) -> DataFrame:
    return top_vehicle_reporters(read_reports(spark, folder))


def run_vehicle_xway_switches(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_xway_switches(read_reports(spark, folder))


def run_segment_speed_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speed_quantiles_approx(read_reports(spark, folder))


def run_distinct_vehicles_per_xway_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_vehicles_per_xway_approx(read_reports(spark, folder))


WINDOWED_REPORT_COUNTS_SQL = """
SELECT CAST(600 * floor("time" / 600) AS BIGINT) AS window_start, xway,
       count(*) AS report_count, count(DISTINCT vid) AS vehicles
FROM position_reports GROUP BY 1, 2
"""

WINDOW_FIRST_REPORTS_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, xway,
       arg_min("time", ("time", vid, speed, lane, dir, seg)) AS "time",
       arg_min(vid, ("time", vid, speed, lane, dir, seg)) AS vid,
       arg_min(speed, ("time", vid, speed, lane, dir, seg)) AS speed,
       arg_min(lane, ("time", vid, speed, lane, dir, seg)) AS lane,
       arg_min(dir, ("time", vid, speed, lane, dir, seg)) AS dir,
       arg_min(seg, ("time", vid, speed, lane, dir, seg)) AS seg
FROM position_reports GROUP BY 1, 2
"""

REPORT_EVENT_TIMES_SQL = """
SELECT "time", make_timestamp(CAST("time" AS BIGINT) * 1000000) AS event_time,
       CAST(3600 * floor("time" / 3600) AS BIGINT) AS hour_start, count(*) AS reports
FROM position_reports GROUP BY "time"
"""

XWAY_HOUR_SUMMARY_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, xway, count(*) AS reports,
       count(DISTINCT vid) AS vehicles, avg(CAST(speed AS DOUBLE)) AS mean_speed,
       max(speed) AS max_speed, count(*) FILTER (WHERE lane = 4) AS exit_reports,
       count(*) FILTER (WHERE dir = 0) AS eastbound_reports
FROM position_reports GROUP BY 1, 2
"""

TOP_VEHICLE_REPORTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY report_count DESC, vid) AS INTEGER) AS rank,
       vid, report_count, report_count / (SELECT count(*) FROM position_reports) AS share
FROM (SELECT vid, count(*) AS report_count FROM position_reports GROUP BY vid)
ORDER BY report_count DESC, vid LIMIT 10
"""

VEHICLE_XWAY_SWITCHES_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, vid, count(DISTINCT xway) AS xways,
       first(xway ORDER BY "time", xway) AS credited_xway, count(*) AS reports
FROM position_reports GROUP BY 1, 2
HAVING count(DISTINCT xway) >= 2
"""
