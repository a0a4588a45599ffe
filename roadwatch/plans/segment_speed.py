"""Per-vehicle hourly average speeds in a segment, and the fastest vehicles.

Averages are per vehicle only: a vehicle seen on two expressways within the
hour gets one pooled average, credited to the expressway of its report with
the smallest (time, xway).  The average is ``sum(speed) / count`` truncated
toward zero, so comparisons between vehicles use truncated values (70.5
ties 70).  Vehicle 0 (shared by unconfigured transponders) is one vehicle
like any other; its groups are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import credited_xway, integer_average, report_count
from roadwatch.functions.time import hour_of
from roadwatch.operators import filters
from roadwatch.operators.ranking import fastest_per_group, ties_per_group, top_k_per_group
from roadwatch.plans import params
from roadwatch.session import materialize
from roadwatch.sources.tables import read_reports, read_segment_watches


def vehicle_hour_averages(reports: DataFrame, extra_keys: tuple = ()) -> DataFrame:
    """(extra_keys..., hour, vid, xway, avg_speed, report_count) per vehicle and hour."""
    return reports.groupBy(*extra_keys, hour_of("time").alias("hour"), "vid").agg(
        credited_xway().alias("xway"),
        integer_average().alias("avg_speed"),
        report_count().alias("report_count"),
    )


def segment_averages(reports: DataFrame, segment: int) -> DataFrame:
    """Hourly per-vehicle averages over the reports of one segment."""
    filters.require_int("segment", segment)
    return vehicle_hour_averages(filters.segment(reports, segment))


def segment_average_speed(reports: DataFrame, segment: int) -> DataFrame:
    """(vid, xway, avg_speed) per vehicle and hour; the hour is not output."""
    return filters.vehicle_speed(segment_averages(reports, segment))


def segment_fastest_vehicle(reports: DataFrame, segment: int) -> DataFrame:
    """(vid, xway, avg_speed): the fastest vehicle per hour and credited expressway."""
    best = fastest_per_group(segment_averages(reports, segment), ["hour", "xway"])
    return filters.vehicle_speed(best)


def segment_fastest_ties(reports: DataFrame, segment: int) -> DataFrame:
    """(hour, xway, vid, avg_speed, tied): every vehicle sharing the hourly maximum."""
    ties = ties_per_group(materialize(segment_averages(reports, segment)), ["hour", "xway"])
    return ties.select("hour", "xway", "vid", "avg_speed", "tied")


def top_k_fastest_vehicles(reports: DataFrame, segment: int, k: int) -> DataFrame:
    """(hour, xway, rank, vid, avg_speed) for the k fastest vehicles per hour and expressway."""
    ranked = top_k_per_group(segment_averages(reports, segment), ["hour", "xway"], k)
    return ranked.select("hour", "xway", "rank", "vid", "avg_speed")


def hourly_max_average_by_xway(reports: DataFrame, segment: int) -> DataFrame:
    """Per hour and credited expressway: highest and lowest average and vehicle count."""
    return segment_averages(reports, segment).groupBy("hour", "xway").agg(
        F.max("avg_speed").alias("max_avg_speed"),
        F.min("avg_speed").alias("min_avg_speed"),
        F.count(F.lit(1)).alias("vehicles"),
    )


def segment_speed_all(reports: DataFrame) -> DataFrame:
    """The segment job for every segment at once: one row per (seg, hour, vid)."""
    return vehicle_hour_averages(reports, extra_keys=("seg",)).select(
        "seg", "hour", "vid", "xway", "avg_speed", "report_count"
    )


def segment_fastest_all(reports: DataFrame) -> DataFrame:
    """Fastest vehicle per (seg, hour, credited xway), with the vehicle count."""
    best = fastest_per_group(segment_speed_all(reports), ["seg", "hour", "xway"])
    return best.select("seg", "hour", "xway", "vid", "avg_speed", "vehicles")


def vehicle_hour_speed(reports: DataFrame) -> DataFrame:
    """Each vehicle's hourly average over the whole road: (hour, vid, xway, avg_speed, report_count)."""
    return vehicle_hour_averages(reports)


def segment_watch_job(reports: DataFrame, watches: DataFrame) -> DataFrame:
    """Hourly per-vehicle averages for every watched segment, flagging the fastest.

    Reports are first narrowed to watched segments and averaged once per (seg, hour, vid);
    the averages are then fanned out to the watches, so a segment watched
    twice is computed once.  ``is_fastest`` marks one vehicle per watch,
    hour and expressway: highest average, smaller vid on ties.
    """
    usable = watches.where(F.col("segment").isNotNull()).select("watch_id", "segment")
    watched = reports.join(usable.select(F.col("segment").alias("seg")).distinct(), "seg", "left_semi")
    averages = materialize(vehicle_hour_averages(watched, extra_keys=("seg",)))
    best = fastest_per_group(averages, ["seg", "hour", "xway"]).select(
        "seg", "hour", "xway", F.col("vid").alias("_best_vid"))
    flagged = averages.join(best, on=["seg", "hour", "xway"], how="left").withColumn(
        "is_fastest", F.coalesce(F.col("vid") == F.col("_best_vid"), F.lit(False)))
    per_watch = flagged.join(usable, F.col("seg") == F.col("segment"))
    return per_watch.select("watch_id", "hour", "vid", "xway", "avg_speed", "report_count", "is_fastest")


def run_segment_average_speed(spark: SparkSession, folder: str) -> DataFrame:
    return segment_average_speed(read_reports(spark, folder), params.WATCHED_SEGMENT)


def run_segment_fastest_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    return segment_fastest_vehicle(read_reports(spark, folder), params.WATCHED_SEGMENT)


def run_segment_fastest_ties(spark: SparkSession, folder: str) -> DataFrame:
    return segment_fastest_ties(read_reports(spark, folder), params.WATCHED_SEGMENT)


def run_top_k_fastest_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return top_k_fastest_vehicles(read_reports(spark, folder), params.WATCHED_SEGMENT, params.TOP_K)


def run_hourly_max_average_by_xway(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_max_average_by_xway(read_reports(spark, folder), params.WATCHED_SEGMENT)


def run_segment_speed_all(spark: SparkSession, folder: str) -> DataFrame:
    return segment_speed_all(read_reports(spark, folder))


def run_segment_fastest_all(spark: SparkSession, folder: str) -> DataFrame:
    return segment_fastest_all(read_reports(spark, folder))


def run_vehicle_hour_speed(spark: SparkSession, folder: str) -> DataFrame:
    return vehicle_hour_speed(read_reports(spark, folder))


def run_segment_watch_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_watch_job(read_reports(spark, folder), read_segment_watches(spark, folder))


def run_segment_reports(spark: SparkSession, folder: str) -> DataFrame:
    return filters.segment(read_reports(spark, folder), params.WATCHED_SEGMENT)


# Per (hour, vid) averages over one segment's reports, shared by the SQL below.
_SEGMENT_GROUPS = """
WITH g AS (
  SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, vid,
         first(xway ORDER BY "time", xway) AS xway,
         CAST(sign(sum(speed)) * (abs(sum(speed)) // count(*)) AS INTEGER) AS avg_speed,
         count(*) AS report_count
  FROM position_reports WHERE seg = 30 GROUP BY 1, 2
)
"""

SEGMENT_AVERAGE_SPEED_SQL = _SEGMENT_GROUPS + "SELECT vid, xway, avg_speed FROM g"

SEGMENT_FASTEST_VEHICLE_SQL = _SEGMENT_GROUPS + """
SELECT vid, xway, avg_speed FROM g
QUALIFY row_number() OVER (PARTITION BY hour, xway ORDER BY avg_speed DESC, vid) = 1
"""

SEGMENT_FASTEST_TIES_SQL = _SEGMENT_GROUPS + """
SELECT hour, xway, vid, avg_speed, count(*) OVER (PARTITION BY hour, xway) AS tied
FROM (SELECT * FROM g QUALIFY avg_speed = max(avg_speed) OVER (PARTITION BY hour, xway))
"""

TOP_K_FASTEST_VEHICLES_SQL = _SEGMENT_GROUPS + """
SELECT hour, xway, CAST(rank AS INTEGER) AS rank, vid, avg_speed FROM (
  SELECT *, row_number() OVER (PARTITION BY hour, xway ORDER BY avg_speed DESC, vid) AS rank FROM g
) WHERE rank <= 3
"""

HOURLY_MAX_AVERAGE_BY_XWAY_SQL = _SEGMENT_GROUPS + """
SELECT hour, xway, max(avg_speed) AS max_avg_speed, min(avg_speed) AS min_avg_speed,
       count(*) AS vehicles
FROM g GROUP BY hour, xway
"""

_ALL_GROUPS = """
WITH g AS (
  SELECT seg, CAST(floor("time" / 3600) AS BIGINT) AS hour, vid,
         first(xway ORDER BY "time", xway) AS xway,
         CAST(sign(sum(speed)) * (abs(sum(speed)) // count(*)) AS INTEGER) AS avg_speed,
         count(*) AS report_count
  FROM position_reports GROUP BY 1, 2, 3
)
"""

SEGMENT_SPEED_ALL_SQL = _ALL_GROUPS + "SELECT seg, hour, vid, xway, avg_speed, report_count FROM g"

SEGMENT_FASTEST_ALL_SQL = _ALL_GROUPS + """
SELECT seg, hour, xway, vid, avg_speed, count(*) OVER (PARTITION BY seg, hour, xway) AS vehicles
FROM g
QUALIFY row_number() OVER (PARTITION BY seg, hour, xway ORDER BY avg_speed DESC, vid) = 1
"""

VEHICLE_HOUR_SPEED_SQL = """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, vid,
       first(xway ORDER BY "time", xway) AS xway,
       CAST(sign(sum(speed)) * (abs(sum(speed)) // count(*)) AS INTEGER) AS avg_speed,
       count(*) AS report_count
FROM position_reports GROUP BY 1, 2
"""

SEGMENT_WATCH_JOB_SQL = """
WITH g AS (
  SELECT seg, CAST(floor("time" / 3600) AS BIGINT) AS hour, vid,
         first(xway ORDER BY "time", xway) AS xway,
         CAST(sign(sum(speed)) * (abs(sum(speed)) // count(*)) AS INTEGER) AS avg_speed,
         count(*) AS report_count
  FROM position_reports
  WHERE seg IN (SELECT segment FROM segment_watches WHERE segment IS NOT NULL)
  GROUP BY 1, 2, 3
), f AS (
  SELECT *, row_number() OVER (PARTITION BY seg, hour, xway ORDER BY avg_speed DESC, vid) = 1 AS is_fastest
  FROM g
)
SELECT w.watch_id, f.hour, f.vid, f.xway, f.avg_speed, f.report_count, f.is_fastest
FROM f JOIN segment_watches w ON w.segment = f.seg
"""

SEGMENT_REPORTS_SQL = "SELECT * FROM position_reports WHERE seg = 30"
