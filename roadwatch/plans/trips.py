"""Trips, passages and standstills: runs of successive reports of one vehicle.

Reports are first merged per vehicle, place and second, so repeats cost
nothing.  Runs are then found hour by hour and joined where they go on in the
next hour, so no task sorts all reports of one vehicle id, which many
unconfigured transponders may share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import hour_of
from roadwatch.plans import params
from roadwatch.schema import EASTBOUND
from roadwatch.session import scratch_path
from roadwatch.sources.tables import read_reports, read_table

# A longer gap between two reports, in seconds, ends a trip.
MAX_GAP_SECONDS = 120
MIN_STANDSTILL_REPORTS = 4
PLACE = ["xway", "lane", "dir", "pos"]


def number_runs(rows: DataFrame, keys: list[str], order: list[str], starts: Column) -> DataFrame:
    """Add ``run``, counting up wherever ``starts`` holds in a group's order."""
    return rows.withColumn("run", F.sum(F.when(starts, 1).otherwise(0)).over(
        Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))


def split_at_gaps(rows: DataFrame, keys: list[str], start: str = "time", end: str = "time") -> DataFrame:
    """Number the rows between gaps as ``run``; a difference beyond 64 bits is a gap too."""
    before = F.lag(end).over(Window.partitionBy(*keys).orderBy(start))
    gap = F.coalesce(F.try_subtract(F.col(start), F.col("before")) > MAX_GAP_SECONDS, F.col("before").isNotNull())
    return number_runs(rows.withColumn("before", before), keys, [start], gap).drop("before")


def merge_between_gaps(seconds: DataFrame, keys: list[str], merged: dict[str, Column]) -> DataFrame:
    """One row for each stretch of time without a gap: ``enter_time``, ``exit_time`` and the ``merged`` columns.

    ``merged`` gives a further column's value for rows that belong together;
    it is taken for each hour first, and then over the hours.
    """
    parts = seconds.withColumns({"hour": hour_of("time"), "enter_time": F.col("time"), "exit_time": F.col("time")})
    for group in ([*keys, "hour"], keys):
        parts = split_at_gaps(parts, group, "enter_time", "exit_time").groupBy(*group, "run").agg(
            *[value.alias(name) for name, value in merged.items()],
            F.min("enter_time").alias("enter_time"), F.max("exit_time").alias("exit_time")).drop("run")
    return parts


def vehicle_trips(reports: DataFrame) -> DataFrame:
    """One row per trip: vid, xway, dir, enter_time, exit_time, entry_seg and exit_seg."""
    keys = ["vid", "xway", "dir"]
    seconds = reports.groupBy(*keys, "time").agg(F.min("seg").alias("entry_seg"), F.max("seg").alias("exit_seg"))
    return merge_between_gaps(seconds, keys, {"entry_seg": F.min_by("entry_seg", "enter_time"), "exit_seg": F.max_by("exit_seg", "exit_time")})


def origin_destination(trips: DataFrame) -> DataFrame:
    """Trips, vehicles and mean travel time by where trips begin and end."""
    return trips.groupBy("xway", "dir", "entry_seg", "exit_seg").agg(
        F.count("*").alias("trips"), F.count_distinct("vid").alias("vehicles"),
        (F.sum(F.col("exit_time") - F.col("enter_time")) / F.count("*")).alias("mean_seconds"))


def section_speeds(reports: DataFrame, start_segment: int, end_segment: int, speed_limit: int) -> DataFrame:
    """Average speed, from end to end, of every eastbound passage through a stretch of road."""
    keys = ["vid", "xway"]
    rows = reports.where((F.col("dir") == EASTBOUND) & F.col("seg").between(start_segment, end_segment) & F.col("pos").isNotNull())
    seconds = rows.groupBy(*keys, "time").agg(
        F.min("pos").cast("long").alias("from"), F.max("pos").cast("long").alias("to"),
        F.max(F.col("seg") == start_segment).alias("first"), F.max(F.col("seg") == end_segment).alias("last"))
    passages = merge_between_gaps(seconds, keys, {
        "from": F.min_by("from", "enter_time"), "to": F.max_by("to", "exit_time"), "first": F.max("first"), "last": F.max("last")})
    passages = passages.withColumn("feet", F.col("to") - F.col("from"))
    seconds = F.col("exit_time") - F.col("enter_time")
    # 3600 seconds to the hour and 5280 feet to the mile, compared without rounding.
    return passages.where(F.col("first") & F.col("last") & (seconds > 0)).select(
        *keys, "enter_time", "exit_time", ((F.col("feet") / 5280) / (seconds / 3600)).alias("avg_speed"),
        (3600 * F.col("feet") > 5280 * speed_limit * seconds).alias("speeding"))


def standstills(reports: DataFrame, place: list[str] = PLACE) -> DataFrame:
    """One row per standstill: vid, place, start_time and end_time of four or more successive reports from one place."""
    rows = reports.dropna(subset=place).select("vid", "time", *place).distinct().withColumn("hour", hour_of("time"))
    keys, order, here = ["vid", "hour"], ["time", *place], F.struct(*place)
    rows = rows.withColumn("before", F.lag(here).over(Window.partitionBy(*keys).orderBy(*order)))
    parts = number_runs(rows, keys, order, here != F.col("before")).groupBy(*keys, "run", *place).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("n"))
    # Of the short runs only an hour's first and last can belong to a longer one.
    last = F.max("run").over(Window.partitionBy(*keys))
    parts = parts.withColumn("last", last).where((F.col("n") >= MIN_STANDSTILL_REPORTS) | (F.col("run") == 0) | (F.col("run") == F.col("last")))
    parts = parts.withColumn("before", F.lag(here).over(Window.partitionBy("vid").orderBy("hour", "run")))
    goes_on = (F.col("run") == 0) & F.coalesce(here == F.col("before"), F.lit(False))
    return number_runs(parts, ["vid"], ["hour", "run"], ~goes_on).groupBy("vid", *place, "run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), F.sum("n").alias("n")).where(
        F.col("n") >= MIN_STANDSTILL_REPORTS).drop("run", "n")


def merge_periods(periods: DataFrame, keys: list[str]) -> DataFrame:
    """Number the periods (start_time to end_time, both included) that hang together, as ``run``."""
    order = ["start_time", "end_time"]
    until = F.max("end_time").over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return number_runs(periods.withColumn("until", until), keys, order, F.col("start_time") > F.col("until"))


def incidents(reports: DataFrame) -> DataFrame:
    """Breakdowns and accidents: periods in which some vehicle stands still at one place, and how many do."""
    # A vehicle whose standstills meet counts once at that moment.
    own = merge_periods(standstills(reports), ["vid", *PLACE]).groupBy("vid", *PLACE, "run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")).drop("run")
    together = merge_periods(own, PLACE)
    change = together.select("*", F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(0).alias("leaves"), F.lit(1).alias("n")),
        F.struct(F.col("end_time").alias("at"), F.lit(1).alias("leaves"), F.lit(-1).alias("n")))).alias("c"))
    standing = F.sum("c.n").over(Window.partitionBy(*PLACE, "run").orderBy("c.at", "c.leaves").rowsBetween(Window.unboundedPreceding, 0))
    return change.withColumn("standing", standing).groupBy(*PLACE, "run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count_distinct("vid").alias("vehicles"), F.max("standing").alias("most_at_once")).drop("run")


def run_origin_destination(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of single trips to a fresh folder, and count them by origin and destination."""
    path = scratch_path(spark, "trips")
    vehicle_trips(read_reports(spark, folder)).write.parquet(path)
    return origin_destination(spark.read.parquet(path))


def run_section_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return section_speeds(read_reports(spark, folder), params.RADAR_START_SEGMENT, params.RADAR_END_SEGMENT, params.RADAR_SPEED_LIMIT)


def run_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return incidents(read_table(spark, folder, "incident_reports"))
