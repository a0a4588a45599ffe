"""Slow traffic: accidents, the delay that each one caused, and traffic jams.

These reports come from roads where every vehicle has a transponder of its
own.  Repeated reports count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_div
from roadwatch.operators.components import connected_components
from roadwatch.plans.trips import number_runs, standstills
from roadwatch.schema import EASTBOUND
from roadwatch.session import stored
from roadwatch.sources.tables import read_table

PLACE = ["xway", "lane", "dir", "seg", "pos"]
SLOW_SPEED = 40
# An accident concerns its own segment and as many behind it, where drivers are heading for it.
SEGMENTS_BEHIND = 4
JAM_VEHICLES = 10
# Periods are matched with reports in buckets of this length, and eight times as long for each level above.
BUCKET_SECONDS, BUCKET_GROWTH = 900, 8
LAST_LEVEL = 17  # the next one would not fit in 64 bits


def read_toll_reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "toll_reports").select("vid", "time", "speed", *PLACE)


def accidents(still: DataFrame) -> DataFrame:
    """Longest periods in which two or more vehicles stand still at one place: place, start_time, end_time.

    ``still`` holds single standstills, both ends included.
    """
    change = still.select(*PLACE, F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("n")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("n")))).alias("c")).select(*PLACE, "c.*")
    place = Window.partitionBy(*PLACE).orderBy("at", F.desc("n"))
    change = change.withColumn("standing", F.sum("n").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    borders = change.where(F.col("standing") == F.when(F.col("n") > 0, 2).otherwise(1))
    return borders.withColumn("end_time", F.lead("at").over(place)).where("n > 0").select(
        *PLACE, F.col("at").alias("start_time"), "end_time")


def segments_behind() -> Column:
    """The segments, as longs, from which drivers head for a place in ``seg``, its own included."""
    steps = F.array(*[F.lit(i) for i in range(SEGMENTS_BEHIND + 1)])
    seg = F.col("seg").cast("long")
    return F.transform(steps, lambda i: F.when(F.col("dir") == EASTBOUND, seg - i).otherwise(seg + i))


def bucket_seconds(level: Column) -> Column:
    return (F.lit(BUCKET_SECONDS) * F.pow(F.lit(BUCKET_GROWTH), level)).cast("long")


def accident_delays(reports: DataFrame) -> DataFrame:
    """Per accident, the vehicles that came up to it, those held up, and the mean speed of their reports.

    Reports and accidents meet in buckets of time.  A longer accident uses
    longer buckets, so it never fills more than a few, whatever its length.
    """
    reports = reports.distinct()
    still = stored(standstills(reports, PLACE), "standstills")
    found = stored(accidents(still), "accidents")
    seconds = F.col("end_time").cast("double") - F.col("start_time").cast("double")
    level = F.ceil(F.log(float(BUCKET_GROWTH), (seconds + 1) / BUCKET_SECONDS)).cast("int")
    zones = found.withColumn("level", F.greatest(F.lit(0), F.least(F.lit(LAST_LEVEL), level)))
    levels = [row.level for row in zones.select("level").distinct().collect()]
    size = bucket_seconds(F.col("level"))
    zones = zones.select("*", F.explode(F.sequence(floor_div("start_time", size), floor_div("end_time", size))).alias("bucket")).select(
        "*", F.explode(segments_behind()).alias("at_seg"))
    seen = reports.select("xway", "dir", F.col("seg").cast("long").alias("at_seg"), "vid", "time", "speed",
                          F.explode(F.array(*[F.lit(i) for i in levels]).cast("array<int>")).alias("level"))
    seen = seen.withColumn("bucket", floor_div("time", size))
    key = [*PLACE, "start_time"]
    met = seen.join(zones, ["xway", "dir", "at_seg", "level", "bucket"]).where("time between start_time and end_time")
    by_vehicle = met.groupBy(*key, "vid").agg(F.min("speed").alias("slowest"), F.sum("speed").alias("speeds"), F.count("*").alias("reports"))
    involved = still.withColumnsRenamed({"start_time": "still_from", "end_time": "still_to"}).join(found, PLACE).where(
        "still_from <= end_time and still_to >= start_time").select(*key, "vid")
    traffic = by_vehicle.join(involved, [*key, "vid"], "left_anti").groupBy(*key).agg(
        F.count("*").alias("vehicles"), F.count_if(F.col("slowest") < SLOW_SPEED).alias("held_up"),
        (F.sum("speeds") / F.sum("reports")).alias("mean_speed"))
    return found.join(traffic, key, "left").select(
        *key, "end_time", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("vehicles", "held_up")], "mean_speed")


def road_minutes(reports: DataFrame) -> DataFrame:
    """Per segment and minute: different vehicles, reports and the sum of their speeds, of distinct reports."""
    return reports.groupBy("xway", "dir", "seg", floor_div("time", 60).alias("minute")).agg(
        F.count_distinct("vid").alias("vehicles"), F.count("*").alias("reports"), F.sum("speed").alias("speeds"))


def traffic_jams(reports: DataFrame) -> DataFrame:
    """Areas of slow, dense traffic, connected over neighbouring segments and minutes.

    The jammed minutes of a segment are first joined to unbroken stretches of
    time.  Only these are linked with the stretches beside them, and each is
    named by where and when it begins, so the smallest name of a jam tells
    where and when the jam began.
    """
    reports = reports.distinct()
    cells = road_minutes(reports).where((F.col("vehicles") >= JAM_VEHICLES) & (F.col("speeds") < SLOW_SPEED * F.col("reports")))
    road = ["xway", "dir", "seg"]
    cells = cells.withColumn("before", F.lag("minute").over(Window.partitionBy(*road).orderBy("minute")))
    cells = number_runs(cells, road, ["minute"], F.col("minute") > F.col("before") + 1)
    first = F.min("minute").over(Window.partitionBy(*road, "run"))
    cells = stored(cells.select(*road, "minute", F.struct("xway", "dir", first.alias("first_minute"), F.col("seg").alias("start_seg")).alias("stretch")), "jammed")
    beside = cells.select("xway", "dir", (F.col("seg").cast("long") + 1).alias("seg"), "minute", F.col("stretch").alias("beside"))
    links = cells.join(beside, [*road, "minute"]).select("stretch", "beside").distinct()
    jams = connected_components(links, "jams").withColumnsRenamed({"node": "stretch", "component": "jam"})
    cells = cells.join(jams, "stretch", "left").withColumn("jam", F.coalesce("jam", "stretch"))
    extent = cells.groupBy("jam").agg(F.max("minute").alias("last_minute"), F.min("seg").alias("min_seg"), F.max("seg").alias("max_seg"), F.count("*").alias("cells"))
    caught = reports.withColumn("minute", floor_div("time", 60)).join(cells, [*road, "minute"]).groupBy("jam").agg(F.count_distinct("vid").alias("vehicles"))
    return extent.join(caught, "jam").select("jam.xway", "jam.dir", "jam.first_minute", "last_minute", "jam.start_seg", "min_seg", "max_seg", "cells", "vehicles")


def run_accident_delays(spark: SparkSession, folder: str) -> DataFrame:
    return accident_delays(read_toll_reports(spark, folder))


def run_traffic_jams(spark: SparkSession, folder: str) -> DataFrame:
    return traffic_jams(read_toll_reports(spark, folder))


# Distinct reports, standstills of at least four successive reports, and accidents in whole seconds of change.
ACCIDENTS_SQL = """
WITH r AS (SELECT DISTINCT vid, "time", speed, xway, lane, dir, seg, pos FROM toll_reports),
placed AS (SELECT *, {'x': xway, 'l': lane, 'd': dir, 's': seg, 'p': pos} AS place FROM r),
moved AS (SELECT *, lag(place) OVER (PARTITION BY vid ORDER BY "time") IS DISTINCT FROM place AS starts FROM placed),
runs AS (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY vid ORDER BY "time") AS run FROM moved),
still AS (
  SELECT vid, place, min("time") AS s, max("time") AS e FROM runs GROUP BY vid, run, place HAVING count(*) >= 4
), pairs AS (
  -- Two vehicles at one place share the time from the later start to the earlier end.
  SELECT a.place, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
  FROM still a JOIN still b ON a.place = b.place AND a.vid < b.vid AND a.s <= b.e AND b.s <= a.e
), numbered AS (
  SELECT *, s > max(e) OVER (PARTITION BY place ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS apart FROM pairs
), joined AS (
  SELECT *, count(*) FILTER (apart) OVER (PARTITION BY place ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS n FROM numbered
), accidents AS (SELECT place, min(s) AS s, max(e) AS e FROM joined GROUP BY place, n)
"""

ACCIDENT_DELAYS_SQL = ACCIDENTS_SQL + """
SELECT a.place.x AS xway, a.place.l AS lane, a.place.d AS dir, a.place.s AS seg, a.place.p AS pos,
       a.s AS start_time, a.e AS end_time, count(DISTINCT r.vid) AS vehicles,
       count(DISTINCT r.vid) FILTER (r.speed < 40) AS held_up, avg(r.speed) AS mean_speed
FROM accidents a LEFT JOIN r ON r.xway = a.place.x AND r.dir = a.place.d AND r."time" BETWEEN a.s AND a.e
  AND CASE WHEN r.dir = 0 THEN a.place.s - r.seg ELSE r.seg - a.place.s END BETWEEN 0 AND 4
  AND NOT EXISTS (FROM still t WHERE t.vid = r.vid AND t.place = a.place AND t.s <= a.e AND t.e >= a.s)
GROUP BY ALL
"""

TRAFFIC_JAMS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT vid, "time", speed, xway, dir, seg, CAST(floor("time" / 60) AS BIGINT) AS minute FROM toll_reports),
cells AS (
  SELECT xway, dir, seg, minute FROM r GROUP BY ALL HAVING count(DISTINCT vid) >= 10 AND sum(speed) < 40 * count(*)
), reach AS (
  SELECT xway, dir, seg, minute, seg AS to_seg, minute AS to_minute FROM cells
  UNION
  SELECT reach.xway, reach.dir, reach.seg, reach.minute, c.seg, c.minute FROM reach JOIN cells c
  ON c.xway = reach.xway AND c.dir = reach.dir AND abs(c.seg - to_seg) + abs(c.minute - to_minute) = 1
), named AS (
  SELECT xway, dir, seg, minute, min({'m': to_minute, 's': to_seg}) AS jam FROM reach GROUP BY ALL
)
SELECT xway, dir, jam.m AS first_minute, max(minute) AS last_minute, jam.s AS start_seg, min(seg) AS min_seg, max(seg) AS max_seg,
       count(DISTINCT {'s': seg, 'm': minute}) AS cells, count(DISTINCT vid) AS vehicles
FROM named JOIN r USING (xway, dir, seg, minute) GROUP BY xway, dir, jam
"""
