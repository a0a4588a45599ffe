"""Congestion tolls, what each vehicle is charged, and the account of a driver who asks.

A segment costs more the more vehicles it carries, if they are slow and no
accident lies ahead: drivers pay for crowding a road, not for being stuck
behind an accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.time import floor_div
from roadwatch.plans.congestion import ACCIDENTS_SQL, PLACE, SLOW_SPEED, accidents, read_toll_reports, road_minutes, segments_behind
from roadwatch.plans.trips import standstills
from roadwatch.session import scratch_path, stored
from roadwatch.sources.tables import read_table

FREE_VEHICLES = 50
SPEED_MINUTES = 5
ROAD = ["xway", "dir", "seg"]


def segment_tolls(reports: DataFrame) -> DataFrame:
    """Per segment and minute with reports: vehicles a minute ago, mean speed of the last five minutes, accident, toll.

    One-minute sums are computed once and added up over the sliding window.
    Accidents are sorted in among them by their first minute, so each minute
    sees the latest end of those that began before it, without a join.
    """
    reports = reports.distinct()
    minutes = road_minutes(reports).withColumn("seg", F.col("seg").cast("long"))
    ahead = accidents(standstills(reports, PLACE)).select(
        "xway", "dir", F.explode(segments_behind()).alias("seg"),
        (floor_div("start_time", 60) + 1).alias("minute"), (floor_div("end_time", 60) + 1).alias("until"))
    rows = minutes.unionByName(ahead, allowMissingColumns=True)
    road = Window.partitionBy(*ROAD).orderBy("minute")
    recent = road.rangeBetween(-SPEED_MINUTES, -1)
    rows = rows.select(
        *ROAD, "minute", "reports",
        F.coalesce(F.sum("vehicles").over(road.rangeBetween(-1, -1)), F.lit(0)).alias("vehicles"),
        F.sum("speeds").over(recent).alias("speeds"), F.sum("reports").over(recent).alias("recent"),
        F.coalesce(F.max("until").over(road.rangeBetween(Window.unboundedPreceding, 0)) >= F.col("minute"), F.lit(False)).alias("accident"))
    over = F.col("vehicles") - FREE_VEHICLES
    due = (over > 0) & (F.col("speeds") < SLOW_SPEED * F.col("recent")) & ~F.col("accident")
    return rows.where("reports is not null").select(
        "xway", "dir", F.col("seg").cast("int").alias("seg"), "minute", "vehicles", (F.col("speeds") / F.col("recent")).alias("avg_speed"),
        "accident", F.when(due, 2 * over * over).otherwise(0).alias("toll"))


def toll_charges(reports: DataFrame, tolls: DataFrame) -> DataFrame:
    """One row for each segment that a vehicle enters: vid, time, segment and toll."""
    here = F.struct(*ROAD)
    entered = reports.select("vid", "time", *ROAD).distinct().withColumn(
        "before", F.lag(here).over(Window.partitionBy("vid").orderBy("time"))).where(F.col("before").isNull() | (here != F.col("before")))
    due = tolls.where("toll > 0").select(*ROAD, "minute", "toll")
    return entered.withColumn("minute", floor_div("time", 60)).join(due, [*ROAD, "minute"], "left").select(
        "vid", "time", *ROAD, F.coalesce("toll", F.lit(0)).alias("toll"))


def balances(charges: DataFrame, requests: DataFrame) -> DataFrame:
    """What each request's vehicle owes at that moment.

    Charges and requests are sorted into one sequence per vehicle, so that a
    running total answers every request.
    """
    rows = requests.select("request_id", "vid", "time").unionByName(
        charges.where("toll > 0").select("vid", "time", "toll"), allowMissingColumns=True)
    # Requests that name no vehicle need not meet in one task.
    apart = F.when(F.col("vid").isNull(), F.col("request_id"))
    account = Window.partitionBy("vid", apart).orderBy("time").rangeBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("balance", F.coalesce(F.sum("toll").over(account), F.lit(0))).where("toll is null").drop("toll")


def run_segment_tolls(spark: SparkSession, folder: str) -> DataFrame:
    return segment_tolls(read_toll_reports(spark, folder))


def run_toll_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of single charges to a fresh folder, and answer the stored requests from it."""
    reports = read_toll_reports(spark, folder)
    path = scratch_path(spark, "toll-charges")
    toll_charges(reports, stored(segment_tolls(reports), "tolls")).write.parquet(path)
    return balances(spark.read.parquet(path), read_table(spark, folder, "balance_requests"))


SEGMENT_MINUTES_SQL = ACCIDENTS_SQL + """
, cells AS (
  SELECT xway, dir, seg, CAST(floor("time" / 60) AS BIGINT) AS minute, count(DISTINCT vid) AS vehicles, sum(speed) AS speeds, count(*) AS n
  FROM r GROUP BY ALL
), seen AS (
  SELECT c.xway, c.dir, c.seg, c.minute,
         coalesce((SELECT sum(p.vehicles) FROM cells p WHERE p.xway = c.xway AND p.dir = c.dir AND p.seg = c.seg AND p.minute = c.minute - 1), 0) AS vehicles,
         (SELECT sum(p.speeds) / sum(p.n) FROM cells p
          WHERE p.xway = c.xway AND p.dir = c.dir AND p.seg = c.seg AND p.minute BETWEEN c.minute - 5 AND c.minute - 1) AS avg_speed,
         EXISTS (FROM accidents a WHERE a.place.x = c.xway AND a.place.d = c.dir
                 AND CASE WHEN c.dir = 0 THEN a.place.s - c.seg ELSE c.seg - a.place.s END BETWEEN 0 AND 4
                 AND a.s < 60 * c.minute AND a.e >= 60 * (c.minute - 1)) AS accident
  FROM cells c
), tolls AS (
  SELECT *, CASE WHEN vehicles > 50 AND avg_speed < 40 AND NOT accident THEN 2 * (vehicles - 50) * (vehicles - 50) ELSE 0 END AS toll FROM seen
)
"""

SEGMENT_TOLLS_SQL = SEGMENT_MINUTES_SQL + "SELECT xway, dir, seg, minute, vehicles, avg_speed, accident, toll FROM tolls"

TOLL_ACCOUNTS_SQL = SEGMENT_MINUTES_SQL + """
, entered AS (
  SELECT *, lag({'x': xway, 'd': dir, 's': seg}) OVER (PARTITION BY vid ORDER BY "time") IS DISTINCT FROM {'x': xway, 'd': dir, 's': seg} AS pays FROM r
), charges AS (
  SELECT e.vid, e."time", t.toll FROM entered e JOIN tolls t
  ON t.xway = e.xway AND t.dir = e.dir AND t.seg = e.seg AND t.minute = floor(e."time" / 60) WHERE pays
)
SELECT request_id, q.vid, q."time", coalesce(sum(c.toll), 0) AS balance
FROM balance_requests q LEFT JOIN charges c ON c.vid = q.vid AND c."time" <= q."time" GROUP BY ALL
"""
