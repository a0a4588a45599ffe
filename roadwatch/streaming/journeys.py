"""Live results about single vehicles on the road: silence and finished trips.

A vehicle on the road reports every 30 seconds.  Its reports form a session
that ends when none has come for two minutes; Spark keeps open sessions in its
state store and emits each one once, when the watermark has passed its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.plans.trips import MAX_GAP_SECONDS
from roadwatch.schema import EXIT_LANE

TOLL_REPORT_SCHEMA = "vid bigint, time bigint, speed int, xway int, lane int, dir int, seg int, pos int"


def toll_report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports from toll roads, whose vehicle ids are 64-bit, as Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(TOLL_REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def sessions(reports: DataFrame, keys: list[str], gap_seconds: int, *aggregates) -> DataFrame:
    """Aggregate each key's reports up to a gap of more than ``gap_seconds``.

    Times are whole seconds, so half a second more keeps a report that comes
    exactly ``gap_seconds`` after the last one.
    """
    window = F.session_window("event_time", f"{gap_seconds * 1000 + 500} milliseconds")
    return reports.groupBy(window, *keys).agg(*aggregates)


def silent_vehicle_alerts(reports: DataFrame, silence_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """The last report of every vehicle that fell silent on the road instead of leaving by an exit.

    ``reports`` carries ``event_time`` and its watermark.  An alert comes as
    soon as the silence and the allowed lateness have passed in other
    vehicles' reports, even if the vehicle never reports again.
    """
    last = F.max_by(F.struct("time", "xway", "lane", "dir", "seg", "pos"), "time").alias("last")
    return sessions(reports, ["vid"], silence_seconds, last).where(F.col("last.lane") != EXIT_LANE).select("vid", "last.*")


def vehicle_trips_stream(reports: DataFrame) -> DataFrame:
    """The trips of ``plans.trips.vehicle_trips``, each as soon as it is known to have ended."""
    at = F.struct("time", "seg")
    return sessions(reports, ["vid", "xway", "dir"], MAX_GAP_SECONDS, F.min(at).alias("first"), F.max(at).alias("last")).select(
        "vid", "xway", "dir", F.col("first.time").alias("enter_time"), F.col("last.time").alias("exit_time"),
        F.col("first.seg").alias("entry_seg"), F.col("last.seg").alias("exit_seg"))



SILENT_VEHICLES_SQL = """
WITH seen AS (
  SELECT *, lead("time") OVER (PARTITION BY vid ORDER BY "time") AS next, max("time") OVER () AS latest
  FROM (SELECT DISTINCT vid, "time", xway, lane, dir, seg, pos FROM toll_reports)
)
SELECT vid, "time", xway, lane, dir, seg, pos FROM seen
WHERE lane <> 4 AND coalesce(next, latest) > "time" + 120
"""
