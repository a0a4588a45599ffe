"""Result tables kept current by merging arriving batches of lines.

Every result here is built from mergeable aggregates (min, sum, count), so
a table is the merge of per-batch partial aggregates.  All batches that have
arrived are applied together, in a fixed number of jobs:

1. decode the lines and aggregate them into partials per batch and result key;
2. write the partials into the ``(hour, batch)`` partitions of a partials
   table with dynamic partition overwrite, replacing whatever an earlier
   application of the same batch left there;
3. recompute the result rows of only the hours these batches touched, from all
   partials of those hours, and overwrite those hours of the results table;
4. record the batches in the ledger.

Each step is idempotent, so applying a batch twice, or again after a crash
at any point, changes nothing (a delivered batch's lines do not change).  Late
lines land in old hours and simply re-merge those hours.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.functions.aggregates import time_xway_order
from roadwatch.functions.time import hour_of
from roadwatch.plans import params
from roadwatch.plans.ingest import DECODED_LINES_SQL
from roadwatch.schema import EXIT_LANE, REPORT_SCHEMA
from roadwatch.session import scratch_path
from roadwatch.sources.lines import decode_lines
from roadwatch.sources.sinks import read_stored
from roadwatch.sources.tables import read_report_lines

_TWO_31 = 2147483648
_TWO_32 = 4294967296


BATCH_REPORT_SCHEMA = T.StructType([T.StructField("batch", T.IntegerType()), *REPORT_SCHEMA.fields])
LEDGER_SCHEMA = "batch int, lines long, applied_at timestamp"


@dataclass(frozen=True)
class MergeSpec:
    """How one result table is split into partials and merged back."""

    partial: Callable[[DataFrame], DataFrame]  # reports with batch -> (batch, hour, keys..., partial aggregates)
    merge: Callable[[DataFrame], DataFrame]  # partials -> (hour, keys..., result columns)


class MergedTable:
    """An hour-partitioned results table under ``root`` with its partials and ledger."""

    def __init__(self, spark: SparkSession, root: str, spec: MergeSpec):
        self.spark = spark
        self.spec = spec
        root = root.rstrip("/")
        self.partials_path = f"{root}/partials"
        self.results_path = f"{root}/results"
        self.ledger_path = f"{root}/ledger"
        partials = spec.partial(spark.createDataFrame([], BATCH_REPORT_SCHEMA))
        self.partials_schema = partials.schema
        self.results_schema = spec.merge(partials).schema

    def _overwrite_partitions(self, df: DataFrame, path: str, partition_cols: list[str]) -> None:
        # One task writes one partition folder, so no folder gets a file from every task.
        df.repartition(*partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*partition_cols).parquet(path)

    def apply(self, lines: DataFrame) -> None:
        """Merge whole batches of raw lines (columns batch, line, ...) into the table."""
        self._overwrite_partitions(self.spec.partial(decode_lines(lines, keep=["batch"])), self.partials_path,
                                   ["hour", "batch"])
        applied = lines.groupBy("batch").agg(F.count("*").alias("lines")).withColumn("applied_at", F.current_timestamp())
        partials = read_stored(self.spark, self.partials_path, self.partials_schema)
        hours = partials.join(applied, "batch", "left_semi").select("hour").distinct()
        self._overwrite_partitions(self.spec.merge(partials.join(hours, "hour", "left_semi")), self.results_path, ["hour"])
        self._overwrite_partitions(applied, self.ledger_path, ["batch"])

    def ledger(self) -> DataFrame:
        """The batches applied so far: batch, lines and applied_at."""
        return read_stored(self.spark, self.ledger_path, LEDGER_SCHEMA)

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.results_path, self.results_schema)


def _exit_lane_partial(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("lane") == EXIT_LANE).groupBy("batch", hour_of("time").alias("hour"), "xway").agg(
        F.min("time").alias("first_time"), F.count(F.lit(1)).alias("report_count"))


def _exit_lane_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("hour", "xway").agg(
        F.min("first_time").alias("first_time"), F.lit(EXIT_LANE).cast("int").alias("lane"),
        F.sum("report_count").alias("report_count"))


EXIT_LANE_COUNTS = MergeSpec(partial=_exit_lane_partial, merge=_exit_lane_merge)


def _segment_partial(segment: int):
    def partial(reports: DataFrame) -> DataFrame:
        return reports.where(F.col("seg") == segment).groupBy("batch", hour_of("time").alias("hour"), "vid").agg(
            F.min(time_xway_order()).alias("first_key"),
            F.sum(F.col("speed").cast("long")).alias("speed_sum"),
            F.count(F.lit(1)).alias("report_count"))
    return partial


def _segment_merge(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("hour", "vid").agg(
        F.min("first_key").alias("_k"), F.sum("speed_sum").alias("_s"), F.sum("report_count").alias("report_count"))
    xway = (F.pmod(F.col("_k"), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")
    avg = F.call_function("div", F.col("_s"), F.col("report_count")).cast("int")
    return merged.select("hour", "vid", xway.alias("xway"), avg.alias("avg_speed"), "report_count")


def segment_average_speed_spec(segment: int) -> MergeSpec:
    return MergeSpec(partial=_segment_partial(segment), merge=_segment_merge)


def run_exit_lane_counts_merge(spark: SparkSession, folder: str) -> DataFrame:
    table = MergedTable(spark, scratch_path(spark, "exit-lane-merge"), EXIT_LANE_COUNTS)
    table.apply(read_report_lines(spark, folder))
    return table.read().select("hour", "xway", "first_time", "lane", "report_count")


def run_segment_average_speed_merge(spark: SparkSession, folder: str) -> DataFrame:
    table = MergedTable(spark, scratch_path(spark, "segment-average-merge"),
                        segment_average_speed_spec(params.WATCHED_SEGMENT))
    table.apply(read_report_lines(spark, folder))
    return table.read().select("hour", "vid", "xway", "avg_speed", "report_count")


EXIT_LANE_COUNTS_MERGE_SQL = DECODED_LINES_SQL + """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, xway, min("time") AS first_time,
       CAST(4 AS INTEGER) AS lane, count(*) AS report_count
FROM decoded WHERE valid AND lane = 4 GROUP BY 1, 2
"""

SEGMENT_AVERAGE_SPEED_MERGE_SQL = DECODED_LINES_SQL + """
SELECT CAST(floor("time" / 3600) AS BIGINT) AS hour, vid, first(xway ORDER BY "time", xway) AS xway,
       CAST(sign(sum(speed)) * (abs(sum(speed)) // count(*)) AS INTEGER) AS avg_speed, count(*) AS report_count
FROM decoded WHERE valid AND seg = 30 GROUP BY 1, 2
"""
