"""Streaming sources, event time and the reports that close a bounded replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.time import event_time
from roadwatch.schema import DOMAINS, EASTBOUND, EXIT_LANE, LINE_SCHEMA, REPORT_SCHEMA

# Event times are kept within the years 1970, where a stream's watermark starts,
# to 9998, the last full one that timestamps print; a report's window is told by
# its exact time.  Only the largest 64-bit time
# stands later, at the end of 9999, so a closing report can follow all others.
EARLIEST_SECONDS = 0
LATEST_SECONDS = 253370764799
END_SECONDS = 253402300799
END_OF_INPUT_TIME = 2**63 - 1


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Position reports arriving as Parquet files in ``path``."""
    reader = spark.readStream.schema(REPORT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw collector lines (batch, path, line_no, line) arriving as Parquet files in ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_event_time(reports: DataFrame, lateness_seconds: int) -> DataFrame:
    """Add ``event_time`` from the seconds field and a watermark allowing that much lateness."""
    if not isinstance(lateness_seconds, int) or lateness_seconds < 0:
        raise ValueError("lateness_seconds must be a non-negative integer")
    return reports.withColumn("event_time", event_time(timestamp_range("time"))).withWatermark(
        "event_time", f"{lateness_seconds} seconds")


def timestamp_range(time="time") -> Column:
    """The time in seconds, moved into the range of timestamps; order is kept."""
    t = F.col(time) if isinstance(time, str) else time
    return F.when(t == END_OF_INPUT_TIME, END_SECONDS).otherwise(
        F.greatest(F.lit(EARLIEST_SECONDS), F.least(F.lit(LATEST_SECONDS), t)))


def closing_rows() -> list[tuple]:
    """Reports that end a bounded replay: later than all others, one for each segment.

    They pass every query's filter (exit lane, eastbound, top speed), so they
    close all real windows; their own windows stay open.  A live stream never
    ends and must not get them.
    """
    low, high = DOMAINS["seg"]
    return [(END_OF_INPUT_TIME, 0, 2**31 - 1, 0, EXIT_LANE, EASTBOUND, seg, 0) for seg in range(low, high + 1)]


def closing_reports(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(closing_rows(), REPORT_SCHEMA)


def closing_lines() -> list[str]:
    """The closing reports as collector lines."""
    return [",".join(map(str, row)) for row in closing_rows()]
