"""Raw collector lines to typed reports, with a quarantine for lines that fail.

Lines arrive in numbered five-minute batches, one file per collector, and
``(path, line_no)`` identifies each.  Decoding follows the strict rule in
:mod:`roadwatch.functions.decode`; a line either becomes one typed report or
lands in the quarantine, so the two together account for every input line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.functions.decode import ASCII_DIGITS, UNICODE_DIGITS, line_is_valid
from roadwatch.functions.time import floor_div
from roadwatch.plans.exit_lane import exit_lane_counts
from roadwatch.schema import HOUR_SECONDS
from roadwatch.session import scratch_path
from roadwatch.sources.lines import decode_lines, reject_lines
from roadwatch.sources.tables import read_report_lines


def decode_report_lines(lines: DataFrame) -> DataFrame:
    """Typed reports of the lines that decode; repeated lines give repeated rows."""
    return decode_lines(lines)


def report_line_rejects(lines: DataFrame) -> DataFrame:
    """(path, line_no, line) of every line that does not decode."""
    return reject_lines(lines)


def ingest_report_lines(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Write typed reports (with path, line_no) and the quarantine as Parquet tables.

    Two independent passes over the lines, one per table: validity is a
    single pattern match, so reading the input again costs less than
    caching all of it between the writes.
    """
    decode_lines(lines, keep=("path", "line_no")).write.mode("errorifexists").parquet(reports_path)
    reject_lines(lines, keep=("batch", "path", "line_no", "line")).write.mode("errorifexists").parquet(quarantine_path)


def batch_quality_counts(lines: DataFrame) -> DataFrame:
    """Per arrival batch: files, lines, and how many lines decode."""
    valid = line_is_valid("line")
    return lines.groupBy("batch").agg(
        F.countDistinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, F.lit(1))).alias("valid_lines"),
        F.count(F.when(~valid, F.lit(1))).alias("invalid_lines"),
    )


def batch_watermarks(reports_by_batch: DataFrame) -> DataFrame:
    """Per batch, the greatest report time of all earlier batches (null for the first).

    The input has ``batch`` and ``time``; the per-batch maxima are one row per
    batch, so the running maximum over batches is a small window.
    """
    per_batch = reports_by_batch.groupBy("batch").agg(F.max("time").alias("_max"))
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select("batch", F.max("_max").over(earlier).alias("watermark"))


def closed_window_mask(time, watermark, seconds: int = HOUR_SECONDS):
    """True when the window holding ``time`` had already closed at ``watermark``."""
    return F.coalesce(floor_div(time, seconds) < floor_div(watermark, seconds), F.lit(False))


def late_report_audit(lines: DataFrame) -> DataFrame:
    """Valid lines that a zero-lateness hourly stream would drop on arrival.

    Batches are taken in ascending order; a line of batch b is late when its
    hour ended at or before the greatest valid time of all earlier batches.
    """
    valid = decode_lines(lines, keep=("batch", "path", "line_no"))
    marks = batch_watermarks(valid.select("batch", "time"))
    tagged = valid.join(marks, on="batch")
    return tagged.where(closed_window_mask(F.col("time"), F.col("watermark"))).select(
        "path", "line_no", "batch", "time", "watermark", F.try_subtract("watermark", "time").alias("lateness"))


def zero_lateness_exit_lane_counts(lines: DataFrame) -> DataFrame:
    """Hourly exit-lane counts as a zero-lateness stream over the batches would emit them.

    Only valid exit-lane lines count and advance time.  Equals the streaming
    job when every batch is one micro-batch; used to check that job.
    """
    exits = decode_lines(lines, keep=("batch",)).where(F.col("lane") == 4)
    marks = batch_watermarks(exits.select("batch", "time"))
    kept = exits.join(marks, on="batch").where(~closed_window_mask(F.col("time"), F.col("watermark")))
    return exit_lane_counts(kept)


def run_decode_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return decode_report_lines(read_report_lines(spark, folder))


def run_report_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return report_line_rejects(read_report_lines(spark, folder))


def run_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest into fresh tables under the checkpoint folder; return the typed reports."""
    out = scratch_path(spark, "report-ingest")
    ingest_report_lines(read_report_lines(spark, folder), f"{out}/reports", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reports")


def run_batch_quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    return batch_quality_counts(read_report_lines(spark, folder))


def run_late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    return late_report_audit(read_report_lines(spark, folder))


# DuckDB decoding of report_lines by the same rule, shared by the SQL below.
DECODED_LINES_SQL = f"""
WITH s AS (
  SELECT batch, path, line_no, line,
         regexp_full_match(line, '(?s)[+-]?\\p{{Nd}}+(,[+-]?\\p{{Nd}}+){{7}}(,.*)?') AS shape,
         string_split(CASE WHEN regexp_matches(line, '[^\\x00-\\x7F]')
                           THEN translate(line, '{UNICODE_DIGITS}', '{ASCII_DIGITS}') ELSE line END, ',') AS f
  FROM report_lines
), t AS (
  SELECT batch, path, line_no, line, shape,
         TRY_CAST(f[1] AS BIGINT) AS "time", TRY_CAST(f[2] AS INTEGER) AS vid,
         TRY_CAST(f[3] AS INTEGER) AS speed, TRY_CAST(f[4] AS INTEGER) AS xway,
         TRY_CAST(f[5] AS INTEGER) AS lane, TRY_CAST(f[6] AS INTEGER) AS dir,
         TRY_CAST(f[7] AS INTEGER) AS seg, TRY_CAST(f[8] AS INTEGER) AS pos
  FROM s
), decoded AS (
  SELECT *, coalesce(shape AND "time" IS NOT NULL AND vid IS NOT NULL AND speed IS NOT NULL
                     AND xway IS NOT NULL AND lane IS NOT NULL AND dir IS NOT NULL
                     AND seg IS NOT NULL AND pos IS NOT NULL, false) AS valid
  FROM t
)
"""

DECODE_REPORT_LINES_SQL = DECODED_LINES_SQL + """
SELECT "time", vid, speed, xway, lane, dir, seg, pos FROM decoded WHERE valid
"""

REPORT_LINE_REJECTS_SQL = DECODED_LINES_SQL + """
SELECT path, line_no, line FROM decoded WHERE NOT valid
"""

REPORT_INGEST_SQL = DECODED_LINES_SQL + """
SELECT path, line_no, "time", vid, speed, xway, lane, dir, seg, pos FROM decoded WHERE valid
"""

BATCH_QUALITY_COUNTS_SQL = DECODED_LINES_SQL + """
SELECT batch, count(DISTINCT path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid_lines, count(*) FILTER (WHERE NOT valid) AS invalid_lines
FROM decoded GROUP BY batch
"""

LATE_REPORT_AUDIT_SQL = DECODED_LINES_SQL + """
, marks AS (
  SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM (SELECT batch, max("time") AS m FROM decoded WHERE valid GROUP BY batch)
)
SELECT d.path, d.line_no, d.batch, d."time", m.watermark, m.watermark - d."time" AS lateness
FROM decoded d JOIN marks m USING (batch)
WHERE d.valid AND 3600 * (floor(d."time" / 3600) + 1) <= m.watermark
"""

ZERO_LATENESS_EXIT_LANE_COUNTS_SQL = DECODED_LINES_SQL + """
, exits AS (SELECT * FROM decoded WHERE valid AND lane = 4),
marks AS (
  SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark
  FROM (SELECT batch, max("time") AS m FROM exits GROUP BY batch)
)
SELECT min(e."time") AS first_time, e.xway, CAST(4 AS INTEGER) AS lane, count(*) AS report_count
FROM exits e JOIN marks m USING (batch)
WHERE m.watermark IS NULL OR 3600 * (floor(e."time" / 3600) + 1) > m.watermark
GROUP BY CAST(floor(e."time" / 3600) AS BIGINT), e.xway
"""
