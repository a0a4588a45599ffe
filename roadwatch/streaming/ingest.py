"""Streaming decode of arriving collector lines.

``ingest_line_stream`` appends valid lines to a typed reports table and
invalid ones to a quarantine, exactly once across restarts: each
micro-batch writes both tables into folders named by its batch id with
overwrite, so a micro-batch replayed after a failure replaces its own
earlier attempt instead of adding to it.

``exit_lane_counts_zero_lateness_stream`` is the hourly exit-lane job with
no allowed lateness: a line whose hour has already closed when it arrives
is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.decode import decoded_report
from roadwatch.schema import EXIT_LANE, REPORT_COLUMNS
from roadwatch.sources.lines import decode_lines
from roadwatch.streaming.queries import exit_lane_counts_stream
from roadwatch.streaming.runner import batch_folder
from roadwatch.streaming.source import with_event_time


def decode_line_stream(lines: DataFrame) -> DataFrame:
    """Typed reports (with batch, path, line_no) of the lines that decode."""
    return decode_lines(lines, keep=("batch", "path", "line_no"))


def _write_epoch(reports_path: str, quarantine_path: str, checkpoint_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = batch_folder(batch.sparkSession, checkpoint_path, epoch_id)
        decoded = batch.select("batch", "path", "line_no", "line",
                               decoded_report(F.col("line")).alias("_r")).persist()
        try:
            good = decoded.where(F.col("_r").isNotNull()).select(
                "batch", "path", "line_no", *[F.col(f"_r.{c}").alias(c) for c in REPORT_COLUMNS])
            good.write.mode("overwrite").parquet(f"{reports_path}/{folder}")
            bad = decoded.where(F.col("_r").isNull()).select("batch", "path", "line_no", "line")
            bad.write.mode("overwrite").parquet(f"{quarantine_path}/{folder}")
        finally:
            decoded.unpersist()
    return write


def ingest_line_stream(lines: DataFrame, reports_path: str, quarantine_path: str, checkpoint_path: str,
                       available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Decode a line stream into the reports and quarantine tables; see the module notes."""
    writer = lines.writeStream.foreachBatch(_write_epoch(reports_path, quarantine_path, checkpoint_path)) \
        .option("checkpointLocation", checkpoint_path)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=interval).start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingested table without its micro-batch folder column."""
    return spark.read.parquet(path).drop("run", "epoch")


def exit_lane_counts_zero_lateness_stream(lines: DataFrame) -> DataFrame:
    """Hourly exit-lane counts from a line stream with zero allowed lateness.

    Invalid lines are skipped; only valid exit-lane lines reach the
    watermark, so only they advance event time.  A line is dropped when its
    hour ended at or before the greatest time seen in earlier micro-batches.
    """
    reports = decode_line_stream(lines).where(F.col("lane") == EXIT_LANE)
    return exit_lane_counts_stream(with_event_time(reports, 0))


def dropped_line_count(lines: DataFrame, result: DataFrame) -> int:
    """Late lines a zero-lateness exit-lane stream dropped: valid exit-lane
    lines received minus the lines its emitted windows counted.

    ``lines`` must leave out the closing lines of a bounded replay."""
    received = decode_line_stream(lines).where(F.col("lane") == EXIT_LANE).count()
    counted = result.agg(F.sum("report_count")).first()[0] or 0
    return received - counted
