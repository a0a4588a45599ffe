"""Collector text files arriving in a folder, as a stream, to appended CSV.

The whole jobs as streams, end to end: read text files as they
arrive, decode each line strictly, compute windowed results on event time
and append them to a CSV folder as windows close.  The file sink keeps a
log of committed files next to its output, so restarts from the checkpoint
write every row exactly once.  Lines that do not decode are skipped by the
result query; :func:`quarantine_stream_job` appends them, with their file,
to a separate table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.functions.decode import decoded_report_or_fail
from roadwatch.sources.lines import decode_lines, reject_lines
from roadwatch.sources.sinks import csv_lines
from roadwatch.streaming.runner import start_with_settings
from roadwatch.streaming.source import closing_lines, with_event_time


def collector_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of every file arriving under ``folder`` (recursively), with its file."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))


def write_closing_lines(spark: SparkSession, folder: str, input_ended: bool) -> None:
    """Make the folder that tells a stream of the end of its input, and once that has come, say so there."""
    lines = closing_lines() if input_ended else []
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(folder)


def report_file_stream(spark: SparkSession, folder: str, lateness_seconds: int,
                       max_files_per_trigger: int | None = None, on_invalid: str = "skip",
                       closing_folder: str | None = None) -> DataFrame:
    """Strictly decoded reports from arriving files, with event time and watermark.

    With ``on_invalid="fail"`` the first line that does not decode stops the
    stream; ``"skip"`` leaves such lines to :func:`quarantine_stream_job`.
    ``closing_folder`` is one of :func:`write_closing_lines`; a checkpoint
    belongs to a stream with or without it.
    """
    if on_invalid not in ("skip", "fail"):
        raise ValueError("on_invalid must be skip or fail")
    lines = collector_line_stream(spark, folder, max_files_per_trigger)
    if closing_folder:
        lines = lines.union(collector_line_stream(spark, closing_folder))
    if on_invalid == "fail":
        report = decoded_report_or_fail(F.col("line"), F.col("file")).alias("report")
        return with_event_time(lines.select(report).select("report.*"), lateness_seconds)
    return with_event_time(decode_lines(lines), lateness_seconds)


def _run(writer, spark, available_now: bool, interval: str, state_partitions: int | None) -> StreamingQuery:
    settings = {"spark.sql.shuffle.partitions": str(int(state_partitions))} if state_partitions else {}
    if available_now:
        query = start_with_settings(spark, settings, writer.trigger(availableNow=True).start)
        query.awaitTermination()
        return query
    return start_with_settings(spark, settings, writer.trigger(processingTime=interval).start)


def csv_stream_job(result: DataFrame, columns: list[str], output_path: str, checkpoint_path: str,
                   available_now: bool = True, interval: str = "1 minute",
                   state_partitions: int | None = None) -> StreamingQuery:
    """Append each closed window of ``result`` to ``output_path`` as headerless CSV lines."""
    writer = (csv_lines(result, columns).writeStream.format("text").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return _run(writer, result.sparkSession, available_now, interval, state_partitions)


def quarantine_stream_job(spark: SparkSession, folder: str, output_path: str, checkpoint_path: str,
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Append the lines of arriving files that do not decode, with their file, as Parquet."""
    rejects = reject_lines(collector_line_stream(spark, folder), keep=("file", "line"))
    writer = (rejects.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint_path))
    return _run(writer, spark, available_now, interval, None)
