"""Both segment-speed outputs from one read of a report stream.

The hourly per-vehicle averages come out of a windowed aggregation in append
mode, so each micro-batch carries only closed hours, and every vehicle of
an hour closes in the same micro-batch (their windows end together).  The
fastest vehicle per hour and expressway can therefore be taken inside that
micro-batch, and both outputs are written from it.  Each micro-batch has a
folder of its own, named by the query and the batch: a replayed micro-batch
replaces its earlier attempt, and another query's output is never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadwatch.operators.ranking import fastest_per_group
from roadwatch.sources.sinks import read_csv, read_stored, write_csv
from roadwatch.streaming.queries import segment_averages_stream
from roadwatch.streaming.runner import batch_folder, start_with_settings, stream_settings

COLUMNS = ["vid", "xway", "avg_speed"]


def _write_both(averages_path: str, fastest_path: str, checkpoint_path: str, as_csv: bool, counts_path: str | None):
    def write_one(rows: DataFrame, path: str) -> None:
        if as_csv:
            write_csv(rows, path, COLUMNS, mode="overwrite")
        else:
            rows.select(*COLUMNS).write.mode("overwrite").parquet(path)

    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = batch_folder(batch.sparkSession, checkpoint_path, epoch_id)
        hourly = batch.withColumnRenamed("index", "hour").drop("window").persist()
        try:
            if hourly.count() == 0:  # no hour closed
                return
            write_one(hourly, f"{averages_path}/{folder}")
            write_one(fastest_per_group(hourly, ["hour", "xway"]), f"{fastest_path}/{folder}")
            if counts_path:
                hourly.groupBy("hour").agg(F.sum("report_count").alias("reports")) \
                    .write.mode("overwrite").parquet(f"{counts_path}/{folder}")
        finally:
            hourly.unpersist()
    return write


def segment_speed_stream_job(reports: DataFrame, segment: int, averages_path: str, fastest_path: str,
                             checkpoint_path: str, available_now: bool = True, interval: str = "1 minute",
                             state_partitions: int | None = None, as_csv: bool = False,
                             strict_late_drop: bool = False, counts_path: str | None = None) -> StreamingQuery:
    """Per-vehicle hourly averages in one segment and the hourly fastest vehicle,
    from one read of ``reports`` (a stream carrying event time and watermark).

    ``as_csv`` writes headerless CSV lines instead of Parquet.
    ``state_partitions`` sets the number of state-store partitions when the
    checkpoint is new.  ``strict_late_drop`` drops a late report against the
    watermark of all earlier micro-batches; ``counts_path`` gets the number of
    reports in each closed hour, which tells how many came too late."""
    writer = segment_averages_stream(reports, segment).writeStream.outputMode("append") \
        .foreachBatch(_write_both(averages_path, fastest_path, checkpoint_path, as_csv, counts_path)) \
        .option("checkpointLocation", checkpoint_path)
    settings = stream_settings(strict_late_drop, state_partitions)
    if available_now:
        query = start_with_settings(reports.sparkSession, settings, writer.trigger(availableNow=True).start)
        query.awaitTermination()
        return query
    return start_with_settings(reports.sparkSession, settings, writer.trigger(processingTime=interval).start)


def read_segment_speed_stream_outputs(spark: SparkSession, averages_path: str, fastest_path: str,
                                      as_csv: bool = False) -> DataFrame:
    """Both outputs as (output, vid, xway, avg_speed)."""
    read = read_csv if as_csv else read_stored
    schema = "vid int, xway int, avg_speed int"
    averages = read(spark, averages_path, schema).select(F.lit("averages").alias("output"), *COLUMNS)
    fastest = read(spark, fastest_path, schema).select(F.lit("fastest").alias("output"), *COLUMNS)
    return averages.unionByName(fastest)
