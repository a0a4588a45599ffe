"""Starting streaming queries with exactly-once Parquet output.

``run_available`` processes whatever input has arrived and stops: the
scheduled-job pattern (``Trigger.AvailableNow``).  Calling it again later
resumes from the checkpoint, so each call is a restart that neither loses
nor repeats rows.  ``start`` runs continuously on a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _writer(result: DataFrame, output_path: str, checkpoint_path: str, query_name: str | None):
    writer = (result.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", output_path))
    if query_name:
        writer = writer.queryName(query_name)
    return writer


# With several stateful operators in one query, Spark checks late rows against
# the watermark of the micro-batch before last, so a row for a just-closed
# window is still accepted once.  A query with a single stateful operator can
# switch that off and drop a row as soon as any earlier micro-batch moved the
# watermark past its window.
_ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"


def start_with_settings(spark, settings: dict, start_fn):
    """Start a query with some session settings in force; the query captures
    them at start (and its checkpoint keeps them), the session gets its
    previous values back."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return start_fn()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def stream_settings(strict_late_drop: bool, state_partitions: int | None) -> dict:
    """Session settings a new query starts with (see :func:`run_available`)."""
    settings = {_ALLOW_MULTIPLE: "false"} if strict_late_drop else {}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    return settings


def batch_folder(spark, checkpoint_path: str, epoch_id: int) -> str:
    """Sub-folder of one micro-batch's output: the same when it is replayed, and
    another for a query that starts from a new checkpoint."""
    query = spark.read.text(f"{checkpoint_path}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
    return f"run={query}/epoch={epoch_id}"


def run_available(result: DataFrame, output_path: str, checkpoint_path: str,
                  query_name: str | None = None, strict_late_drop: bool = False,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Process all input available now, append closed windows, then stop.

    ``strict_late_drop`` (single stateful operator only) drops a late row
    against the watermark of all earlier micro-batches.  ``state_partitions``
    sets the number of state-store partitions when the checkpoint is new
    (later restarts keep the checkpoint's number).
    """
    settings = stream_settings(strict_late_drop, state_partitions)
    writer = _writer(result, output_path, checkpoint_path, query_name).trigger(availableNow=True)
    query = start_with_settings(result.sparkSession, settings, writer.start)
    query.awaitTermination()
    return query


def start(result: DataFrame, output_path: str, checkpoint_path: str, interval: str = "1 minute",
          query_name: str | None = None) -> StreamingQuery:
    """Run continuously, one micro-batch per ``interval``."""
    return _writer(result, output_path, checkpoint_path, query_name).trigger(processingTime=interval).start()


def rows_dropped_by_watermark(queries) -> int:
    """Sum of Spark's late-row drop metric over the progress of the given runs.

    Spark reports it after map-side partial aggregation, so it counts
    dropped partial groups; an exact count of dropped input rows is the
    difference between rows in and rows aggregated.
    """
    total = 0
    for q in queries:
        for p in q.recentProgress:
            for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
                total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                          else op.numRowsDroppedByWatermark)
    return total
