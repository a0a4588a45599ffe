"""roadwatch: highway position-report analytics on Spark.

Vehicles on expressways send a position report every 30 seconds.  This
library turns those reports (typed tables, raw text lines or live streams)
into per-expressway, per-hour traffic results: exit-lane counts, speed-radar
hits, per-vehicle segment averages, the fastest vehicle per hour, and the
audit, ingest and incremental-merge jobs around them.

Every query is a ``DataFrame -> DataFrame`` composition of Spark built-in
expressions, so it runs unchanged on a laptop or a large cluster, in batch
or in Structured Streaming.
"""

__version__ = "0.1.0"
