"""Structured Streaming versions of the report queries.

Reports (or raw lines) arrive as files in a folder; each query keeps its
progress and window state in a checkpoint and appends each window's result
to a Parquet folder exactly once, when the watermark closes the window.

A live stream never ends, so open windows stay open.  A bounded replay
ends with closing reports (see :mod:`roadwatch.streaming.source`), which move
the watermark past every real window so the last, unfinished windows are
emitted too.
"""
