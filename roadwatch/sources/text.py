"""Folders of collector text files read back as numbered lines.

Spark's text source splits large files across tasks and does not number
lines.  Line numbers are rebuilt without gathering a file in one task:

1. each line gets the id Spark assigns in reading order
   (``monotonically_increasing_id``), plus its file and the byte offset of
   the file split it came from (``_metadata``);
2. a small per-split table counts lines and notes each split's first id;
   a running sum over a file's splits gives the lines before each split;
3. joining that table back numbers every line.  The split table has one row
   per file split, so adaptive execution broadcasts it once it sees it is
   small.

Only a line feed ends a line: a carriage return before it stays part of
the line, as do blank and whitespace-only lines.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _path_part(root: str) -> str:
    """The decoded path of a folder (plain path or URI) without scheme and authority."""
    root = root.rstrip("/")
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)$", root) or re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(/.*)$", root)
    if m:
        return unquote(m.group(1))
    return root


def read_raw_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line under ``root`` (recursively) with file, split offset and reading-order id."""
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("encoding", "UTF-8")
        .text(root)
    )
    return raw.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_fp"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def number_lines(raw: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Add 1-based ``line_no`` within each file to the output of :func:`read_raw_lines`.

    ``rows`` (default: all of ``raw``) may be any subset of ``raw`` with its
    bookkeeping columns, e.g. only the lines that failed to decode; the
    split counts always come from all of ``raw``.
    """
    rows = raw if rows is None else rows
    splits = raw.groupBy("_fp", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first")
    )
    before = Window.partitionBy("_fp").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = rows.join(splits.drop("_n"), on=["_fp", "_block"])
    return numbered.withColumn(
        "line_no", (F.col("_before") + F.col("_rid") - F.col("_first") + F.lit(1)).cast("int")
    )


def scan_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read a whole folder of text files as (path, line_no, line).

    ``path`` is relative to ``root`` (e.g. ``incoming/b00017/collector-003.csv``)
    and ``line_no`` is 1-based within each file; the text is kept exactly.
    """
    numbered = number_lines(read_raw_lines(spark, root))
    return numbered.select(relative_path(root).alias("path"), "line_no", "line")


def relative_path(root: str):
    """Column: the ``_fp`` file URI decoded, with everything up to ``root/`` removed.

    File URIs percent-encode characters such as spaces; a literal ``+`` is
    protected before decoding.  A file outside ``root`` keeps its full path.
    """
    marker = _sql_str(_path_part(root) + "/")
    decoded = f"url_decode(replace(_fp, '+', '%2B'))"
    return F.expr(
        f"CASE WHEN locate('{marker}', {decoded}) > 0 "
        f"THEN substring({decoded}, locate('{marker}', {decoded}) + char_length('{marker}')) "
        f"ELSE {decoded} END"
    )


def _sql_str(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")
