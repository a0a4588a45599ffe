"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()

# Rows handed to a Python worker are worked through in groups of about this many bytes of text.
GROUP_BYTES = 4 << 20
# A key with more than one in so many rows is joined without a shuffle.
HOT_SHARE = 1000


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other capitals keep their form."""
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id; null and empty texts are alike."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def text_groups(batches: Iterator[pa.RecordBatch], column: str, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into groups of bounded text size, with the texts as UTF-8 (null: empty)."""
    for batch in batches:
        column_text = batch.column(column).cast(pa.binary())
        sizes = pc.fill_null(pc.binary_length(column_text), 0).to_pylist()
        start, size = 0, 0
        for i, more in enumerate([*sizes, group_bytes + 1]):
            if i > start and size + more > group_bytes:
                yield batch.slice(start, i - start), [t or b"" for t in column_text.slice(start, i - start).to_pylist()]
                start, size = i, 0
            size += more


def join_counted(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``names`` per key, where some keys may hold much of ``rows``.

    ``names`` has a column n, how many rows hold the key.  Keys with over a
    thousandth of all rows, so fewer than a thousand keys, are joined where
    their rows lie; the others are shuffled.  ``n`` is left out of the result.
    """
    total = names.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(names.where(F.col("n") * HOT_SHARE > total).drop("n"))
    seldom = names.where(F.col("n") * HOT_SHARE <= total).drop("n").hint("merge")
    return rows.join(often, key).unionByName(rows.join(often.select(key), key, "left_anti").join(seldom, key))
