"""Binary files through Spark's own writers and readers, on any file system Spark reaches.

Each row's bytes become one file.  The writer ends every file with one line
feed, which the formats here allow for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blobs(blobs: DataFrame, path: str) -> None:
    """Write the one binary column of ``blobs``; refuses an existing folder."""
    column = blobs.columns[0]
    blobs.select(F.col(column).cast("string")).write.option("maxRecordsPerFile", 1).option("compression", "none").text(path)


def read_blobs(spark: SparkSession, path: str) -> DataFrame:
    """Rows of path and content; a folder without files gives none."""
    return spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")
