"""Headerless CSV output of job results.

A result row becomes one line: fields joined by single commas, integers in
plain decimal, no header, quotes or padding.  Rendering is an explicit
column expression and the folder is written with Spark's text writer in its
default error-if-exists mode, so an existing output folder is never
overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def require_new(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any of the output folders exists, before a job does any work."""
    for path in filter(None, paths):
        if path_exists(spark, path):
            raise FileExistsError(f"output folder exists: {path}")


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder that a job appends to; without rows while nothing has been written to it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def csv_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``csv_line`` string per row."""
    columns = columns or df.columns
    return df.select(F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("csv_line"))


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Write rows as headerless, unquoted CSV; by default fail if ``path`` exists."""
    csv_lines(df, columns).write.mode(mode).text(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """A written CSV folder back as its lines."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "csv_line")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A written CSV folder back as typed rows; none while nothing has been written to it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)
