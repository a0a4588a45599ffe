"""Typed tables stored as Parquet under one folder, one ``<name>.parquet`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import REPORT_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """position_reports with the eight report columns in field order."""
    return read_table(spark, folder, "position_reports").select(*REPORT_COLUMNS)


def read_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """report_lines: batch, path, line_no, line."""
    return read_table(spark, folder, "report_lines").select("batch", "path", "line_no", "line")


def read_radar_settings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "radar_settings")


def read_segment_watches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "segment_watches")
