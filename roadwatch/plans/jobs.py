"""Whole jobs: a folder of collector text files in, headerless CSV out.

Each job reads every file under its input folder as lines, decodes them
strictly, computes its result and writes it as CSV, refusing to write into
an existing folder.  Invalid lines either stop the job (``on_invalid="fail"``)
or go to a quarantine table with their file and line number
(``"quarantine"``).

In quarantine mode the text is scanned once: every line is decoded into a
staged Parquet table in the shared checkpoint folder (typed fields for valid
lines, the text and position for invalid ones).  The result reads the typed
columns, the quarantine the rejected lines and the per-split line counts
that number them; nothing is cached in executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.decode import decoded_report_or_fail, field_values, line_is_valid
from roadwatch.operators import filters
from roadwatch.operators.ranking import fastest_per_group
from roadwatch.plans.exit_lane import exit_lane_counts
from roadwatch.plans.radar import check_radar, speed_radar
from roadwatch.plans.segment_speed import segment_averages
from roadwatch.schema import EASTBOUND, EXIT_LANE, REPORT_COLUMNS
from roadwatch.session import materialize, scratch_path
from roadwatch.sources.sinks import read_csv, require_new, write_csv
from roadwatch.sources.text import number_lines, read_raw_lines, relative_path

ON_INVALID = ("fail", "quarantine")

EXIT_LANE_COLUMNS = ["first_time", "xway", "lane", "report_count"]
RADAR_COLUMNS = ["first_time", "xway", "report_count", "vids"]
VEHICLE_SPEED_COLUMNS = ["vid", "xway", "avg_speed"]


class DecodedFiles:
    """Typed reports decoded from a folder of text files, at least those ``wanted``, plus the rejects."""

    def __init__(self, spark: SparkSession, input_root: str, on_invalid: str, wanted: Column):
        if on_invalid not in ON_INVALID:
            raise ValueError(f"on_invalid must be one of {ON_INVALID}")
        self.root = input_root
        self.on_invalid = on_invalid
        raw = read_raw_lines(spark, input_root)
        if on_invalid == "fail":
            self._staged = None
            rec = decoded_report_or_fail(F.col("line"), relative_path(input_root))
            self.reports = raw.select(rec.alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in REPORT_COLUMNS])
        else:
            path = scratch_path(spark, "decoded-lines")
            valid = line_is_valid(F.col("line"))
            fields = [F.when(valid, v).alias(c) for c, v in zip(REPORT_COLUMNS, field_values(F.col("line")))]
            decoded = raw.select("_fp", "_block", "_rid", valid.alias("_valid"), *fields,
                                 F.when(~valid, F.col("line")).alias("line"))
            # Every line keeps its place, which numbers the rejects; only wanted reports keep their fields.
            decoded.select("_fp", "_block", "_rid", "_valid", wanted.alias("_wanted"),
                           *[F.when(wanted, F.col(c)).alias(c) for c in REPORT_COLUMNS], "line") \
                .write.mode("errorifexists").parquet(path)
            self._staged = spark.read.parquet(path)
            self.reports = self._staged.where("_wanted").select(*REPORT_COLUMNS)

    def write_quarantine(self, path: str) -> None:
        """Write rejected lines as (path, line_no, line) Parquet; no-op in fail mode."""
        if self._staged is None:
            return
        rejected = self._staged.where(~F.col("_valid"))
        numbered = number_lines(self._staged.select("_fp", "_block", "_rid"), rejected)
        numbered.select(relative_path(self.root).alias("path"), "line_no", "line") \
            .write.mode("errorifexists").parquet(path)


def _check_mode(on_invalid: str, quarantine_path: str | None) -> None:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    if on_invalid == "quarantine" and not quarantine_path:
        raise ValueError("quarantine mode needs a quarantine_path")


def exit_lane_job(spark: SparkSession, input_root: str, output_path: str,
                  quarantine_path: str | None = None, on_invalid: str = "quarantine") -> None:
    """Hourly exit-lane counts per expressway from raw report files, as CSV."""
    _check_mode(on_invalid, quarantine_path)
    require_new(spark, output_path, quarantine_path)
    files = DecodedFiles(spark, input_root, on_invalid, F.col("lane") == EXIT_LANE)
    write_csv(exit_lane_counts(files.reports), output_path, EXIT_LANE_COLUMNS)
    files.write_quarantine(quarantine_path)


def speed_radar_job(spark: SparkSession, input_root: str, output_path: str, start_segment: int,
                    end_segment: int, speed_limit: int, window_seconds: int,
                    quarantine_path: str | None = None, on_invalid: str = "quarantine") -> None:
    """Speed-radar results from raw report files, as CSV.  Parameters are
    checked before any file is read."""
    check_radar(start_segment, end_segment, speed_limit, window_seconds)
    _check_mode(on_invalid, quarantine_path)
    require_new(spark, output_path, quarantine_path)
    files = DecodedFiles(spark, input_root, on_invalid, (F.col("dir") == EASTBOUND) & (F.col("speed") > speed_limit)
                         & F.col("seg").between(start_segment, end_segment))
    result = speed_radar(files.reports, start_segment, end_segment, speed_limit, window_seconds)
    write_csv(result, output_path, RADAR_COLUMNS)
    files.write_quarantine(quarantine_path)


def segment_speed_job(spark: SparkSession, input_root: str, averages_path: str, fastest_path: str,
                      segment: int, quarantine_path: str | None = None, on_invalid: str = "quarantine") -> None:
    """Per-vehicle hourly averages in one segment and the fastest vehicle per
    expressway and hour, as two CSV folders.

    The averages are computed once and stored in the shared checkpoint
    folder; both outputs read that copy.
    """
    filters.require_int("segment", segment)
    _check_mode(on_invalid, quarantine_path)
    require_new(spark, averages_path, fastest_path, quarantine_path)
    files = DecodedFiles(spark, input_root, on_invalid, F.col("seg") == segment)
    averages =materialize(segment_averages(files.reports, segment))
    write_csv(filters.vehicle_speed(averages), averages_path, VEHICLE_SPEED_COLUMNS)
    fastest = fastest_per_group(averages, ["hour", "xway"])
    write_csv(filters.vehicle_speed(fastest), fastest_path, VEHICLE_SPEED_COLUMNS)
    files.write_quarantine(quarantine_path)


def read_segment_speed_outputs(spark: SparkSession, averages_path: str, fastest_path: str) -> DataFrame:
    """Both CSV outputs of :func:`segment_speed_job` as (output, vid, xway, avg_speed)."""
    schema = "vid int, xway int, avg_speed int"
    averages = read_csv(spark, averages_path, schema).select(F.lit("averages").alias("output"), "*")
    fastest = read_csv(spark, fastest_path, schema).select(F.lit("fastest").alias("output"), "*")
    return averages.unionByName(fastest)
