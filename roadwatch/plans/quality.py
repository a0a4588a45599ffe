"""Data-quality jobs over position reports: retransmissions, domains, hot ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import filters
from roadwatch.operators.audit import domain_problems
from roadwatch.operators.dedup import dedup_reports, duplicate_reports
from roadwatch.operators.sketches import heavy_hitters
from roadwatch.session import scratch_path
from roadwatch.sources.tables import read_reports


def write_dedup_reports(reports: DataFrame, path: str) -> None:
    """Write each distinct report once as a Parquet table at ``path`` (must not exist)."""
    dedup_reports(reports).write.mode("errorifexists").parquet(path)


def heavy_hitter_vehicles_approx(reports: DataFrame, min_share: float = 0.01,
                                 max_error_share: float = 0.001) -> DataFrame:
    """Vehicle ids holding at least ``min_share`` of all reports, from a frequent-items sketch."""
    return heavy_hitters(reports, "vid", min_share, max_error_share)


def run_duplicate_reports(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_reports(read_reports(spark, folder))


def run_report_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate into a fresh table under the checkpoint folder and read it back."""
    out = scratch_path(spark, "report-dedup")
    write_dedup_reports(read_reports(spark, folder), out)
    return spark.read.parquet(out)


def run_report_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    return domain_problems(read_reports(spark, folder))


def run_heavy_hitter_vehicles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitter_vehicles_approx(read_reports(spark, folder))


def run_exit_lane_reports(spark: SparkSession, folder: str) -> DataFrame:
    return filters.exit_lane(read_reports(spark, folder))


DUPLICATE_REPORTS_SQL = """
SELECT "time", vid, speed, xway, lane, dir, seg, pos, count(*) AS copies
FROM position_reports GROUP BY ALL HAVING count(*) > 1
"""

REPORT_DEDUP_SQL = "SELECT DISTINCT \"time\", vid, speed, xway, lane, dir, seg, pos FROM position_reports"

REPORT_DOMAIN_AUDIT_SQL = """
SELECT * FROM (
  SELECT *, concat_ws(',',
      CASE WHEN "time" < 0 THEN 'time' END,
      CASE WHEN vid < 0 THEN 'vid' END,
      CASE WHEN speed < 0 OR speed > 100 THEN 'speed' END,
      CASE WHEN xway < 0 THEN 'xway' END,
      CASE WHEN lane < 0 OR lane > 4 THEN 'lane' END,
      CASE WHEN dir < 0 OR dir > 1 THEN 'dir' END,
      CASE WHEN seg < 0 OR seg > 99 THEN 'seg' END,
      CASE WHEN pos < 0 OR pos > 527999 THEN 'pos' END) AS problems
  FROM position_reports)
WHERE problems <> ''
"""

EXIT_LANE_REPORTS_SQL = "SELECT * FROM position_reports WHERE lane = 4"
