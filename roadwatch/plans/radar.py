"""Speed radars: eastbound reports above a speed limit in a range of segments.

A radar counts, per expressway and tumbling window, the reports whose
instantaneous speed is strictly above its limit, and lists their vehicle
ids as ``[a - b - c]`` ordered by (time, vid), one entry per report.  The
list is the one aggregate whose size grows with its group; it is kept whole.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import aggregate_lists, first_time, ordered_vids, render_vid_list, report_count
from roadwatch.functions.time import window_index
from roadwatch.operators import filters
from roadwatch.plans import params
from roadwatch.schema import DOMAINS
from roadwatch.session import scratch_path
from roadwatch.sources.sinks import read_csv_lines, write_csv
from roadwatch.sources.tables import read_radar_settings, read_reports

RADAR_PARAMETERS = ("start_segment", "end_segment", "speed_limit", "window_seconds")


def check_radar(start_segment, end_segment, speed_limit, window_seconds) -> None:
    """Validate radar parameters before any data is read."""
    for name, value in zip(RADAR_PARAMETERS, (start_segment, end_segment, speed_limit, window_seconds)):
        filters.require_int(name, value)
    if window_seconds <= 0:
        raise ValueError("window_seconds must be positive")


def radar_hits(reports: DataFrame, start_segment: int, end_segment: int, speed_limit: int) -> DataFrame:
    """The reports one radar catches."""
    hits = filters.eastbound(reports)
    hits = filters.segment_range(hits, start_segment, end_segment)
    return filters.over_speed(hits, speed_limit)


def radar_aggregates():
    return [
        first_time().alias("first_time"),
        report_count().alias("report_count"),
        render_vid_list(ordered_vids()).alias("vids"),
    ]


def speed_radar(reports: DataFrame, start_segment: int, end_segment: int, speed_limit: int,
                window_seconds: int) -> DataFrame:
    """(first_time, xway, report_count, vids) per window and expressway."""
    check_radar(start_segment, end_segment, speed_limit, window_seconds)
    hits = radar_hits(reports, start_segment, end_segment, speed_limit) \
        .withColumn("_bucket", window_index("time", window_seconds))
    return aggregate_lists(hits, ["_bucket", "xway"], radar_aggregates()) \
        .select("first_time", "xway", "report_count", "vids")


def with_arrival_order(reports: DataFrame) -> DataFrame:
    """Tag each report with its place in the input as stored (``arrival``).

    For reports read from files the key is (file path, row index in the
    file): files named in delivery order hold reports in the order they were
    received, so this is arrival order, whatever the task layout.  Input
    that is not a file scan falls back to the order Spark reads it in.
    """
    try:
        return reports.withColumn(
            "arrival", F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        return reports.withColumn("arrival", F.monotonically_increasing_id())


def speed_radar_arrival_lists(reports: DataFrame, start_segment: int, end_segment: int,
                              speed_limit: int, window_seconds: int) -> DataFrame:
    """The radar with each vehicle list in true arrival order within its window,
    one entry per report in the order the reports came in."""
    check_radar(start_segment, end_segment, speed_limit, window_seconds)
    tagged = radar_hits(with_arrival_order(reports), start_segment, end_segment, speed_limit)
    ordered = F.transform(F.sort_array(F.collect_list(F.struct("arrival", "vid"))), lambda p: p["vid"])
    tagged = tagged.withColumn("_bucket", window_index("time", window_seconds))
    aggregates = [first_time().alias("first_time"), report_count().alias("report_count"),
                  render_vid_list(ordered).alias("vids")]
    return aggregate_lists(tagged, ["_bucket", "xway"], aggregates).select("first_time", "xway", "report_count", "vids")


def usable_radars(settings: DataFrame) -> DataFrame:
    """Radars whose four parameters are set and whose window is positive."""
    complete = F.lit(True)
    for name in RADAR_PARAMETERS:
        complete = complete & F.col(name).isNotNull()
    return settings.where(complete & (F.col("window_seconds") > 0)).select("radar_id", *RADAR_PARAMETERS)


def radar_settings_rejects(settings: DataFrame) -> DataFrame:
    """Radars that cannot run: ``missing_parameter`` or ``bad_window``."""
    missing = F.lit(False)
    for name in RADAR_PARAMETERS:
        missing = missing | F.col(name).isNull()
    reason = F.when(missing, F.lit("missing_parameter")).when(F.col("window_seconds") <= 0, F.lit("bad_window"))
    return settings.select("radar_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def radar_fleet_hits(reports: DataFrame, radars: DataFrame) -> DataFrame:
    """Reports caught by each usable radar, tagged with its id and window length.

    Each radar's range is expanded over the road's segments, at most one row
    per segment, and joined on the segment, so a report meets only radars near
    it.  Segments outside the road (sensor faults) count as its first or last
    one for the join; the range itself is then compared exactly.  Spark picks
    the join by the tables' sizes.
    """
    low, high = DOMAINS["seg"]

    def on_road(segment):
        return F.greatest(F.lit(low), F.least(F.lit(high), segment))

    east = filters.eastbound(reports).select("time", "vid", "speed", "xway", "seg", on_road(F.col("seg")).alias("_seg"))
    watched = F.sequence(on_road(F.col("start_segment")), on_road(F.col("end_segment")))
    per_segment = radars.where("start_segment <= end_segment").select("*", F.explode(watched).alias("_seg"))
    caught = F.col("seg").between(F.col("start_segment"), F.col("end_segment")) & (F.col("speed") > F.col("speed_limit"))
    return east.join(per_segment, "_seg").where(caught).select("radar_id", "window_seconds", "time", "vid", "xway")


def radar_fleet(reports: DataFrame, settings: DataFrame) -> DataFrame:
    """Every usable radar at once: (radar_id, first_time, xway, report_count, vids)."""
    hits = radar_fleet_hits(reports, usable_radars(settings)) \
        .withColumn("_bucket", window_index("time", F.col("window_seconds")))
    return aggregate_lists(hits, ["radar_id", "_bucket", "xway"], radar_aggregates()) \
        .select("radar_id", "first_time", "xway", "report_count", "vids")


def repeat_speeders(reports: DataFrame, start_segment: int, end_segment: int, speed_limit: int,
                    window_seconds: int, min_windows: int = 3) -> DataFrame:
    """Vehicles the radar catches in at least ``min_windows`` distinct (window, xway) pairs."""
    check_radar(start_segment, end_segment, speed_limit, window_seconds)
    hits = radar_hits(reports, start_segment, end_segment, speed_limit)
    per_window = hits.groupBy("vid", window_index("time", window_seconds).alias("_w"), "xway").agg(
        report_count().alias("_n"), F.max("speed").alias("_top")
    )
    return (
        per_window.groupBy("vid")
        .agg(F.count(F.lit(1)).alias("windows"), F.sum("_n").alias("reports"), F.max("_top").alias("top_speed"))
        .where(F.col("windows") >= min_windows)
    )


def write_speed_radar_csv(radar_result: DataFrame, path: str) -> None:
    """Write radar results as headerless CSV lines,
    e.g. ``3605,2,3,[0 - 51004 - 0]``; refuses an existing folder."""
    write_csv(radar_result, path, ["first_time", "xway", "report_count", "vids"])


def _standard(fn, spark, folder):
    return fn(read_reports(spark, folder), params.RADAR_START_SEGMENT, params.RADAR_END_SEGMENT,
              params.RADAR_SPEED_LIMIT, params.RADAR_WINDOW_SECONDS)


def run_speed_radar(spark: SparkSession, folder: str) -> DataFrame:
    return _standard(speed_radar, spark, folder)


def run_speed_radar_arrival_lists(spark: SparkSession, folder: str) -> DataFrame:
    return _standard(speed_radar_arrival_lists, spark, folder)


def run_repeat_speeders(spark: SparkSession, folder: str) -> DataFrame:
    return _standard(repeat_speeders, spark, folder)


def run_render_speed_radar_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the standard radar's CSV to a fresh folder and read its lines back."""
    out = scratch_path(spark, "speed-radar-csv")
    write_speed_radar_csv(_standard(speed_radar, spark, folder), out)
    return read_csv_lines(spark, out)


def radar_fleet_job(reports: DataFrame, settings: DataFrame, output_path: str, rejects_path: str) -> None:
    """Run every usable radar into one Parquet result set and list the
    unusable settings, with their ids and reasons, beside it."""
    radar_settings_rejects(settings).write.mode("errorifexists").parquet(rejects_path)
    radar_fleet(reports, settings).write.mode("errorifexists").parquet(output_path)


def run_radar_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """The fleet job into fresh folders under the checkpoint root; returns the results."""
    out = scratch_path(spark, "radar-fleet")
    radar_fleet_job(read_reports(spark, folder), read_radar_settings(spark, folder), f"{out}/results", f"{out}/rejects")
    return spark.read.parquet(f"{out}/results")


def run_radar_settings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return radar_settings_rejects(read_radar_settings(spark, folder))


def run_over_speed_reports(spark: SparkSession, folder: str) -> DataFrame:
    return filters.over_speed(read_reports(spark, folder), params.RADAR_SPEED_LIMIT)


def run_eastbound_reports(spark: SparkSession, folder: str) -> DataFrame:
    return filters.eastbound(read_reports(spark, folder))


def run_segment_range_reports(spark: SparkSession, folder: str) -> DataFrame:
    return filters.segment_range(read_reports(spark, folder), params.RADAR_START_SEGMENT, params.RADAR_END_SEGMENT)


SPEED_RADAR_SQL = """
SELECT min("time") AS first_time, xway, count(*) AS report_count,
       '[' || string_agg(CAST(vid AS VARCHAR), ' - ' ORDER BY "time", vid) || ']' AS vids
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 40 AND 49 AND speed > 80
GROUP BY CAST(floor("time" / 300) AS BIGINT), xway
"""

RENDER_SPEED_RADAR_CSV_SQL = """
SELECT concat_ws(',', first_time, xway, report_count, vids) AS csv_line FROM (""" + SPEED_RADAR_SQL + """)
"""

RADAR_FLEET_SQL = """
WITH radars AS (
  SELECT * FROM radar_settings
  WHERE start_segment IS NOT NULL AND end_segment IS NOT NULL AND speed_limit IS NOT NULL
    AND window_seconds IS NOT NULL AND window_seconds > 0
)
SELECT r.radar_id, min(p."time") AS first_time, p.xway, count(*) AS report_count,
       '[' || string_agg(CAST(p.vid AS VARCHAR), ' - ' ORDER BY p."time", p.vid) || ']' AS vids
FROM position_reports p JOIN radars r
  ON p.dir = 0 AND p.seg BETWEEN r.start_segment AND r.end_segment AND p.speed > r.speed_limit
GROUP BY r.radar_id, CAST(floor(p."time" / r.window_seconds) AS BIGINT), p.xway
"""

RADAR_SETTINGS_REJECTS_SQL = """
SELECT radar_id,
       CASE WHEN start_segment IS NULL OR end_segment IS NULL OR speed_limit IS NULL
                 OR window_seconds IS NULL THEN 'missing_parameter'
            ELSE 'bad_window' END AS reason
FROM radar_settings
WHERE start_segment IS NULL OR end_segment IS NULL OR speed_limit IS NULL
   OR window_seconds IS NULL OR window_seconds <= 0
"""

REPEAT_SPEEDERS_SQL = """
WITH hits AS (
  SELECT * FROM position_reports WHERE dir = 0 AND seg BETWEEN 40 AND 49 AND speed > 80
)
SELECT vid, count(DISTINCT (CAST(floor("time" / 300) AS BIGINT), xway)) AS windows,
       count(*) AS reports, max(speed) AS top_speed
FROM hits GROUP BY vid
HAVING count(DISTINCT (CAST(floor("time" / 300) AS BIGINT), xway)) >= 3
"""

OVER_SPEED_REPORTS_SQL = "SELECT * FROM position_reports WHERE speed > 80"
EASTBOUND_REPORTS_SQL = "SELECT * FROM position_reports WHERE dir = 0"
SEGMENT_RANGE_REPORTS_SQL = "SELECT * FROM position_reports WHERE seg BETWEEN 40 AND 49"
