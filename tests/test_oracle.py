"""Every query with a DuckDB statement equals DuckDB over the same tables."""

import pytest

from compare import assert_same
from roadwatch.plans import congestion, exit_lane, ingest, merge, quality, radar, segment_speed, summaries, tolls

CASES = {
    "exit_lane_counts": (exit_lane.run_exit_lane_counts, exit_lane.EXIT_LANE_COUNTS_SQL),
    "exit_lane_counts_by_segment": (exit_lane.run_exit_lane_counts_by_segment, exit_lane.EXIT_LANE_COUNTS_BY_SEGMENT_SQL),
    "exit_lane_distinct_vehicles": (exit_lane.run_exit_lane_distinct_vehicles, exit_lane.EXIT_LANE_DISTINCT_VEHICLES_SQL),
    "exit_lane_counts_dedup": (exit_lane.run_exit_lane_counts_dedup, exit_lane.EXIT_LANE_COUNTS_DEDUP_SQL),
    "window_vehicle_lists": (exit_lane.run_window_vehicle_lists, exit_lane.WINDOW_VEHICLE_LISTS_SQL),
    "speed_radar": (radar.run_speed_radar, radar.SPEED_RADAR_SQL),
    "render_speed_radar_csv": (radar.run_render_speed_radar_csv, radar.RENDER_SPEED_RADAR_CSV_SQL),
    "repeat_speeders": (radar.run_repeat_speeders, radar.REPEAT_SPEEDERS_SQL),
    "radar_fleet": (radar.run_radar_fleet, radar.RADAR_FLEET_SQL),
    "radar_settings_rejects": (radar.run_radar_settings_rejects, radar.RADAR_SETTINGS_REJECTS_SQL),
    "over_speed_reports": (radar.run_over_speed_reports, radar.OVER_SPEED_REPORTS_SQL),
    "eastbound_reports": (radar.run_eastbound_reports, radar.EASTBOUND_REPORTS_SQL),
    "segment_range_reports": (radar.run_segment_range_reports, radar.SEGMENT_RANGE_REPORTS_SQL),
    "segment_average_speed": (segment_speed.run_segment_average_speed, segment_speed.SEGMENT_AVERAGE_SPEED_SQL),
    "segment_fastest_vehicle": (segment_speed.run_segment_fastest_vehicle, segment_speed.SEGMENT_FASTEST_VEHICLE_SQL),
    "segment_fastest_ties": (segment_speed.run_segment_fastest_ties, segment_speed.SEGMENT_FASTEST_TIES_SQL),
    "top_k_fastest_vehicles": (segment_speed.run_top_k_fastest_vehicles, segment_speed.TOP_K_FASTEST_VEHICLES_SQL),
    "hourly_max_average_by_xway": (segment_speed.run_hourly_max_average_by_xway, segment_speed.HOURLY_MAX_AVERAGE_BY_XWAY_SQL),
    "segment_speed_all": (segment_speed.run_segment_speed_all, segment_speed.SEGMENT_SPEED_ALL_SQL),
    "segment_fastest_all": (segment_speed.run_segment_fastest_all, segment_speed.SEGMENT_FASTEST_ALL_SQL),
    "vehicle_hour_speed": (segment_speed.run_vehicle_hour_speed, segment_speed.VEHICLE_HOUR_SPEED_SQL),
    "segment_watch_job": (segment_speed.run_segment_watch_job, segment_speed.SEGMENT_WATCH_JOB_SQL),
    "segment_reports": (segment_speed.run_segment_reports, segment_speed.SEGMENT_REPORTS_SQL),
    "windowed_report_counts": (summaries.run_windowed_report_counts, summaries.WINDOWED_REPORT_COUNTS_SQL),
    "window_first_reports": (summaries.run_window_first_reports, summaries.WINDOW_FIRST_REPORTS_SQL),
    "report_event_times": (summaries.run_report_event_times, summaries.REPORT_EVENT_TIMES_SQL),
    "xway_hour_summary": (summaries.run_xway_hour_summary, summaries.XWAY_HOUR_SUMMARY_SQL),
    "top_vehicle_reporters": (summaries.run_top_vehicle_reporters, summaries.TOP_VEHICLE_REPORTERS_SQL),
    "vehicle_xway_switches": (summaries.run_vehicle_xway_switches, summaries.VEHICLE_XWAY_SWITCHES_SQL),
    "duplicate_reports": (quality.run_duplicate_reports, quality.DUPLICATE_REPORTS_SQL),
    "report_dedup": (quality.run_report_dedup, quality.REPORT_DEDUP_SQL),
    "report_domain_audit": (quality.run_report_domain_audit, quality.REPORT_DOMAIN_AUDIT_SQL),
    "exit_lane_reports": (quality.run_exit_lane_reports, quality.EXIT_LANE_REPORTS_SQL),
    "decode_report_lines": (ingest.run_decode_report_lines, ingest.DECODE_REPORT_LINES_SQL),
    "report_line_rejects": (ingest.run_report_line_rejects, ingest.REPORT_LINE_REJECTS_SQL),
    "report_ingest": (ingest.run_report_ingest, ingest.REPORT_INGEST_SQL),
    "batch_quality_counts": (ingest.run_batch_quality_counts, ingest.BATCH_QUALITY_COUNTS_SQL),
    "segment_tolls": (tolls.run_segment_tolls, tolls.SEGMENT_TOLLS_SQL),
    "toll_accounts": (tolls.run_toll_accounts, tolls.TOLL_ACCOUNTS_SQL),
    "accident_delays": (congestion.run_accident_delays, congestion.ACCIDENT_DELAYS_SQL),
    "traffic_jams": (congestion.run_traffic_jams, congestion.TRAFFIC_JAMS_SQL),
    "late_report_audit": (ingest.run_late_report_audit, ingest.LATE_REPORT_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, small_dir, name):
    run, sql = CASES[name]
    assert_same(run(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("name", ["exit_lane_counts", "speed_radar", "segment_fastest_vehicle", "radar_fleet",
                                  "decode_report_lines", "late_report_audit", "window_first_reports", "segment_tolls",
                                  "toll_accounts", "accident_delays", "traffic_jams"])
def test_matches_duckdb_on_odd_rows(spark, name):
    from conftest import data_dir
    import os
    odd = os.path.join(os.path.dirname(data_dir("sf0.001")), "odd")
    run, sql = CASES[name]
    assert_same(run(spark, odd), odd, sql)


def test_zero_lateness_batch_form(spark, small_dir):
    from roadwatch.sources.tables import read_report_lines
    out = ingest.zero_lateness_exit_lane_counts(read_report_lines(spark, small_dir))
    assert_same(out, small_dir, ingest.ZERO_LATENESS_EXIT_LANE_COUNTS_SQL)


def test_merge_equals_batch_and_is_idempotent(spark, small_dir, scratch):
    from pyspark.sql import functions as F
    from roadwatch.sources.tables import read_report_lines
    lines = read_report_lines(spark, small_dir)
    table = merge.MergedTable(spark, f"{scratch}/merged", merge.EXIT_LANE_COUNTS)
    batches = sorted(r[0] for r in lines.select("batch").distinct().collect())
    half = len(batches) // 2
    table.apply(lines.where(F.col("batch").isin(batches[half:])))
    table.apply(lines.where(F.col("batch").isin(batches[:half])))
    first = sorted(tuple(r) for r in table.read().collect())
    table.apply(lines.where(F.col("batch") == batches[3]))
    assert sorted(tuple(r) for r in table.read().collect()) == first
    assert sorted(r.batch for r in table.ledger().collect()) == batches
    assert_same(table.read().select("hour", "xway", "first_time", "lane", "report_count"), small_dir,
                merge.EXIT_LANE_COUNTS_MERGE_SQL)


def test_segment_average_merge_takes_late_lines(spark, scratch):
    from roadwatch.schema import LINE_SCHEMA
    table = merge.MergedTable(spark, f"{scratch}/merged", merge.segment_average_speed_spec(30))
    table.apply(spark.createDataFrame([], LINE_SCHEMA))
    assert table.read().count() == 0 and table.ledger().count() == 0
    # Collector lines made up for the test; the second batch brings an earlier report of vehicle 7.
    table.apply(spark.createDataFrame([(1, "a", 1, "100,7,50,2,1,0,30,1"), (1, "a", 2, "3700,7,40,2,1,0,30,1"),
                                       (1, "a", 3, "100,8,50,2,1,0,31,1")], LINE_SCHEMA))
    table.apply(spark.createDataFrame([(2, "b", 1, "90,7,61,5,1,0,30,1"), (2, "b", 2, "broken")], LINE_SCHEMA))
    table.apply(spark.createDataFrame([(3, "c", 1, "broken")], LINE_SCHEMA))
    rows = table.read().select("hour", "vid", "xway", "avg_speed", "report_count").collect()
    assert sorted(map(tuple, rows)) == [(0, 7, 5, 55, 2), (1, 7, 2, 40, 1)]
    assert sorted(r.batch for r in table.ledger().collect()) == [1, 2, 3]


def test_ingest_accounts_for_every_line(spark, small_dir, scratch):
    from roadwatch.sources.tables import read_report_lines
    lines = read_report_lines(spark, small_dir)
    ingest.ingest_report_lines(lines, f"{scratch}/reports", f"{scratch}/quarantine")
    reports = spark.read.parquet(f"{scratch}/reports").select("path", "line_no")
    quarantine = spark.read.parquet(f"{scratch}/quarantine").select("path", "line_no")
    both = reports.unionByName(quarantine)
    assert both.count() == lines.count()
    assert both.exceptAll(lines.select("path", "line_no")).count() == 0
