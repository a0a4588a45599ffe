"""Joins with configured radars and watched segments."""

from collections import Counter

from pyspark.sql import functions as F

from roadwatch.plans.radar import radar_fleet_hits, usable_radars
from roadwatch.plans.segment_speed import segment_watch_job
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.tables import read_radar_settings, read_reports


def test_fleet_hits_match_a_direct_filter(spark, small_dir):
    reports = read_reports(spark, small_dir)
    radars = usable_radars(read_radar_settings(spark, small_dir)).collect()
    hits = Counter((r.radar_id, r.time, r.vid) for r in radar_fleet_hits(reports, usable_radars(
        read_radar_settings(spark, small_dir))).collect())
    expected = Counter()
    for p in reports.where(F.col("dir") == 0).collect():
        for r in radars:
            if r.start_segment <= p.seg <= r.end_segment and p.speed > r.speed_limit:
                expected[(r.radar_id, p.time, p.vid)] += 1
    assert hits == expected


def test_watch_job_skips_null_and_repeats_twice_watched_segments(spark):
    rows = [(10, 1, 60, 0, 1, 0, 5, 0), (20, 1, 70, 0, 1, 0, 5, 0), (30, 2, 80, 1, 1, 0, 5, 0),
            (40, 3, 50, 0, 1, 0, 7, 0)]
    reports = spark.createDataFrame(rows, REPORT_SCHEMA)
    # Watch settings made up for the test: a null segment, one watched twice, one with no reports.
    watches = spark.createDataFrame([(1, 5, "a"), (2, 5, "b"), (3, None, "c"), (4, 120, "d")],
                                    "watch_id long, segment int, label string")
    got = sorted(tuple(r) for r in segment_watch_job(reports, watches).collect())
    assert got == [(1, 0, 1, 0, 65, 2, True), (1, 0, 2, 1, 80, 1, True),
                   (2, 0, 1, 0, 65, 2, True), (2, 0, 2, 1, 80, 1, True)]


def test_fleet_covers_segments_outside_the_road(spark):
    # Made up for the test: sensor faults beyond both ends, and a reversed range.
    reports = spark.createDataFrame([(1, 1, 90, 0, 1, 0, seg, 0) for seg in (-5, 0, 99, 150)], REPORT_SCHEMA)
    radars = spark.createDataFrame([(1, -9, 0, 80, 60), (2, 120, 200, 80, 60), (3, 99, 0, 80, 60)],
                                   "radar_id long, start_segment int, end_segment int, speed_limit int, window_seconds long")
    assert Counter(r.radar_id for r in radar_fleet_hits(reports, radars).collect()) == {1: 2, 2: 1}


def test_watch_job_takes_many_segments(spark):
    reports = spark.createDataFrame([(10, 1, 60, 0, 1, 0, 10_000, 0)], REPORT_SCHEMA)
    watches = spark.range(10_001).selectExpr("id AS watch_id", "CAST(id AS int) AS segment", "'' AS label")
    assert [r.watch_id for r in segment_watch_job(reports, watches).collect()] == [10_000]
