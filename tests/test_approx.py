"""Approximate queries stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from roadwatch.functions.time import hour_of
from roadwatch.plans.exit_lane import exit_lane_distinct_vehicles, exit_lane_distinct_vehicles_approx
from roadwatch.plans.quality import heavy_hitter_vehicles_approx
from roadwatch.plans.summaries import distinct_vehicles_per_xway_approx, segment_speed_quantiles_approx
from roadwatch.sources.tables import read_reports


def test_exit_lane_distinct_estimate_within_five_percent(spark, mid_dir):
    reports = read_reports(spark, mid_dir)
    exact = {(r.first_time, r.xway): r.vehicles for r in exit_lane_distinct_vehicles(reports).collect()}
    est = {(r.first_time, r.xway): r.vehicles_est for r in exit_lane_distinct_vehicles_approx(reports).collect()}
    assert exact.keys() == est.keys()
    for k, v in exact.items():
        assert math.floor(0.95 * v) <= est[k] <= math.ceil(1.05 * v) and est[k] >= 1


def test_distinct_per_xway_within_two_percent(spark, mid_dir):
    reports = read_reports(spark, mid_dir)
    exact = {r.xway: (r.n, r.v) for r in reports.groupBy("xway").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("vid").alias("v")).collect()}
    for r in distinct_vehicles_per_xway_approx(reports).collect():
        n, v = exact[r.xway]
        assert r.reports == n
        assert math.floor(0.98 * v) <= r.vehicles_est <= math.ceil(1.02 * v)


def test_quantiles_within_rank_bound(spark, small_dir):
    reports = read_reports(spark, small_dir)
    speeds = {}
    for r in reports.select(hour_of("time").alias("h"), "xway", "seg", "speed").collect():
        speeds.setdefault((r.h, r.xway, r.seg), []).append(r.speed)
    for r in segment_speed_quantiles_approx(reports).collect():
        s = sorted(speeds[(r.hour, r.xway, r.seg)])
        n = len(s)
        assert r.reports == n and r.p50 <= r.p90
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [j + 1 for j, x in enumerate(s) if x == value]
            assert any(abs(j - q * n) <= 0.01 * n + 1 for j in ranks)


def test_heavy_hitters_bounds(spark, mid_dir):
    reports = read_reports(spark, mid_dir)
    n = reports.count()
    exact = {r.vid: r.c for r in reports.groupBy("vid").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.vid: r.report_count_est for r in heavy_hitter_vehicles_approx(reports).collect()}
    for vid, c in exact.items():
        if c >= 0.01 * n:
            assert vid in got
    for vid, est in got.items():
        assert exact[vid] >= 0.009 * n
        assert abs(est - exact[vid]) <= 0.001 * n
