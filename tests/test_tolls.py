"""Accidents, delays, jams, tolls and silent vehicles on small tables made up for the tests."""

from pyspark.sql import functions as F

from roadwatch.plans import congestion, tolls
from roadwatch.streaming.journeys import TOLL_REPORT_SCHEMA, silent_vehicle_alerts, toll_report_stream
from roadwatch.streaming.runner import run_available
from roadwatch.streaming.source import with_event_time


def reports(spark, rows):
    """Rows of vid, time, speed and seg; pos is the segment's number unless a further value gives it."""
    return spark.createDataFrame([(vid, time, speed, 0, 1, 0, seg, *(pos or [seg])) for vid, time, speed, seg, *pos in rows], TOLL_REPORT_SCHEMA)


def stopped(vid, times, seg):
    return [(vid, t, 0, seg) for t in times]


def test_accident_lasts_while_two_stand(spark):
    rows = [*stopped(1, (0, 30, 60, 90), 7), *stopped(2, (90, 120, 150, 180), 7), *stopped(3, (180, 190, 200, 240), 7),
            *stopped(4, (400, 410, 420, 430), 7), *stopped(5, (0, 30, 60), 8), *stopped(6, (0, 30, 60), 8)]
    still = congestion.standstills(reports(spark, rows), congestion.PLACE)
    assert sorted((r.seg, r.start_time, r.end_time) for r in congestion.accidents(still).collect()) == [(7, 90, 90), (7, 180, 180)]


def test_delays_behind_accidents_of_any_length(spark):
    end = 2**62
    rows = [*stopped(1, (0, 30, 60, end), 7), *stopped(2, (0, 30, 60, end), 7), (3, 10, 39, 7), (3, 40, 80, 3), (4, 10, 40, 5), (5, 20, 10, 8), (6, 20, 10, 2), (7, end, 20, 6),
            *stopped(8, (-1000, -900, -800, -700), 50), *stopped(9, (-700, -690, -680, -670), 50)]
    got = {r.seg: (r.start_time, r.end_time, r.vehicles, r.held_up, r.mean_speed) for r in congestion.accident_delays(reports(spark, rows + rows)).collect()}
    assert got == {7: (0, end, 3, 2, (39 + 80 + 40 + 20) / 4), 50: (-700, -700, 0, 0, None)}


def test_jams_join_sideways_but_not_at_corners(spark):
    jammed = [(1, 5), (2, 5), (2, 6), (2, 7), (1, 7), (3, 8), (9, 9)]  # minute, segment
    rows = [(100 * seg + vid, 60 * minute, 10, seg) for minute, seg in jammed for vid in range(10)]
    got = {tuple(r)[2:] for r in congestion.traffic_jams(reports(spark, rows + rows)).collect()}
    assert got == {(1, 2, 5, 5, 7, 5, 30), (3, 3, 8, 8, 8, 1, 10), (9, 9, 9, 9, 9, 1, 10)}


def test_tolls_and_accounts(spark):
    crowd = [(vid, 60 + vid, 30, 10) for vid in range(53)]  # 53 slow vehicles in minute 1 and partly 2
    rows = [*[(vid, 60, 30, 10) for vid, *_ in crowd], (99, 130, 70, 10), (99, 140, 70, 10), (99, 200, 70, 11)]
    table = reports(spark, rows)
    found = tolls.segment_tolls(table)
    assert {(r.seg, r.minute): (r.vehicles, r.avg_speed, r.accident, r.toll) for r in found.collect()} == {
        (10, 1): (0, None, False, 0), (10, 2): (53, 30.0, False, 18), (11, 3): (0, None, False, 0)}
    asked = [(1, 129, 99), (2, 130, 99), (3, 9999, 99), (4, 9999, None), (5, 9999, 12345), (6, 130, 99)]
    got = tolls.balances(tolls.toll_charges(table, found), spark.createDataFrame(asked, "request_id long, time long, vid long"))
    assert {r.request_id: r.balance for r in got.collect()} == {1: 0, 2: 18, 3: 18, 4: 0, 5: 0, 6: 18}


def test_no_toll_while_an_accident_is_ahead(spark):
    wreck = [*stopped(1, (10, 20, 30, 70), 14), *stopped(2, (10, 20, 30, 70), 14)]
    crowd = [(vid, 60 * minute, 30, seg) for minute in (1, 2, 3) for seg in (9, 10) for vid in range(seg * 100, seg * 100 + 51)]
    got = {(r.seg, r.minute): (r.accident, r.toll) for r in tolls.segment_tolls(reports(spark, wreck + crowd)).collect()}
    assert got[10, 2] == (True, 0) and got[10, 3] == (False, 2) and got[9, 2] == (False, 2)


def test_silence_is_told_once_and_only_on_the_road(spark, scratch):
    first = [(1, 100, 50, 5), (2, 100, 50, 5), (3, 100, 50, 5), (1, 100, 50, 5)]
    second = [(1, 220, 50, 6), (2, 221, 50, 6), (4, 400, 50, 9)]
    exits = reports(spark, [(3, 110, 20, 5)]).withColumn("lane", F.lit(4))

    def deliver(rows):
        rows.write.mode("append").parquet(f"{scratch}/in")
        stream = with_event_time(toll_report_stream(spark, f"{scratch}/in"), 300)
        run_available(silent_vehicle_alerts(stream), f"{scratch}/out", f"{scratch}/state", state_partitions=2)
        return sorted((r.vid, r.time, r.seg) for r in spark.read.schema("vid long, time long, seg int").parquet(f"{scratch}/out").collect())
    assert deliver(reports(spark, first).union(exits)) == []
    assert deliver(reports(spark, second)) == []  # reports as late as second 100 may still come
    assert deliver(reports(spark, [(5, 700, 50, 9)])) == [(1, 220, 6), (2, 100, 5), (2, 221, 6)]
    assert deliver(reports(spark, [(5, 710, 50, 9)])) == [(1, 220, 6), (2, 100, 5), (2, 221, 6)]
