"""Streams: equal to batch once windows close, late rows, restarts, exactly-once ingest."""

import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from golden import EXIT_LANE_COUNTS, REPORTS, SEGMENT, SEGMENT_AVERAGE_SPEED, SEGMENT_FASTEST_VEHICLE, SPEED_RADAR
from golden import END_SEGMENT, SPEED_LIMIT, START_SEGMENT, WINDOW_SECONDS
from roadwatch.schema import LINE_SCHEMA, REPORT_SCHEMA
from roadwatch.streaming import queries as SQ
from roadwatch.streaming.ingest import exit_lane_counts_zero_lateness_stream, ingest_line_stream, read_ingested
from roadwatch.streaming.runner import run_available
from roadwatch.streaming.source import closing_lines, closing_rows, line_stream, report_stream, with_event_time


def append(spark, rows, path, schema=REPORT_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    time.sleep(0.02)


def replay(spark, scratch, batches, build, lateness=21600, strict=False, end=True):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    half = len(batches) // 2
    for b in batches[:half]:
        append(spark, b, src)
    run_available(build(with_event_time(report_stream(spark, src, 1), lateness)), out, ckpt, strict_late_drop=strict)
    for b in batches[half:]:
        append(spark, b, src)
    if end:
        append(spark, closing_rows(), src)
    run_available(build(with_event_time(report_stream(spark, src, 1), lateness)), out, ckpt, strict_late_drop=strict)
    return Counter(tuple(r) for r in spark.read.parquet(out).collect())


def test_stream_equals_batch_on_golden_rows_with_restart(spark, scratch):
    batches = [REPORTS[i:i + 4] for i in range(0, len(REPORTS), 4)]
    assert replay(spark, f"{scratch}/a", batches, SQ.exit_lane_counts_stream) == Counter(EXIT_LANE_COUNTS)
    radar = replay(spark, f"{scratch}/b", batches, lambda s: SQ.speed_radar_stream(
        s, START_SEGMENT, END_SEGMENT, SPEED_LIMIT, WINDOW_SECONDS))
    assert radar == Counter(SPEED_RADAR)
    avg = replay(spark, f"{scratch}/c", batches, lambda s: SQ.segment_average_speed_stream(s, SEGMENT))
    assert avg == Counter(SEGMENT_AVERAGE_SPEED)
    fast = replay(spark, f"{scratch}/d", batches, lambda s: SQ.segment_fastest_vehicle_stream(s, SEGMENT))
    assert fast == Counter(SEGMENT_FASTEST_VEHICLE)


def test_arrival_order_does_not_matter_within_lateness(spark, scratch):
    batches = [list(reversed(REPORTS[8:])), list(reversed(REPORTS[:8]))]
    assert replay(spark, scratch, batches, SQ.exit_lane_counts_stream) == Counter(EXIT_LANE_COUNTS)


def test_without_end_of_input_the_last_window_stays_open(spark, scratch):
    got = replay(spark, scratch, [REPORTS[:8], REPORTS[8:]], SQ.exit_lane_counts_stream, lateness=0, end=False)
    assert (3600, 0, 4, 1) not in got


def _exit(t):
    return (t, 1, 50, 0, 4, 0, 52, 274560)


def test_zero_lateness_drops_rows_of_closed_hours(spark, scratch):
    # Late by one batch: the 20 arrives after 3700 closed hour 0.
    got = replay(spark, f"{scratch}/a", [[_exit(10), _exit(3700)], [_exit(20)]],
                 SQ.exit_lane_counts_stream, lateness=0, strict=True)
    assert sorted((r[0], r[3]) for r in got) == [(10, 1), (3700, 1)]
    got = replay(spark, f"{scratch}/b", [[_exit(10), _exit(3700)], [_exit(3800)], [_exit(20), _exit(3650)]],
                 SQ.exit_lane_counts_stream, lateness=0, strict=True)
    assert sorted((r[0], r[3]) for r in got) == [(10, 1), (3650, 3)]


def test_line_ingest_is_exactly_once_across_restarts(spark, scratch):
    src = f"{scratch}/src"
    # Collector lines made up for the test, one arrival batch per file.
    batches = [[(0, "a", 1, "10,1,50,0,4,0,52,1"), (0, "a", 2, "bad")],
               [(1, "b", 1, "20,2,60,0,4,0,52,2")],
               [(2, "c", 1, "30,3,70,0,4,0,52,3"), (2, "c", 2, "")]]
    for b in batches[:2]:
        append(spark, b, src, LINE_SCHEMA)
    ingest_line_stream(line_stream(spark, src, 1), f"{scratch}/rep", f"{scratch}/q", f"{scratch}/ck")
    ingest_line_stream(line_stream(spark, src, 1), f"{scratch}/rep", f"{scratch}/q", f"{scratch}/ck")
    append(spark, batches[2], src, LINE_SCHEMA)
    ingest_line_stream(line_stream(spark, src, 1), f"{scratch}/rep", f"{scratch}/q", f"{scratch}/ck")
    reports = sorted((r.path, r.line_no, r.time) for r in read_ingested(spark, f"{scratch}/rep").collect())
    assert reports == [("a", 1, 10), ("b", 1, 20), ("c", 1, 30)]
    rejects = sorted((r.path, r.line_no) for r in read_ingested(spark, f"{scratch}/q").collect())
    assert rejects == [("a", 2), ("c", 2)]


def test_zero_lateness_line_stream(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    # Arrival batches made up for the test: a late exit line, an invalid line, a non-exit line.
    batches = [[(0, "a", 1, "10,1,50,0,4,0,52,1"), (0, "a", 2, "3700,1,50,0,4,0,52,1")],
               [(1, "b", 1, "20,1,50,0,4,0,52,1"), (1, "b", 2, "x"), (1, "b", 3, "9000,1,50,0,1,0,52,1")],
               [(2, "c", 1, "3650,1,50,0,4,0,52,1")]]
    for b in batches:
        append(spark, b, src, LINE_SCHEMA)
    append(spark, [(3, "end", i, line) for i, line in enumerate(closing_lines())], src, LINE_SCHEMA)
    run_available(exit_lane_counts_zero_lateness_stream(line_stream(spark, src, 1)), out, ck, strict_late_drop=True)
    got = sorted((r.first_time, r.report_count) for r in spark.read.parquet(out).collect())
    assert got == [(10, 1), (3650, 2)]


def test_dropped_line_count(spark):
    from roadwatch.streaming.ingest import dropped_line_count
    # Lines made up for the test: three valid exit lines, one of them not counted.
    lines = spark.createDataFrame([(0, "a", 1, "10,1,50,0,4,0,52,1"), (0, "a", 2, "20,1,50,0,4,0,52,1"),
                                   (1, "b", 1, "30,1,50,0,4,0,52,1"), (1, "b", 2, "bad")], LINE_SCHEMA)
    result = spark.createDataFrame([(10, 0, 4, 2)], "first_time long, xway int, lane int, report_count long")
    assert dropped_line_count(lines, result) == 1


def test_continuous_run_emits_closed_windows(spark, scratch):
    from roadwatch.streaming.runner import start
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    append(spark, REPORTS[:10], src)
    query = start(SQ.exit_lane_counts_stream(with_event_time(report_stream(spark, src), 0)), out, ck, "1 second")
    try:
        query.processAllAvailable()
        append(spark, REPORTS[10:], src)
        query.processAllAvailable()
    finally:
        query.stop()
    got = Counter(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == Counter([(10, 0, 4, 3), (130, 1, 4, 1)])


def test_single_read_feeds_both_segment_outputs(spark, scratch):
    from roadwatch.streaming.dual import read_segment_speed_stream_outputs, segment_speed_stream_job
    src = f"{scratch}/src"
    for b in (REPORTS[:8], REPORTS[8:], closing_rows()):
        append(spark, b, src)
        segment_speed_stream_job(with_event_time(report_stream(spark, src, 1), 21600), SEGMENT,
                                 f"{scratch}/avg", f"{scratch}/fast", f"{scratch}/ck")
    got = Counter(tuple(r) for r in read_segment_speed_stream_outputs(spark, f"{scratch}/avg", f"{scratch}/fast").collect())
    expected = Counter([("averages",) + r for r in SEGMENT_AVERAGE_SPEED] + [("fastest",) + r for r in SEGMENT_FASTEST_VEHICLE])
    assert got == expected


def test_collector_files_to_csv_stream(spark, scratch):
    from roadwatch.sources.sinks import read_csv_lines
    from roadwatch.streaming.files import csv_stream_job, quarantine_stream_job, report_file_stream
    from test_text import write_files
    src = f"{scratch}/in"
    # Collector files made up for the test, delivered in two parts and closed by an end-of-input file.
    write_files(src, {"b0/c0.csv": ["5,1,95,0,1,0,52,0", "bad line", "35,1,96,0,2,0,52,0"]})

    def run():
        result = SQ.speed_radar_stream(report_file_stream(spark, src, 21600), 50, 54, 90, 60)
        csv_stream_job(result, ["first_time", "xway", "report_count", "vids"], f"{scratch}/out", f"{scratch}/ck")
        quarantine_stream_job(spark, src, f"{scratch}/q", f"{scratch}/qck")

    run()
    write_files(src, {"b1/c0.csv": ["45,4,91,0,1,0,50,0", "3700,1,97,0,1,0,52,0"],
                      "end/c.csv": closing_lines()})
    run()
    assert sorted(r.csv_line for r in read_csv_lines(spark, f"{scratch}/out").collect()) == \
        ["3700,0,1,[1]", "5,0,3,[1 - 1 - 4]"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/q").collect()] == ["bad line"]


def test_start_settings_are_restored(spark, scratch):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    src = f"{scratch}/src"
    append(spark, REPORTS[:4], src)
    query = run_available(SQ.exit_lane_counts_stream(with_event_time(report_stream(spark, src), 0)),
                          f"{scratch}/out", f"{scratch}/ck", strict_late_drop=True, state_partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple", "true") == "true"
    state = [op for p in query.recentProgress for op in p["stateOperators"]]
    assert state and all(op["numShufflePartitions"] == 3 for op in state)


def test_radar_fleet_stream_equals_batch(spark, small_dir, scratch):
    from roadwatch.plans.radar import radar_fleet
    from roadwatch.sources.tables import read_radar_settings, read_reports
    reports, settings = read_reports(spark, small_dir), read_radar_settings(spark, small_dir)
    src = f"{scratch}/src"
    for piece in (reports.where("time < 10000"), reports.where("time >= 10000"),
                  spark.createDataFrame(closing_rows(), REPORT_SCHEMA)):
        append(spark, piece.collect(), src)
        run_available(SQ.radar_fleet_stream(report_stream(spark, src, 1), settings, 21600),
                      f"{scratch}/out", f"{scratch}/ck")
    got = Counter(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == Counter(tuple(r) for r in radar_fleet(reports, settings).collect())


def test_far_future_report_of_another_lane_loses_nothing(spark, scratch):
    # Made up for the test: a lane-1 report stamped in milliseconds.
    batches = [[_exit(10), (1_700_000_000_000, 5, 50, 0, 1, 0, 52, 0)], [_exit(3700)], [_exit(7300)]]
    got = replay(spark, scratch, batches, SQ.exit_lane_counts_stream, lateness=0)
    assert got == Counter([(10, 0, 4, 1), (3700, 0, 4, 1), (7300, 0, 4, 1)])


def test_any_64_bit_time_passes_a_stream(spark, scratch):
    low, high = -2**63, 2**63 - 2
    batches = [[_exit(low), _exit(10)], [_exit(high), _exit(high - 7200)]]
    got = replay(spark, scratch, batches, SQ.exit_lane_counts_stream)
    assert got == Counter([(t, 0, 4, 1) for t in (low, 10, high, high - 7200)])


def test_new_checkpoint_keeps_earlier_output(spark, scratch):
    from roadwatch.streaming.ingest import ingest_line_stream, read_ingested
    for name in ("a", "b"):
        # Collector lines made up for the test.
        append(spark, [(0, name, 1, "10,1,50,0,4,0,52,1")], f"{scratch}/{name}", LINE_SCHEMA)
        ingest_line_stream(line_stream(spark, f"{scratch}/{name}"), f"{scratch}/r", f"{scratch}/q", f"{scratch}/ck-{name}")
    assert sorted(r.path for r in read_ingested(spark, f"{scratch}/r").collect()) == ["a", "b"]


def test_strict_file_stream_stops_at_a_bad_line(spark, scratch):
    from pyspark.errors import StreamingQueryException
    from roadwatch.streaming.files import report_file_stream
    from test_text import write_files
    write_files(f"{scratch}/in", {"c.csv": ["5,1,95,0,4,0,52,0", "bad line made up for the test"]})
    reports = report_file_stream(spark, f"{scratch}/in", 0, on_invalid="fail")
    with pytest.raises(StreamingQueryException, match="invalid report line"):
        run_available(SQ.exit_lane_counts_stream(reports), f"{scratch}/out", f"{scratch}/ck")
