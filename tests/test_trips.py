"""Trips, passages and incidents against a plain pass over the same rows."""

from collections import Counter, defaultdict
from itertools import groupby

from roadwatch.plans import trips
from roadwatch.schema import REPORT_SCHEMA
from roadwatch.sources.tables import read_reports, read_table


def split(times, gap=120):
    """Sorted times cut where the next is more than ``gap`` later."""
    runs = []
    for t in sorted(times):
        if runs and t - runs[-1][-1] <= gap:
            runs[-1].append(t)
        else:
            runs.append([t])
    return runs


def test_trips_and_origin_destination(spark, small_dir):
    reports, seen = read_reports(spark, small_dir), defaultdict(lambda: defaultdict(set))
    for r in reports.collect():
        seen[r.vid, r.xway, r.dir][r.time].add(r.seg)
    expected = Counter()
    for (_, xway, way), at in seen.items():
        for run in split(at):
            expected[xway, way, min(at[run[0]]), max(at[run[-1]])] += 1
    got = trips.origin_destination(trips.vehicle_trips(reports)).collect()
    assert {tuple(r[:4]): r.trips for r in got} == expected


def test_section_speeds(spark, small_dir):
    reports, seen = read_reports(spark, small_dir), defaultdict(lambda: defaultdict(set))
    for r in reports.collect():
        if r.dir == 0 and 40 <= r.seg <= 49 and r.pos is not None:
            seen[r.vid, r.xway][r.time].add((r.pos, r.seg))
    expected = set()
    for (vid, xway), at in seen.items():
        for run in split(at):
            if {40, 49} <= {s for t in run for _, s in at[t]} and run[0] < run[-1]:
                feet = max(at[run[-1]])[0] - min(at[run[0]])[0]
                expected.add((vid, xway, run[0], run[-1], 3 * feet > 352 * (run[-1] - run[0])))
    got = trips.section_speeds(reports, 40, 49, 80).collect()
    assert expected and {(r.vid, r.xway, r.enter_time, r.exit_time, r.speeding) for r in got} == expected and len(got) == len(expected)


def test_incidents(spark, small_dir):
    reports, by_vid = read_table(spark, small_dir, "incident_reports"), defaultdict(set)
    for r in reports.collect():
        if r.pos is not None:
            by_vid[r.vid].add((r.time, r.xway, r.lane, r.dir, r.pos))
    still = defaultdict(lambda: defaultdict(set))
    for vid, rows in by_vid.items():
        for place, run in groupby(sorted(rows), lambda r: r[1:]):
            times = [r[0] for r in run]
            if len(times) >= 4:
                for t in range(times[0], times[-1] + 1):
                    still[place][t].add(vid)
    expected = set()
    for place, at in still.items():
        for run in split(at, 1):
            # Whole seconds: two standstills a second apart share no moment.
            expected.add((*place, run[0], run[-1], len(set().union(*[at[t] for t in run])), max(len(at[t]) for t in run)))
    got = {tuple(r[c] for c in (*trips.PLACE, "start_time", "end_time", "vehicles", "most_at_once")) for r in trips.incidents(reports).collect()}
    assert expected and got == expected


FIRST, LAST = -2**63, 2**63 - 1


def test_times_and_places_at_the_ends_of_their_types(spark):
    # Reports made up for the test: time, vid, seg, pos.
    seen = [(FIRST, 1, 40, -2**31), (LAST, 1, 49, 2**31 - 1), (LAST - 60, 2, 40, -2**31), (LAST, 2, 49, 2**31 - 1), (3590, 3, 1, 5), (3710, 3, 2, 6), (3831, 3, 3, 7)]
    rows = spark.createDataFrame([(t, vid, 0, 0, 1, 0, seg, pos) for t, vid, seg, pos in seen], REPORT_SCHEMA)
    got = {(r.vid, r.enter_time, r.exit_time, r.entry_seg, r.exit_seg) for r in trips.vehicle_trips(rows).collect()}
    assert got == {(1, FIRST, FIRST, 40, 40), (1, LAST, LAST, 49, 49), (2, LAST - 60, LAST, 40, 49), (3, 3590, 3710, 1, 2), (3, 3831, 3831, 3, 3)}
    speed, = trips.section_speeds(rows, 40, 49, 80).collect()
    assert speed.vid == 2 and speed.speeding and abs(speed.avg_speed - (2**32 - 1) / 5280 * 60) < 1e-3


def test_standstill_over_several_hours(spark):
    # Made up: vehicle 1 stands for days, vehicle 2 moves at the turn of the hour and returns.
    seen = [(1, t, 5) for t in range(0, 200_000, 3000)] + [(2, t, 9 if t == 3600 else 5) for t in range(3300, 3901, 100)]
    rows = spark.createDataFrame([(t, vid, 0, 0, 1, 0, 0, pos) for vid, t, pos in seen], REPORT_SCHEMA)
    assert {(r.vid, r.start_time, r.end_time) for r in trips.standstills(rows).collect()} == {(1, 0, 198_000)}
