"""Properties over generated report sets: results ignore row order and partitioning,
list lengths equal counts, and the fastest vehicle is one of the averages."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.plans.exit_lane import exit_lane_counts, exit_lane_counts_dedup
from roadwatch.plans.radar import speed_radar
from roadwatch.plans.segment_speed import segment_average_speed, segment_fastest_vehicle, top_k_fastest_vehicles
from roadwatch.schema import REPORT_SCHEMA

# Generated reports: few vehicles, expressways and segments so groups collide,
# vehicle 0 frequent, times around hour boundaries, speeds including error values.
report = st.tuples(
    st.sampled_from([0, 59, 60, 3599, 3600, 3601, 7199, 7200]) | st.integers(0, 10799),
    st.sampled_from([0, 0, 0, 1, 2, 3]),
    st.sampled_from([0, 60, 70, 80, 81, 99, 127, 255]),
    st.integers(0, 2),
    st.integers(0, 4),
    st.integers(0, 1),
    st.integers(28, 32),
    st.none() | st.integers(0, 527999),
)
reports = st.lists(report, min_size=1, max_size=60)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=reports)
def test_results_ignore_order_and_partitioning(spark, rows):
    a = spark.createDataFrame(rows, REPORT_SCHEMA)
    b = spark.createDataFrame(list(reversed(rows)), REPORT_SCHEMA).repartition(5)
    for q in (exit_lane_counts, lambda d: speed_radar(d, 29, 31, 80, 300),
              lambda d: segment_average_speed(d, 30), lambda d: segment_fastest_vehicle(d, 30)):
        assert bag(q(a)) == bag(q(b))


@SETTINGS
@given(rows=reports)
def test_radar_list_length_equals_count(spark, rows):
    out = speed_radar(spark.createDataFrame(rows, REPORT_SCHEMA), 29, 31, 80, 300).collect()
    for r in out:
        assert len(r.vids[1:-1].split(" - ")) == r.report_count


@SETTINGS
@given(rows=reports)
def test_fastest_is_an_average_and_top_one(spark, rows):
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    averages = bag(segment_average_speed(df, 30))
    fastest = bag(segment_fastest_vehicle(df, 30))
    assert all(averages[k] >= n for k, n in fastest.items())
    top1 = Counter((r.vid, r.xway, r.avg_speed) for r in top_k_fastest_vehicles(df, 30, 3).collect() if r.rank == 1)
    assert top1 == fastest


@SETTINGS
@given(rows=reports)
def test_dedup_counts_never_exceed_raw_counts(spark, rows):
    df = spark.createDataFrame(rows + rows[:3], REPORT_SCHEMA)
    raw = {(r.first_time, r.xway): r.report_count for r in exit_lane_counts(df).collect()}
    for r in exit_lane_counts_dedup(df).collect():
        assert r.report_count <= raw[(r.first_time, r.xway)]


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=reports, cuts=st.lists(st.integers(0, 60), min_size=1, max_size=2), seed=st.integers(0, 1000))
def test_stream_equals_batch_for_any_arrival_order(spark, tmp_path_factory, rows, cuts, seed):
    import random
    import time

    from roadwatch.streaming import queries as SQ
    from roadwatch.streaming.runner import run_available
    from roadwatch.streaming.source import closing_rows, report_stream, with_event_time

    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    bounds = sorted({min(c, len(shuffled)) for c in cuts} | {0, len(shuffled)})
    pieces = [shuffled[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    pieces.append(closing_rows())
    root = str(tmp_path_factory.mktemp("stream"))
    for piece in pieces:
        spark.createDataFrame(piece, REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/src")
        time.sleep(0.02)
    stream = with_event_time(report_stream(spark, f"{root}/src", 1), 10800)
    run_available(SQ.exit_lane_counts_stream(stream), f"{root}/out", f"{root}/ck")
    assert bag(spark.read.parquet(f"{root}/out")) == bag(exit_lane_counts(spark.createDataFrame(rows, REPORT_SCHEMA)))
