"""The four core queries on the hand-checked report set: boundaries, repeats, truncation, ties."""

from collections import Counter

from golden import (
    END_SEGMENT, EXIT_LANE_COUNTS, SEGMENT, SEGMENT_AVERAGE_SPEED, SEGMENT_FASTEST_VEHICLE, SPEED_LIMIT,
    SPEED_RADAR, SPEED_RADAR_CSV, START_SEGMENT, WINDOW_SECONDS, reports_df,
)
from roadwatch.plans.exit_lane import exit_lane_counts
from roadwatch.plans.radar import speed_radar, write_speed_radar_csv
from roadwatch.plans.segment_speed import segment_average_speed, segment_fastest_ties, segment_fastest_vehicle
from roadwatch.sources.sinks import read_csv_lines


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_exit_lane_counts(spark):
    out = exit_lane_counts(reports_df(spark))
    assert out.columns == ["first_time", "xway", "lane", "report_count"]
    assert bag(out) == Counter(EXIT_LANE_COUNTS)


def test_speed_radar(spark):
    out = speed_radar(reports_df(spark), START_SEGMENT, END_SEGMENT, SPEED_LIMIT, WINDOW_SECONDS)
    assert out.columns == ["first_time", "xway", "report_count", "vids"]
    assert bag(out) == Counter(SPEED_RADAR)


def test_segment_average_speed_keeps_repeated_rows(spark):
    out = segment_average_speed(reports_df(spark), SEGMENT)
    assert out.columns == ["vid", "xway", "avg_speed"]
    assert bag(out) == Counter(SEGMENT_AVERAGE_SPEED)


def test_segment_fastest_vehicle_smaller_vid_wins_tie(spark):
    assert bag(segment_fastest_vehicle(reports_df(spark), SEGMENT)) == Counter(SEGMENT_FASTEST_VEHICLE)


def test_ties_list_both_tied_vehicles(spark):
    rows = bag(segment_fastest_ties(reports_df(spark), SEGMENT))
    assert rows[(0, 1, 9, 70, 2)] == 1 and rows[(0, 1, 10, 70, 2)] == 1


def test_csv_text_is_exact_and_refuses_overwrite(spark, scratch):
    out = speed_radar(reports_df(spark), START_SEGMENT, END_SEGMENT, SPEED_LIMIT, WINDOW_SECONDS)
    path = f"{scratch}/radar"
    write_speed_radar_csv(out, path)
    assert sorted(r.csv_line for r in read_csv_lines(spark, path).collect()) == sorted(SPEED_RADAR_CSV)
    try:
        write_speed_radar_csv(out, path)
    except Exception as err:
        assert "already exists" in str(err) or "PATH_ALREADY_EXISTS" in str(err)
    else:
        raise AssertionError("an existing output folder was overwritten")


def test_row_order_does_not_matter(spark):
    from golden import REPORTS
    shuffled = reports_df(spark, list(reversed(REPORTS))).repartition(3)
    assert bag(exit_lane_counts(shuffled)) == Counter(EXIT_LANE_COUNTS)
    assert bag(speed_radar(shuffled, START_SEGMENT, END_SEGMENT, SPEED_LIMIT, WINDOW_SECONDS)) == Counter(SPEED_RADAR)
    assert bag(segment_fastest_vehicle(shuffled, SEGMENT)) == Counter(SEGMENT_FASTEST_VEHICLE)
