"""Streaming report queries: the batch semantics over event-time windows.

Each builder takes a report stream that already carries ``event_time`` and
its watermark (:func:`roadwatch.streaming.source.with_event_time`) and
returns the streaming result for append mode.  Results equal the batch
queries once every window has closed, whatever the arrival order, provided
the allowed lateness covers the disorder of the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.aggregates import (
    avg_from_rank_key, credited_xway, first_time, integer_average, ordered_vids, render_vid_list,
    report_count, speed_rank_key, vid_from_rank_key,
)
from roadwatch.plans.radar import check_radar, radar_fleet_hits, usable_radars
from roadwatch.schema import EASTBOUND, EXIT_LANE, HOUR_SECONDS
from roadwatch.functions.time import floor_div, window_index
from roadwatch.streaming.source import timestamp_range


def _window(seconds: int) -> list:
    """Grouping columns: the window of the event time, and its exact index, which
    also tells apart times that no timestamp can hold."""
    return [F.window("event_time", f"{seconds} seconds").alias("window"), window_index("time", seconds).alias("index")]


def exit_lane_counts_stream(reports: DataFrame) -> DataFrame:
    """(first_time, xway, lane, report_count) per hour and expressway."""
    exits = reports.where(F.col("lane") == EXIT_LANE)
    return (
        exits.groupBy(*_window(HOUR_SECONDS), "xway")
        .agg(first_time().alias("first_time"), report_count().alias("report_count"))
        .select("first_time", "xway", F.lit(EXIT_LANE).cast("int").alias("lane"), "report_count")
    )


def speed_radar_stream(reports: DataFrame, start_segment: int, end_segment: int, speed_limit: int,
                       window_seconds: int) -> DataFrame:
    """(first_time, xway, report_count, vids) per radar window and expressway."""
    check_radar(start_segment, end_segment, speed_limit, window_seconds)
    hits = reports.where((F.col("dir") == EASTBOUND) & F.col("seg").between(start_segment, end_segment)
                         & (F.col("speed") > speed_limit))
    return (
        hits.groupBy(*_window(window_seconds), "xway")
        .agg(first_time().alias("first_time"), report_count().alias("report_count"),
             render_vid_list(ordered_vids()).alias("vids"))
        .select("first_time", "xway", "report_count", "vids")
    )


def segment_averages_stream(reports: DataFrame, segment: int) -> DataFrame:
    """(window, index, vid, xway, avg_speed, report_count) per vehicle and hour in one segment."""
    seg = reports.where(F.col("seg") == segment)
    return seg.groupBy(*_window(HOUR_SECONDS), "vid").agg(
        credited_xway().alias("xway"), integer_average().alias("avg_speed"), report_count().alias("report_count"))


def segment_average_speed_stream(reports: DataFrame, segment: int) -> DataFrame:
    """(vid, xway, avg_speed) per vehicle and hour; the hour is not output."""
    return segment_averages_stream(reports, segment).select("vid", "xway", "avg_speed")


def segment_fastest_vehicle_stream(reports: DataFrame, segment: int) -> DataFrame:
    """(vid, xway, avg_speed): fastest vehicle per hour and credited expressway.

    A second windowed aggregation over the hourly averages: each average
    carries its hour's event time (``window_time``, the window end minus one
    microsecond) into the next window, and the winner is the max of one
    packed (avg_speed desc, vid asc) key.
    """
    averages = segment_averages_stream(reports, segment)
    best = averages.groupBy(F.window(F.window_time("window"), f"{HOUR_SECONDS} seconds").alias("hour"), "index", "xway") \
        .agg(F.max(speed_rank_key("avg_speed", "vid")).alias("_best"))
    return best.select(vid_from_rank_key("_best").alias("vid"), "xway",
                       avg_from_rank_key("_best").alias("avg_speed"))


def radar_fleet_stream(reports: DataFrame, settings: DataFrame, lateness_seconds: int) -> DataFrame:
    """Every usable radar over one stream: (radar_id, first_time, xway, report_count, vids).

    Radars have different window lengths, while a streaming window needs a
    fixed one, so there is a single aggregation for all of them instead.
    ``reports`` is the raw report stream (no watermark yet); each report meets
    the radars of its segment.  Each hit is keyed by the end of its own radar's
    window, and that column carries the watermark; its delay is the allowed
    lateness plus the longest radar window, so a window closes no earlier than
    the event-time rule allows and no row within the lateness is dropped.
    """
    radars = usable_radars(settings)
    longest = radars.agg(F.max("window_seconds")).first()[0]
    if longest is None:
        raise ValueError("no usable radar settings")
    length = F.col("window_seconds")
    end = (floor_div(timestamp_range("time"), length) + F.lit(1)) * length
    rows = radar_fleet_hits(reports, radars).withColumn("window_end", F.timestamp_seconds(end)).withWatermark(
        "window_end", f"{int(lateness_seconds) + int(longest)} seconds")
    return (
        rows.groupBy("radar_id", "window_end", window_index("time", length).alias("index"), "xway")
        .agg(first_time().alias("first_time"), report_count().alias("report_count"),
             render_vid_list(ordered_vids()).alias("vids"))
        .select("radar_id", "first_time", "xway", "report_count", "vids")
    )
