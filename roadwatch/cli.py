"""Command-line launcher for the three whole jobs, for spark-submit.

    spark-submit roadwatch/cli.py exit-lanes --input DIR --output DIR [--quarantine DIR]
    spark-submit roadwatch/cli.py speed-radar --input DIR --output DIR \\
        --startSegment 40 --endSegment 49 --speed 80 --time 300
    spark-submit roadwatch/cli.py segment-speed --input DIR --output1 DIR --output2 DIR --segment 30

Without ``--quarantine`` a job stops at the first line that does not decode.
Every parameter is required and checked before any data is read.

With ``--stream CHECKPOINT_DIR`` a job instead watches its input folder and
appends each window's CSV lines as the watermark closes it (``--lateness``
seconds of disorder allowed, default 0), restarting from the checkpoint
after a stop; ``--once`` processes what has arrived and stops.  ``--last``
does the same for the last files there will be, and closes every window; files
that come later count as late.  With ``--quarantine`` invalid lines are
appended there with their file.
"""

from __future__ import annotations

import argparse
import sys

from roadwatch.plans.jobs import (
    EXIT_LANE_COLUMNS, RADAR_COLUMNS, exit_lane_job, segment_speed_job, speed_radar_job,
)
from roadwatch.plans.radar import check_radar
from roadwatch.session import build_session
from roadwatch.streaming.dual import segment_speed_stream_job
from roadwatch.streaming.files import csv_stream_job, quarantine_stream_job, report_file_stream, write_closing_lines
from roadwatch.streaming.queries import exit_lane_counts_stream, speed_radar_stream


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roadwatch", description="Highway position-report jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name, help_text):
        s = sub.add_parser(name, help=help_text)
        s.add_argument("--input", required=True, help="folder of collector text files")
        s.add_argument("--quarantine", help="folder for lines that do not decode (default: fail on them)")
        s.add_argument("--stream", metavar="CHECKPOINT_DIR", help="run as a stream with this checkpoint folder")
        s.add_argument("--lateness", type=int, default=0, help="seconds of disorder a stream allows")
        s.add_argument("--once", action="store_true", help="stream: process what has arrived, then stop")
        s.add_argument("--last", action="store_true", help="stream: as --once, and close every window, as no more files will come")
        return s

    s = job("exit-lanes", "hourly exit-lane report counts per expressway")
    s.add_argument("--output", required=True)
    s = job("speed-radar", "eastbound reports above a speed limit in a segment range, per window")
    s.add_argument("--output", required=True)
    s.add_argument("--startSegment", type=int, required=True)
    s.add_argument("--endSegment", type=int, required=True)
    s.add_argument("--speed", type=int, required=True)
    s.add_argument("--time", type=int, required=True, help="window length in seconds")
    s = job("segment-speed", "hourly per-vehicle average speed in a segment, and the fastest vehicle")
    s.add_argument("--segment", type=int, required=True)
    s.add_argument("--output1", required=True, help="per-vehicle averages")
    s.add_argument("--output2", required=True, help="fastest vehicle per expressway and hour")
    return p


def run_stream(args, spark) -> None:
    """The job as a stream over arriving files (see the module notes)."""
    ckpt = args.stream.rstrip("/")
    args.once = args.once or args.last
    write_closing_lines(spark, f"{ckpt}/closing", args.last)
    reports = report_file_stream(spark, args.input, args.lateness, on_invalid="skip" if args.quarantine else "fail",
                                 closing_folder=f"{ckpt}/closing")
    keep_running = not args.once
    queries = []
    if args.quarantine:
        queries.append(quarantine_stream_job(spark, args.input, args.quarantine, f"{ckpt}/quarantine",
                                             available_now=args.once))
    if args.job == "exit-lanes":
        queries.append(csv_stream_job(exit_lane_counts_stream(reports), EXIT_LANE_COLUMNS, args.output,
                                      f"{ckpt}/result", available_now=args.once))
    elif args.job == "speed-radar":
        result = speed_radar_stream(reports, args.startSegment, args.endSegment, args.speed, args.time)
        queries.append(csv_stream_job(result, RADAR_COLUMNS, args.output, f"{ckpt}/result", available_now=args.once))
    else:
        queries.append(segment_speed_stream_job(reports, args.segment, args.output1, args.output2,
                                                f"{ckpt}/result", available_now=args.once, as_csv=True))
    if keep_running:
        spark.streams.awaitAnyTermination()


def run(argv: list[str], spark=None) -> None:
    args = parser().parse_args(argv)
    if args.job == "speed-radar":
        check_radar(args.startSegment, args.endSegment, args.speed, args.time)
    spark = spark or build_session(app_name=f"roadwatch-{args.job}")
    if args.stream:
        run_stream(args, spark)
        return
    mode = "quarantine" if args.quarantine else "fail"
    if args.job == "exit-lanes":
        exit_lane_job(spark, args.input, args.output, args.quarantine, mode)
    elif args.job == "speed-radar":
        speed_radar_job(spark, args.input, args.output, args.startSegment, args.endSegment, args.speed,
                        args.time, args.quarantine, mode)
    else:
        segment_speed_job(spark, args.input, args.output1, args.output2, args.segment, args.quarantine, mode)


def main() -> None:
    run(sys.argv[1:])


if __name__ == "__main__":
    main()
