"""Folders of text files read back as numbered lines, and the file-to-CSV jobs."""

import os

import pytest

from roadwatch.plans.jobs import exit_lane_job, segment_speed_job, read_segment_speed_outputs
from roadwatch.sources.sinks import read_csv
from roadwatch.sources.text import read_raw_lines, scan_text_lines

# Collector files made up for the test: blank, padded, non-ASCII and CR-terminated lines.
FILES = {
    "incoming/b00000/collector-000.csv": ["10,1,50,0,4,0,52,1", "", "  ", "20,2,60,0,4,0,52,2\r", "ｘ,１,2,3,4,5,6,7"],
    "incoming/b00001/collector-000.csv": ["3700,3,70,1,4,0,52,3", "3701,3,80,1,1,0,30,3,extra"],
    "incoming/b00001/collector-001.csv": ["short,row"],
}


def write_files(root, files=FILES):
    for path, lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))


def expected_lines(files=FILES):
    return sorted((p, i + 1, line) for p, lines in files.items() for i, line in enumerate(lines))


def test_scan_keeps_every_line_exactly(spark, scratch):
    write_files(scratch)
    got = sorted(tuple(r) for r in scan_text_lines(spark, scratch).collect())
    assert got == expected_lines()


def test_line_numbers_survive_files_split_across_tasks(spark, scratch):
    # A long file made up for the test, read in many small splits.
    lines = [f"{t},{t % 7},{t % 100},{t % 3},{t % 5},0,{t % 100},{t}" for t in range(3000)]
    write_files(scratch, {"big/collector.csv": lines, "small.csv": ["a", "b"]})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert read_raw_lines(spark, scratch).rdd.getNumPartitions() > 4
        got = sorted(tuple(r) for r in scan_text_lines(spark, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == expected_lines({"big/collector.csv": lines, "small.csv": ["a", "b"]})


def test_exit_lane_job_quarantines_and_refuses_existing_output(spark, scratch):
    write_files(f"{scratch}/in")
    exit_lane_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/quarantine")
    rows = sorted(tuple(r) for r in read_csv(spark, f"{scratch}/out", "a long, b int, c int, d long").collect())
    assert rows == [(10, 0, 4, 1), (3700, 1, 4, 1)]
    bad = sorted((r.path, r.line_no) for r in spark.read.parquet(f"{scratch}/quarantine").collect())
    assert bad == [("incoming/b00000/collector-000.csv", 2), ("incoming/b00000/collector-000.csv", 3),
                   ("incoming/b00000/collector-000.csv", 4), ("incoming/b00000/collector-000.csv", 5),
                   ("incoming/b00001/collector-001.csv", 1)]
    with pytest.raises(Exception):
        exit_lane_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/quarantine2")


def test_strict_mode_fails_on_first_invalid_line(spark, scratch):
    write_files(f"{scratch}/in")
    with pytest.raises(Exception, match="invalid report line"):
        exit_lane_job(spark, f"{scratch}/in", f"{scratch}/out", on_invalid="fail")


def test_segment_speed_job_writes_two_outputs(spark, scratch):
    write_files(f"{scratch}/in", {"a.csv": ["10,1,50,0,1,0,30,0", "20,1,51,0,1,0,30,0", "30,2,40,1,1,0,30,0"]})
    segment_speed_job(spark, f"{scratch}/in", f"{scratch}/avg", f"{scratch}/fast", 30, f"{scratch}/q")
    got = sorted(tuple(r) for r in read_segment_speed_outputs(spark, f"{scratch}/avg", f"{scratch}/fast").collect())
    assert got == [("averages", 1, 0, 50), ("averages", 2, 1, 40), ("fastest", 1, 0, 50), ("fastest", 2, 1, 40)]


def test_radar_parameters_checked_before_reading(spark, scratch):
    from roadwatch.plans.jobs import speed_radar_job
    with pytest.raises(ValueError):
        speed_radar_job(spark, f"{scratch}/does-not-exist", f"{scratch}/out", 40, 49, None, 300, f"{scratch}/q")


def test_paths_with_spaces_plus_and_percent(spark, scratch):
    # File and folder names made up for the test; file URIs percent-encode some of these characters.
    root = f"{scratch}/drop zone+1"
    write_files(root, {"in dir/a b+c%d é.csv": ["1", "2"]})
    got = sorted(tuple(r) for r in scan_text_lines(spark, root).collect())
    assert got == [("in dir/a b+c%d é.csv", 1, "1"), ("in dir/a b+c%d é.csv", 2, "2")]
