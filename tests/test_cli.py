"""The command-line launcher runs the whole jobs from their flags."""

import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.cli import run
from roadwatch.sources.sinks import read_csv_lines
from test_text import write_files


def lines_of(spark, path):
    return sorted(r.csv_line for r in read_csv_lines(spark, path).collect())


def test_three_jobs_from_flags(spark, scratch):
    # Collector files made up for the test.
    write_files(f"{scratch}/in", {"a.csv": ["10,1,95,0,4,0,52,0", "20,2,99,0,1,0,52,0", "30,1,96,0,4,0,52,0"]})
    run(["exit-lanes", "--input", f"{scratch}/in", "--output", f"{scratch}/o1"], spark)
    assert lines_of(spark, f"{scratch}/o1") == ["10,0,4,2"]
    run(["speed-radar", "--input", f"{scratch}/in", "--output", f"{scratch}/o2", "--startSegment", "50",
         "--endSegment", "54", "--speed", "90", "--time", "60"], spark)
    assert lines_of(spark, f"{scratch}/o2") == ["10,0,3,[1 - 2 - 1]"]
    run(["segment-speed", "--input", f"{scratch}/in", "--segment", "52", "--output1", f"{scratch}/a",
         "--output2", f"{scratch}/b", "--quarantine", f"{scratch}/q"], spark)
    assert lines_of(spark, f"{scratch}/a") == ["1,0,95", "2,0,99"]
    assert lines_of(spark, f"{scratch}/b") == ["2,0,99"]


def test_missing_flag_is_rejected(spark):
    with pytest.raises(SystemExit):
        run(["speed-radar", "--input", "x", "--output", "y", "--startSegment", "1"], spark)


def test_stream_mode_appends_closed_windows(spark, scratch):
    # Collector files made up for the test; the 3700 report closes hour 0 (no lateness allowed).
    write_files(f"{scratch}/in", {"a.csv": ["10,1,95,0,4,0,52,0", "30,1,96,0,4,0,52,0", "bad",
                                            "3700,2,50,0,4,0,52,0"]})
    run(["exit-lanes", "--input", f"{scratch}/in", "--output", f"{scratch}/o", "--stream", f"{scratch}/ck",
         "--once", "--quarantine", f"{scratch}/q"], spark)
    run(["segment-speed", "--input", f"{scratch}/in", "--segment", "52", "--output1", f"{scratch}/a",
         "--output2", f"{scratch}/b", "--stream", f"{scratch}/ck2", "--once", "--quarantine", f"{scratch}/q2"], spark)
    assert lines_of(spark, f"{scratch}/o") == ["10,0,4,2"]
    assert lines_of(spark, f"{scratch}/a") == ["1,0,95"]
    assert lines_of(spark, f"{scratch}/b") == ["1,0,95"]
    assert [r.line for r in spark.read.parquet(f"{scratch}/q").collect()] == ["bad"]


def test_last_files_of_a_stream_close_every_window(spark, scratch):
    # Collector files made up for the test.
    run_job = ["segment-speed", "--input", f"{scratch}/in", "--segment", "52", "--output1", f"{scratch}/a",
               "--output2", f"{scratch}/b", "--stream", f"{scratch}/ck"]
    write_files(f"{scratch}/in", {"a.csv": ["10,1,95,0,4,0,52,0", "3700,2,50,0,4,0,52,0"]})
    run([*run_job, "--once"], spark)
    assert lines_of(spark, f"{scratch}/a") == ["1,0,95"]
    write_files(f"{scratch}/in", {"b.csv": ["3800,3,60,0,4,0,52,0"]})
    run([*run_job, "--last"], spark)
    assert lines_of(spark, f"{scratch}/a") == ["1,0,95", "2,0,50", "3,0,60"]
    assert lines_of(spark, f"{scratch}/b") == ["1,0,95", "3,0,60"]


def test_stream_mode_without_quarantine_stops_at_a_bad_line(spark, scratch):
    # A collector file made up for the test.
    write_files(f"{scratch}/in", {"a.csv": ["10,1,95,0,4,0,52,0", "bad"]})
    with pytest.raises(StreamingQueryException, match="invalid report line"):
        run(["exit-lanes", "--input", f"{scratch}/in", "--output", f"{scratch}/o", "--stream", f"{scratch}/ck", "--once"], spark)
