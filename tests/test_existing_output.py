"""Jobs refuse existing output folders before they read anything."""

import os

import pytest

from roadwatch.plans.jobs import exit_lane_job, segment_speed_job, speed_radar_job


@pytest.mark.parametrize("present", ["out", "other", "quarantine"])
def test_any_existing_folder_stops_a_job_at_once(spark, scratch, present):
    os.mkdir(f"{scratch}/{present}")
    out, other, quarantine = [f"{scratch}/{name}" for name in ("out", "other", "quarantine")]
    missing_input = f"{scratch}/missing"  # never reached
    with pytest.raises(FileExistsError):
        segment_speed_job(spark, missing_input, out, other, 30, quarantine)
    if present != "other":
        with pytest.raises(FileExistsError):
            exit_lane_job(spark, missing_input, out, quarantine)
        with pytest.raises(FileExistsError):
            speed_radar_job(spark, missing_input, out, 40, 49, 80, 300, quarantine)
    assert os.listdir(scratch) == [present]
