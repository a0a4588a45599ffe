"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row,
and the shuffle counts stay at what each query needs."""

import re

import pytest

from roadwatch.plans import exit_lane, radar, segment_speed, summaries


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(text):
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition", text))


@pytest.mark.parametrize("run,pushed,max_exchanges", [
    (exit_lane.run_exit_lane_counts, "EqualTo(lane,4)", 1),
    (radar.run_speed_radar, "EqualTo(dir,0)", 1),
    (segment_speed.run_segment_average_speed, "EqualTo(seg,30)", 1),
    (segment_speed.run_segment_fastest_vehicle, "EqualTo(seg,30)", 2),
    (summaries.run_xway_hour_summary, None, 2),
])
def test_plan_shape(spark, small_dir, run, pushed, max_exchanges):
    text = plan(run(spark, small_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    if pushed:
        assert pushed in text
    assert exchanges(text) <= max_exchanges


def test_columns_pruned_at_scan(spark, small_dir):
    text = plan(exit_lane.run_exit_lane_counts(spark, small_dir))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"time", "xway", "lane"}


def test_hot_groups_are_combined_before_the_shuffle(spark, small_dir):
    text = plan(segment_speed.run_vehicle_hour_speed(spark, small_dir))
    assert "partial_min_by" in text and "SortAggregate" not in text
