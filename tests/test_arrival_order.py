"""Arrival-order radar lists against a brute-force pass over the stored rows."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

from roadwatch.plans import params
from roadwatch.plans.radar import run_speed_radar_arrival_lists


def test_arrival_lists_follow_stored_order(spark, mid_dir):
    table = pq.read_table(os.path.join(mid_dir, "position_reports.parquet")).to_pylist()
    groups = defaultdict(list)
    for r in table:  # stored order is arrival order
        if r["dir"] == 0 and params.RADAR_START_SEGMENT <= r["seg"] <= params.RADAR_END_SEGMENT \
                and r["speed"] > params.RADAR_SPEED_LIMIT:
            groups[(r["time"] // params.RADAR_WINDOW_SECONDS, r["xway"])].append(r)
    expected = sorted(
        (min(x["time"] for x in rows), xway, len(rows), "[" + " - ".join(str(x["vid"]) for x in rows) + "]")
        for (_, xway), rows in groups.items())
    got = sorted(tuple(r) for r in run_speed_radar_arrival_lists(spark, mid_dir).collect())
    assert got == expected
