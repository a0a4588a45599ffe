"""Live alerts for vehicles that have come to a standstill.

Each vehicle's latest place, and how many successive reports came from it, is
kept as state between micro-batches.  A task holds one vehicle's reports of
one micro-batch at a time, so the size of a micro-batch bounds its memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadwatch.plans.trips import MIN_STANDSTILL_REPORTS, PLACE

ARRIVAL_SCHEMA = ("arrival_seq bigint, arrival_time bigint, time bigint, vid int, speed int, xway int, lane int, "
                  "dir int, seg int, pos int")
ALERT_COLUMNS = ["arrival_seq", "arrival_time", "time", "since", "vid", "xway", "lane", "dir", "seg", "pos"]
ALERT_SCHEMA = ("arrival_seq bigint, arrival_time bigint, time bigint, since bigint, vid int, xway int, lane int, "
                "dir int, seg int, pos int")
STATE_SCHEMA = "time bigint, since bigint, reports bigint, xway int, lane int, dir int, pos int"


def _vehicle_alerts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    latest, since, reports, *place = state.get if state.exists else (None, 0, 0)
    rows = pd.concat(list(frames)).sort_values("arrival_seq")
    time = rows["time"].to_numpy()
    earlier = np.maximum.accumulate(time if latest is None else np.append(latest, time[:-1]))
    if latest is None:
        counted = np.append(True, time[1:] > earlier[:-1])
    else:
        counted = time > earlier  # others are repeated, or overtaken by a later one
    rows, time = rows[counted], time[counted]
    if len(rows):
        places = rows[PLACE].to_numpy()
        before = np.vstack(([place or places[0]], places[:-1]))
        moved = np.any(places != before, axis=1)
        moved[0] |= not place
        # Where each report's run began; the first run may go on from earlier micro-batches.
        begin = np.maximum.accumulate(np.where(moved, np.arange(len(rows)), 0))
        goes_on = np.cumsum(moved) == 0
        number = np.arange(len(rows)) - begin + 1 + np.where(goes_on, reports, 0)
        began = np.where(goes_on, since, time[begin])
        state.update(tuple(int(value) for value in (time[-1], began[-1], number[-1], *places[-1])))
        fourth = number == MIN_STANDSTILL_REPORTS
        yield rows[fourth].assign(since=began[fourth])[ALERT_COLUMNS]


def stopped_vehicle_alerts(reports: DataFrame) -> DataFrame:
    """One row per standstill, when the fourth successive report from one place arrives.

    ``reports`` is a stream in order of ``arrival_seq``.  Reports without a
    place, and those no later than an earlier one of the vehicle, are ignored.
    """
    placed = reports.dropna(subset=["time", "vid", "seg", *PLACE])
    return placed.groupBy("vid").applyInPandasWithState(
        _vehicle_alerts, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def arrival_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Reports with their place in the order of arrival, as Parquet files arriving in ``path``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


STOPPED_VEHICLE_ALERTS_SQL = """
WITH placed AS (
  SELECT *, max("time") OVER (PARTITION BY vid ORDER BY arrival_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM incident_reports WHERE pos IS NOT NULL
), counted AS (
  SELECT *, lag({'x': xway, 'l': lane, 'd': dir, 'p': pos}) OVER (PARTITION BY vid ORDER BY arrival_seq) AS before
  FROM placed WHERE latest IS NULL OR "time" > latest
), runs AS (
  SELECT *, count(*) FILTER (before IS DISTINCT FROM {'x': xway, 'l': lane, 'd': dir, 'p': pos})
              OVER (PARTITION BY vid ORDER BY arrival_seq) AS run
  FROM counted
)
SELECT arrival_seq, arrival_time, "time", min("time") OVER (PARTITION BY vid, run) AS since,
       vid, xway, lane, dir, seg, pos
FROM runs QUALIFY row_number() OVER (PARTITION BY vid, run ORDER BY arrival_seq) = 4
"""
