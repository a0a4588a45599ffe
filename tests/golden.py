"""A small hand-checked report set, made up for the tests, and the results each query must give on it.

Parameters: speed_limit 90, segments 50-54, window 60 s, segment 52.
"""

from roadwatch.schema import REPORT_SCHEMA

SPEED_LIMIT, START_SEGMENT, END_SEGMENT, WINDOW_SECONDS, SEGMENT = 90, 50, 54, 60, 52

# time, vid, speed, xway, lane, dir, seg, pos
REPORTS = [
    (5, 1, 95, 0, 1, 0, 52, 274560),     # vehicle 1 listed twice by the radar; average 95.5 -> 95
    (10, 2, 90, 0, 4, 0, 52, 274600),    # speed equal to the limit is not speeding
    (20, 3, 99, 0, 2, 1, 52, 279000),    # westbound: not for the radar, counts for averages
    (35, 1, 96, 0, 2, 0, 52, 278800),
    (40, 2, 30, 0, 4, 0, 52, 276000),    # same vehicle exits twice: two exit reports
    (45, 4, 91, 0, 1, 0, 50, 264000),    # segment 50 is in range
    (59, 5, 92, 0, 1, 0, 54, 285120),    # segment 54 is in range; last second of window 0
    (60, 6, 93, 0, 1, 0, 53, 279840),    # first second of window 1
    (70, 7, 100, 0, 1, 0, 49, 263000),   # segment 49 out of range
    (80, 8, 100, 0, 1, 0, 55, 290400),   # segment 55 out of range
    (100, 9, 80, 1, 3, 0, 52, 275000),   # vehicle 9 switches expressway within the hour
    (130, 10, 70, 1, 4, 1, 52, 277000),  # vehicles 9 (70.5) and 10 (70) tie after truncation
    (900, 9, 61, 0, 1, 0, 52, 275500),
    (3599, 11, 20, 0, 4, 0, 10, 52800),  # last second of hour 0
    (3600, 12, 25, 0, 4, 0, 10, 52900),  # first second of hour 1
    (3700, 1, 97, 0, 1, 0, 52, 274700),  # the last, unfinished hour still counts
]

EXIT_LANE_COUNTS = [(10, 0, 4, 3), (130, 1, 4, 1), (3600, 0, 4, 1)]
SPEED_RADAR = [(5, 0, 4, "[1 - 1 - 4 - 5]"), (60, 0, 1, "[6]"), (3700, 0, 1, "[1]")]
SEGMENT_AVERAGE_SPEED = [(1, 0, 95), (2, 0, 60), (3, 0, 99), (9, 1, 70), (10, 1, 70), (1, 0, 97)]
SEGMENT_FASTEST_VEHICLE = [(3, 0, 99), (9, 1, 70), (1, 0, 97)]
SPEED_RADAR_CSV = ["5,0,4,[1 - 1 - 4 - 5]", "60,0,1,[6]", "3700,0,1,[1]"]


def reports_df(spark, rows=REPORTS):
    return spark.createDataFrame(rows, REPORT_SCHEMA)
