"""Record layouts and road constants shared by every job."""

from pyspark.sql import types as T

# The eight fields of a position report, in the order collectors write them.
REPORT_COLUMNS = ("time", "vid", "speed", "xway", "lane", "dir", "seg", "pos")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType()),  # event time, whole seconds
        T.StructField("vid", T.IntegerType()),  # vehicle id
        T.StructField("speed", T.IntegerType()),  # instantaneous speed, mph
        T.StructField("xway", T.IntegerType()),  # expressway
        T.StructField("lane", T.IntegerType()),  # 0 entry, 1-3 travel, 4 exit
        T.StructField("dir", T.IntegerType()),  # 0 eastbound, 1 westbound
        T.StructField("seg", T.IntegerType()),  # one-mile segment
        T.StructField("pos", T.IntegerType()),  # feet from the western end
    ]
)

# Raw collector lines as delivered: one row per text line with its origin.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

RADAR_SCHEMA = T.StructType(
    [
        T.StructField("radar_id", T.LongType()),
        T.StructField("start_segment", T.IntegerType()),
        T.StructField("end_segment", T.IntegerType()),
        T.StructField("speed_limit", T.IntegerType()),
        T.StructField("window_seconds", T.LongType()),
        T.StructField("label", T.StringType()),
    ]
)

EXIT_LANE = 4
EASTBOUND = 0
HOUR_SECONDS = 3600

# Documented value domains of a report; values outside them are sensor or
# transponder faults (see operators.audit).
DOMAINS = {
    "time": (0, None),
    "vid": (0, None),
    "speed": (0, 100),
    "xway": (0, None),
    "lane": (0, 4),
    "dir": (0, 1),
    "seg": (0, 99),
    "pos": (0, 527999),
}
