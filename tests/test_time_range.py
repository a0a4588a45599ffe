"""Windows over the whole range of 64-bit times."""

from roadwatch.functions.time import floor_div
from roadwatch.plans.ingest import late_report_audit
from roadwatch.schema import LINE_SCHEMA

TIMES = [-2**63, -2**63 + 1, -3601, -3600, -1, 0, 3599, 3600, 2**63 - 1]


def test_window_index_is_exact(spark):
    df = spark.createDataFrame([(t,) for t in TIMES], "time long")
    assert [r[0] for r in df.select(floor_div("time", 3600)).collect()] == [t // 3600 for t in TIMES]


def test_late_audit_takes_the_largest_time(spark):
    # Collector lines made up for the test.
    lines = [(0, "a", 1, f"{2**63 - 1},1,50,0,4,0,52,1"), (1, "b", 1, "10,1,50,0,4,0,52,1")]
    got = late_report_audit(spark.createDataFrame(lines, LINE_SCHEMA)).collect()
    assert [(r.path, r.lateness) for r in got] == [("b", 2**63 - 11)]
