"""The strict line rule: what decodes, what is rejected, and fail-fast mode."""

import pytest
from pyspark.sql import functions as F

from roadwatch.sources.lines import decode_lines, reject_lines

# Lines made up for the test, covering each irregularity collectors produce.
ACCEPTED = {
    "1,2,3,4,4,6,7,8": (1, 2, 3, 4, 4, 6, 7, 8),
    "1,2,3,4,4,6,7,8,9": (1, 2, 3, 4, 4, 6, 7, 8),          # extra field ignored
    "+1,2,3,4,4,6,7,8,,": (1, 2, 3, 4, 4, 6, 7, 8),         # plus sign, trailing empty fields
    "+1,+2,3,4,4,6,7,8": (1, 2, 3, 4, 4, 6, 7, 8),
    "007,-0,3,4,4,6,7,8": (7, 0, 3, 4, 4, 6, 7, 8),          # leading zeros, minus zero
    "１２,2,９９,4,4,6,7,8": (12, 2, 99, 4, 4, 6, 7, 8),      # full-width digits
    "9223372036854775807,2147483647,3,4,4,6,7,-2147483648": (9223372036854775807, 2147483647, 3, 4, 4, 6, 7, -2147483648),
    "1,2,3,4,4,6,7,8,x y \"z\"\r": (1, 2, 3, 4, 4, 6, 7, 8),  # anything after the eighth field
}
REJECTED = [
    "1,2,3,4,4,6,7",              # short row
    "1,2,3,4,4,6,7,",             # short once trailing empty fields drop
    "1,2,3,4,4,6,7,x",            # non-numeric unused field
    "1, 2,3,4,4,6,7,8",           # leading space
    "\t1,2,3,4,4,6,7,8",          # leading tab
    "1,,3,4,4,6,7,8",             # empty field
    '1,"2",3,4,4,6,7,8',          # quoted field
    "1,2147483648,3,4,4,6,7,8",   # 32-bit overflow
    "9223372036854775808,2,3,4,4,6,7,8",  # 64-bit overflow
    "",                           # blank line
    "   ",                        # whitespace only
    "1,2,3,4,4,6,7,8\r",          # carriage return left at the end
    "1;2;3;4;4;6;7;8",            # semicolons
    "time,vid,speed,xway,lane,dir,seg,pos",  # stray header
    "1e5,2,3,4,4,6,7,8",
    "NaN,2,3,4,4,6,7,8",
    "1.0,2,3,4,4,6,7,8",
    "+-1,2,3,4,4,6,7,8",
]


@pytest.fixture()
def lines(spark):
    rows = [(i, line) for i, line in enumerate(list(ACCEPTED) + REJECTED)]
    return spark.createDataFrame(rows, "line_no int, line string").withColumn("path", F.lit("f"))


def test_accepts_and_decodes(lines):
    got = sorted(tuple(r) for r in decode_lines(lines).collect())
    assert got == sorted(ACCEPTED.values())


def test_rejects_are_the_rest(lines):
    got = sorted(r.line for r in reject_lines(lines).collect())
    assert got == sorted(REJECTED)


def test_fail_mode_raises_even_when_one_column_is_read(spark):
    df = spark.createDataFrame([(1, "f", "1,2,3,4,4,6,7,8"), (2, "f", "1,2,3,4,4,6,7")],
                               "line_no int, path string, line string")
    with pytest.raises(Exception, match="invalid report line"):
        decode_lines(df, on_invalid="fail").select("lane").collect()


def test_fail_mode_passes_clean_input(spark):
    df = spark.createDataFrame([(1, "f", "1,2,3,4,4,6,7,8")], "line_no int, path string, line string")
    assert decode_lines(df, on_invalid="fail").count() == 1
