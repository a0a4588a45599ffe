"""The Spark decoder against a direct implementation of the line rule, on generated lines."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadwatch.sources.lines import decode_lines

LIMITS = [(-2**63, 2**63 - 1)] + [(-2**31, 2**31 - 1)] * 7


def rule_decode(line):
    """Split at commas, drop trailing empty fields, need eight signed decimal fields in range."""
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 8:
        return None
    values = []
    for text, (low, high) in zip(fields[:8], LIMITS):
        body = text[1:] if text[:1] in "+-" else text
        if not body or not all(unicodedata.category(c) == "Nd" for c in body):
            return None
        value = int("".join(str(unicodedata.digit(c)) for c in body))
        value = -value if text[:1] == "-" else value
        if not low <= value <= high:
            return None
        values.append(value)
    return tuple(values)


# Made-up field texts: typical numbers, edge values, signs, zeros, full-width
# and other-script digits, and junk that must be rejected.
field = st.sampled_from([
    "0", "7", "42", "-0", "+5", "007", "2147483647", "2147483648", "-2147483648", "-2147483649",
    "9223372036854775807", "9223372036854775808", "-9223372036854775808", "１２", "٣", "", " 1", "1 ",
    "x", "1e5", "NaN", '"3"', "+-1", "\r", "1\r", "\t", "३४",
]) | st.integers(-2**40, 2**40).map(str)
line = st.lists(field, min_size=0, max_size=11).map(",".join)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, min_size=1, max_size=40))
def test_decoder_matches_rule(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "line_no int, line string")
    got = sorted((r.line_no, tuple(r)[1:]) for r in decode_lines(df, keep=("line_no",)).collect())
    expected = sorted((i, v) for i, v in ((i, rule_decode(s)) for i, s in enumerate(lines)) if v is not None)
    assert got == expected
