"""Strict decoding of a collector text line into the eight report fields.

The rule every job applies to a collector line: split the line at
commas (trailing empty fields dropped); it needs at least eight fields and
each of the first eight is an optional ``+``/``-`` followed by one or more
decimal digits.  Any Unicode decimal digit counts at its digit value (so
full-width digits decode).  ``time`` must fit a signed 64-bit value and the
other seven a signed 32-bit value.  Later fields are ignored whatever they
hold; nothing is trimmed, so spaces, tabs, quotes or a carriage return make
a field invalid.

Everything here is a JVM-side column expression: a regular expression,
``split``, ``translate`` and ``try_cast``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadwatch.schema import REPORT_COLUMNS

def _at_most(bound: int) -> str:
    """Regex for a digit string (no leading zeros required) whose value is <= bound.

    Built from the bound's digits: any shorter number, or an equal-length
    number that is smaller at its first differing digit, or the bound itself.
    """
    digits = str(bound)
    k = len(digits)
    alts = [rf"[0-9]{{1,{k - 1}}}"] if k > 1 else []
    for i, d in enumerate(digits):
        if d != "0":
            rest = k - i - 1
            tail = rf"[0-9]{{{rest}}}" if rest else ""
            alts.append(f"{digits[:i]}[0-{int(d) - 1}]{tail}")
    alts.append(digits)
    return "(?:" + "|".join(alts) + ")"


def _signed_field(bits: int) -> str:
    """One field: optional sign, digits, value within the signed ``bits``-bit range."""
    high = 2 ** (bits - 1)
    return rf"(?:\+?0*{_at_most(high - 1)}|-0*{_at_most(high)})"


# The whole rule as one pattern over a line whose digits are already ASCII:
# a 64-bit field, seven 32-bit fields, then the end of the line or a comma
# and anything at all.  \z (not $) so a trailing line terminator never passes
# as the end of the eighth field; (?s) lets ignored fields hold any character.
VALID_LINE_PATTERN = (
    "(?s)^" + _signed_field(64) + "(?:," + _signed_field(32) + "){7}(?:,.*)?\\z"
)


# Common case, checked first: every field short enough that it cannot leave
# its range (at most 18 digits for the 64-bit field, 9 for the others).  A
# line it accepts is valid; a line it rejects goes to the full pattern.
SHORT_LINE_PATTERN = "(?s)^[+-]?[0-9]{1,18}(?:,[+-]?[0-9]{1,9}){7}(?:,.*)?\\z"


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII digit, derived from the
    Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _unicode_digit_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(text) -> Column:
    """Map non-ASCII decimal digits to ASCII; pure-ASCII text is left alone
    without a per-character lookup."""
    t = _col(text)
    return F.when(F.length(t) == F.octet_length(t), t).otherwise(F.translate(t, UNICODE_DIGITS, ASCII_DIGITS))


def field_values(line) -> list[Column]:
    """The eight typed field values of a line; null where a field does not
    fit its type.  Only meaningful for lines matching the pattern."""
    parts = F.split(ascii_digits(line), ",", 9)
    out = []
    for i, name in enumerate(REPORT_COLUMNS):
        target = "long" if name == "time" else "int"
        out.append(F.get(parts, F.lit(i)).try_cast(target).alias(name))
    return out


def line_is_valid(line) -> Column:
    """True when the line decodes under the strict rule; never null.

    Regular expressions only (sign, digits and range of every field; a short
    common-case pattern first), so filtering on validity does not split or
    convert anything.
    """
    text = ascii_digits(_col(line))
    return F.coalesce(text.rlike(SHORT_LINE_PATTERN) | text.rlike(VALID_LINE_PATTERN), F.lit(False))


def decoded_report(line) -> Column:
    """Struct of the eight fields when the line is valid, else null."""
    line = _col(line)
    return F.when(line_is_valid(line), F.struct(*field_values(line)))


def decoded_report_or_fail(line, origin: Column | None = None) -> Column:
    """Struct of the eight fields; raises on the first invalid line.

    The check is part of the value itself, so it still fires when a query
    reads only some of the fields.
    """
    line = _col(line)
    where = origin if origin is not None else F.lit("")
    message = F.concat(F.lit("invalid report line "), where, F.lit(": "), F.coalesce(line, F.lit("<null>")))
    return F.when(line_is_valid(line), F.struct(*field_values(line))).otherwise(F.raise_error(message))
