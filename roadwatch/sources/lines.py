"""Collector lines to typed reports: decode, reject, or fail fast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.functions.decode import decoded_report_or_fail, field_values, line_is_valid
from roadwatch.schema import REPORT_COLUMNS

ON_INVALID = ("drop", "fail")


def decode_lines(lines: DataFrame, keep: list[str] | tuple = (), on_invalid: str = "drop") -> DataFrame:
    """Typed reports from a DataFrame with a ``line`` column.

    ``keep`` names origin columns to carry along (e.g. path, line_no).
    ``on_invalid="drop"`` skips lines that do not decode; ``"fail"`` stops
    the job at the first one, naming its path and line number when present.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    keep = list(keep)
    if on_invalid == "fail":
        origin_cols = [c for c in ("path", "line_no") if c in lines.columns]
        origin = F.concat_ws(":", *[F.col(c).cast("string") for c in origin_cols]) if origin_cols else None
        rec = decoded_report_or_fail(F.col("line"), origin)
        return lines.select(*keep, rec.alias("_r")).select(*keep, *[F.col(f"_r.{c}").alias(c) for c in REPORT_COLUMNS])
    # Validity is one regular expression; the fields are split and converted
    # only for the lines that pass it.
    return lines.where(line_is_valid(F.col("line"))).select(*keep, *field_values(F.col("line")))


def reject_lines(lines: DataFrame, keep: list[str] | tuple = ("path", "line_no", "line")) -> DataFrame:
    """The lines that do not decode, unchanged, for quarantine."""
    return lines.where(~line_is_valid(F.col("line"))).select(*keep)


def with_validity(lines: DataFrame) -> DataFrame:
    """Add a boolean ``valid`` column."""
    return lines.withColumn("valid", line_is_valid(F.col("line")))
