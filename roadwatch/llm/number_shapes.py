"""Labelled shapes of numbers and written-out addresses, from which look-alikes of personal data are learned.

Only the shape and the surroundings of a candidate matter, so every 9 stands
for any digit.  The shapes are the usual ways to write phone numbers within a
country, and the dates, amounts, codes and versions that resemble them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Personal data wherever it stands as a word of its own.
PERSONAL = """
(999) 999-9999|(999)999-9999|(999) 999 9999|(999) 999.9999|999-999-9999|999 999 9999|999.999.9999|999/999-9999|999 999-9999
9-999-999-9999|9 999 999 9999|9.999.999.9999|9 (999) 999-9999|9-999-999 9999
999 9999 9999|9999 999 9999|99999 999999|(999) 9999 9999|(99999) 999999|999-9999-9999
999 9999999|999/9999999|999-9999999|(999) 9999999|9999 9999999|9999/9999999|9999-9999999|(9999) 999999|9999 999999|9999/999999|999 99999999|999/99999999
99 99 99 99 99|99-99-99-99-99|99.99.99.99.99|99/99/99/99/99
999 999 999|999-999-999|999.999.999|999 99 99 99|999-99-99-99|99 999 99 99
aaaa [at] aaaaaaa.aaa|aaaa.aaaaa [at] aaaaaaa [dot] aaa|aaaaa(at)aaaaaa.aa|aaaa (at) aaaaa (dot) aaa
"""
# Personal data only where the words before say so.
UNCLEAR = "9999999|99999999|999999999|9999999999|99999999999|999-9999|999 9999|999.9999|9999 9999|9999-9999|99 99 99 99"
# Dates and times, spans of years, amounts, book and article codes, versions, coordinates, long codes.
OTHER = """
9999-99-99|9999.99.99|9999/99/99|99-99-9999|99.99.9999|99/99/9999|9.9.9999|9/9/9999|9999-99-99 99|99.99.9999 99|99/99/9999 99|9999-99-99 9999|9999 99 99
9999-99-99 - 9999-99-99|99.99.9999 - 99.99.9999|99.99. - 99.99.9999|9999. 9999|9999/9999|9999 - 9999|(9999-9999|(9999) 9999|9999 9999 9999|9999 9999 9999 9999 9999
9 999 999|99 999 999|9.999.999|99.999.999|9999999.99|99999.99|999999.9|9.999999|9.99999999|99.999999|999.999999|99.99999999|99999.99999|9999.9999
999-9-99-999999-9|999-9-999-99999-9|999 9 99 999999 9|999-9999999999|9-999-99999-9|9-99-999999-9|9 999 99999 9|9999-999-9999-99
9.9.9.9999|99.9.9999.999|9.99.999.9|99.99.999.999|999.999.999.999|9.9.9.9.9.9.9|9999.9.9.9
999999999999|9999999999999|99999999999999|999999999999999|9999999999999999|99999999999999999999|99999999999999999999999999999999|9999-9999-9999|9999-9999-9999-9999|9999 9999 9999 9999
"""
# What stands before a candidate, and whether it tells of a phone number (+), of nothing (.) or of a code (-).
BEFORE = ".|.and |.to the |., |.: |.. |+tel. |+phone: |+call |+Fax |-#|-id=|-no/|-$|-x"


def labelled_shapes(spark: SparkSession) -> DataFrame:
    """Every shape in every surrounding: value, before, after and label (1.0: personal data)."""
    def parts(text: str):
        return F.split(F.lit("|".join(text.split("\n")).strip("|")), r"\|")

    groups = F.array(*[F.struct(F.lit(name).alias("group"), parts(text).alias("shapes"))
                       for name, text in (("personal", PERSONAL), ("unclear", UNCLEAR), ("other", OTHER))])
    rows = (spark.range(0, 1, 1, 1).select(F.explode(groups).alias("g")).select("g.group", F.explode("g.shapes").alias("value"))
            .select("*", F.explode(parts(BEFORE)).alias("before")))
    hint = F.substring("before", 1, 1)
    label = ((F.col("group") == "personal") & (hint != "-")) | ((F.col("group") == "unclear") & (hint == "+"))
    return rows.select("value", F.expr("substring(before, 2)").alias("before"), F.lit(" and so on").alias("after"), label.cast("double").alias("label"))
