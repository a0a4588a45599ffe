"""Allow and block rules for URLs, tested through a cascade of Bloom filters.

A Bloom filter of the listed keys also passes some others.  As all keys of the
corpus are known, the wrongly passed ones are found and held by a second
filter, the listed keys that this one wrongly holds by a third, and so on until
no error is left.  Membership is then exact for every key of the corpus, and
needs no join: the filters are as small as the list, not the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import UPPER, LOWER
from roadwatch.session import stored
from roadwatch.sources.tables import read_table

# Bits per key and hashes of each level; about one unlisted key in 50 passes a level.
BITS_PER_KEY = 8
HASHES = 5
# Filters are sent to every task; a list with more keys than this is applied in parts, one after the other.
MAX_PART_KEYS = 2 << 20
MAX_LEVELS = 64

# (host, path, verdict)
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def url_host(url: Column) -> Column:
    """From the first :// up to a slash, question mark, hash or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to a question mark, hash or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, labels: int, folders: int) -> Column:
    """The keys under which a URL may be listed: each domain above it with each folder of its path, longest first.

    No listed host has more than ``labels`` labels and no listed path more
    than ``folders`` slashes, so longer keys are not built.
    """
    names = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                          lambda i: F.array_join(F.slice(names, F.size(names) - i + 1, i), "."))
    parts = F.split(path, "/", folders + 1)
    starts = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda i: F.concat(F.array_join(F.slice(parts, F.lit(1), i), "/"), F.lit("/")))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda f: F.struct(
        (-F.length(d) - F.length(f)).alias("order"), (-F.length(d)).alias("host_order"), F.concat(d, f).alias("key")))))
    keys = F.transform(F.array_sort(keys), lambda k: k["key"])
    return F.when((host != "") & path.startswith("/"), keys).otherwise(F.array().cast("array<string>"))


def positions(key: Column, bits: int, level: int) -> list[Column]:
    """The bits of a key in one level's filter."""
    first, second = [F.pmod(F.xxhash64(*seeded), F.lit(bits)) for seeded in ((key, F.lit(level)), (F.lit(level), key))]
    return [(first + i * (second + 1)) % bits for i in range(HASHES)]


class BloomLevel:
    """One filter, held as a single binary value with seven bits in each byte, so that each byte is an ASCII sign."""

    def __init__(self, keys: DataFrame, count: int, level: int):
        self.level = level
        words = math.ceil(max(count, 1) * BITS_PER_KEY / 56)
        self.bits = 56 * words
        bit = keys.select(F.explode(F.array(*positions(F.col("key"), self.bits, level))).alias("bit"))
        held = bit.groupBy(F.expr("cast(bit div 56 as int)").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(bit % 56 div 7 * 8 + bit % 7 as int))")).alias("bits"))
        data = bytearray(8 * words)
        for row in held.collect():  # one row for seven keys, of MAX_PART_KEYS at most
            data[8 * row.word:8 * row.word + 8] = row.bits.to_bytes(8, "little")
        self.data = bytes(data)

    def holds(self, key: Column) -> Column:
        data = F.lit(self.data)

        def is_set(at: Column) -> Column:
            sign = F.substring(data, (F.floor(at / 7) + 1).cast("int"), F.lit(1)).cast("string")
            return F.getbit(F.ascii(sign), (at % 7).cast("int")) == 1

        return F.forall(F.array(*positions(key, self.bits, self.level)), is_set)


class FilterCascade:
    """Exact membership of ``listed`` keys among all keys of ``universe``; both have one column, key, without repeats."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        # Only listed keys that occur matter; the others could never be asked for.
        inside = stored(universe.join(listed, "key", "left_semi"), "filter-listed")
        outside = universe.join(listed, "key", "left_anti")
        self.levels: list[BloomLevel] = []
        count = inside.count()
        while count:
            if len(self.levels) == MAX_LEVELS:
                raise RuntimeError("the cascade does not end; are keys repeated?")
            self.levels.append(BloomLevel(inside, count, len(self.levels)))
            wrong = stored(outside.where(self.levels[-1].holds(F.col("key"))), "filter-errors")
            inside, outside, count = wrong, inside, wrong.count()

    def holds(self, key: Column) -> Column:
        """A key is listed if the first level that misses it is an even one, counted from one."""
        listed = F.lit(len(self.levels) % 2 == 1)
        for i in range(len(self.levels) - 1, -1, -1):
            listed = F.when(self.levels[i].holds(key), listed).otherwise(F.lit(i % 2 == 1))
        return listed


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow",
                part_keys: int = MAX_PART_KEYS) -> DataFrame:
    """One row per input row: id, host, path, rule and verdict.

    ``rules`` has host, path (ending in a slash) and verdict (allow or
    block).  A rule fits its host and all hosts below it, for paths that start
    with its path; the longest host and path wins, then the longest host.
    Without a fitting rule, ``rule`` is null and the verdict is ``default``.
    URLs that are null or have no ``://`` fit no rule.  Each ``part_keys``
    rules that occur take one pass over the pages.
    """
    if rules.where("host is null or path is null or not startswith(path, '/') or not endswith(path, '/')"
                   " or verdict is null or verdict not in ('allow', 'block')").limit(1).count():
        raise ValueError("each rule needs a host, a path from slash to slash, and allow or block")
    keyed = stored(rules.select(F.concat("host", "path").alias("key"), "host", "path", "verdict"), "url-rules")
    if keyed.groupBy("key").agg(F.count_distinct("verdict").alias("n")).where("n > 1").limit(1).count():
        raise ValueError("a rule is both allow and block")
    labels, folders = keyed.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    keys = url_keys(F.col("host"), F.col("path"), labels or 1, folders or 1)
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"),
                          F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    universe = stored(judged.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    # Rules that fit no page need no place in a filter.
    keyed = stored(keyed.select("key", "verdict").distinct().join(universe, "key", "left_semi"), "url-rules")
    parts = max(1, math.ceil(keyed.count() / part_keys))
    for part in range(parts):
        some = keyed.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        listed = FilterCascade(some.select("key"), universe)
        blocked = FilterCascade(some.where("verdict = 'block'").select("key"), universe)
        found = judged.withColumn("keys", keys).withColumn("found", F.get(F.filter("keys", listed.holds), F.lit(0)))
        # Keys come longest first, and earlier parts may have found a longer one.
        better = F.col("found").isNotNull() & (F.col("rule").isNull() | (F.array_position("keys", F.col("found")) < F.array_position("keys", F.col("rule"))))
        verdict = F.when(blocked.holds(F.col("found")), F.lit("block")).otherwise(F.lit("allow"))
        judged = found.select("id", "host", "path", F.when(better, F.col("found")).otherwise(F.col("rule")).alias("rule"),
                              F.when(better, verdict).otherwise(F.col("verdict")).alias("verdict"))
        if part < parts - 1:
            judged = stored(judged, "judged-urls")
    return judged


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's verdict under the standing rules."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")
