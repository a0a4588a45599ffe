"""Find credentials in texts, and tell live ones from widely copied examples.

Three fixed formats always count: assignments to a password-like name, cloud
access ids, and long hexadecimal strings.  Other random-looking strings are
candidates, decided by who holds them over the whole corpus: a value that
turns up in different texts of three or more owners, or in many repositories,
is an example that people copy; any other looks live and is reported too.
Copies of one text count once, wherever they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_documents, text_key
from roadwatch.llm.spans import count_kind, find_spans, listed, ordered, overlaps, replace_spans
from roadwatch.session import stored

VALUE = r"[A-Za-z0-9+/_.=-]"
# The look-ahead only speeds up the search for one of the names.
ASSIGN = rf"""(?=[PSTApsta])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}++)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
# Any other unbroken string of 20 or more characters that credentials are made of.
GENERIC = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+={0,2}+"

KINDS = ["assign", "access", "hex", "generic"]
MIN_ASSIGNED = 8
MIN_DISTINCT_CHARS = 10
MAX_OWNERS = 2
MAX_REPOSITORIES = 3
# A value may fill a large part of all rows; its rows meet its count in this many groups.
SALTS = 32


def base_spans(text: Column) -> Column:
    """The fixed formats' spans, in order of start and kind."""
    assigned = F.filter(find_spans(text, "assign", ASSIGN),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= MIN_ASSIGNED)
    return ordered(F.concat(assigned, find_spans(text, "access", ACCESS), find_spans(text, "hex", HEX)), KINDS)


def looks_random(value: Column) -> Column:
    """Letters and digits mixed, with many different characters."""
    return (value.rlike("[0-9]") & value.rlike("[A-Za-z]")
            & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS))


def secret_value(span: Column) -> Column:
    """What identifies a credential wherever it is copied: for an assignment, the assigned value."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGN, 1)).otherwise(span["value"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str | Column = "source",
                 repository: str | Column = "lang", max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """One row per input row: id, text_key, base (spans of the fixed formats), spans (all reported), n_live, n_copied.

    A repository is told by ``owner`` and ``repository`` together.  Null
    owners and repositories count as one of their own.  Rows that repeat an
    id are judged each by its own text.  An empty table gives an empty result.
    """
    owner = F.col(owner) if isinstance(owner, str) else owner
    repository = F.col(repository) if isinstance(repository, str) else repository
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                        base_spans(text).alias("base"), find_spans(text, "generic", GENERIC).alias("generic"))
    others = F.filter("generic", lambda s: looks_random(s["value"]) & ~overlaps(s, F.col("base")))
    found = stored(found, "secret-spans").withColumn("generic", ordered(others, KINDS))

    candidates = found.select("id", "text_key", "owner", "repository", F.explode(F.concat("base", "generic")).alias("span"))
    candidates = candidates.withColumn("value_hash", F.sha2(secret_value(F.col("span")), 256))
    # Each step merges inside the map tasks first, so a value copied everywhere arrives as few rows.
    # Copies of a text count for the first of their owners only.
    held = (candidates.groupBy("value_hash", "text_key").agg(F.min(F.struct("owner", "repository")).alias("home"))
            .groupBy("value_hash", "home.owner", "home.repository").agg(F.lit(1).alias("one"))
            .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    verdict = held.select("value_hash", ((F.col("owners") <= max_owners)
                                         & (F.col("repositories") <= max_repositories)).alias("live"),
                          F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    judged = (candidates.withColumn("salt", F.pmod(F.hash("id", "text_key"), F.lit(SALTS)))
              .join(verdict, ["value_hash", "salt"])
              .groupBy("id", "text_key")
              .agg(F.collect_set(F.when(F.col("live"), F.col("span"))).alias("live")))
    same = F.col("f.id").eqNullSafe(F.col("j.id")) & (F.col("f.text_key") == F.col("j.text_key"))
    n_live = F.coalesce(F.size("j.live"), F.lit(0))
    added = F.filter("j.live", lambda s: s["kind"] == "generic")
    return found.alias("f").join(judged.alias("j"), same, "left").select(
        F.col("f.id").alias("id"), F.col("f.text_key").alias("text_key"), F.col("f.base").alias("base"),
        F.when(F.size(added) > 0, ordered(F.concat("f.base", added), KINDS)).otherwise(F.col("f.base")).alias("spans"),
        n_live.cast("long").alias("n_live"),
        (F.size("f.base") + F.size("f.generic") - n_live).cast("long").alias("n_copied"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The same rows and columns, with every reported credential replaced by a mark such as ``[SECRET HEX]``."""
    found = scan_secrets(docs, id_col, text_col, **options).where(F.size("spans") > 0)
    found = found.select("id", "text_key", "spans").dropDuplicates(["id", "text_key"])
    same = F.col(f"d.{id_col}").eqNullSafe(F.col("s.id")) & (text_key(F.col(f"d.{text_col}")) == F.col("s.text_key"))
    text = F.col(f"d.{text_col}")
    clean = F.when(F.col("s.spans").isNull(), text).otherwise(replace_spans(text, F.col("s.spans"), "SECRET"))
    return docs.alias("d").join(found.alias("s"), same, "left").select(
        *[clean.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts by format, a digest of the fixed formats' spans, and all reported spans."""
    found = scan_secrets(read_documents(spark, folder))
    return found.select(
        F.col("id").alias("doc_id"), *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), "n_live", "n_copied")
