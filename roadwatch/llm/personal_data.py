"""Find personal data in texts: fixed formats, and look-alikes chosen by boosted trees.

E-mail addresses, IP addresses, card and phone numbers in their strict formats
always count.  Wider patterns propose further, overlapping candidates.  Trees
learn from the corpus itself, candidates that a strict format confirms against
candidates that can be no personal data, and from labelled shapes of numbers
kept with the library.  Features are the candidate's shape and its
surroundings, not the strict checks.  A threshold set on held-out examples then
picks the look-alikes worth reporting, such as a phone number without its
country code.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_documents, text_key
from roadwatch.llm.number_shapes import labelled_shapes
from roadwatch.llm.spans import count_kind, find_spans, listed, ordered, overlaps
from roadwatch.session import stored

# A match starts where the characters that it may start with begin, or right after the match before it.
LOCAL, LABEL = r"[A-Za-z0-9._%+-]", r"[A-Za-z0-9-]"
EMAIL = rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Look-alikes: digits in groups, and addresses whose sign is written out.
NUMBER = r"\(?[0-9](?:[().\x20/-]{0,3}[0-9]){6,}+"
WRITTEN = rf"(?<!{LOCAL}){LOCAL}++\x20?[\[(](?:at|AT)[\])]\x20?{LABEL}++(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?){LABEL}++)++"

KINDS = ["email", "ip", "card", "phone", "number", "written"]
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT_CHARS = 12

TREES, DEPTH, STEP = 12, 5, 0.3
MIN_PRECISION = 0.98
FEATURES = ["n_digits", "n_groups", "longest_group", "shortest_group", "last_group", "n_dots", "n_brackets", "n_hyphens", "n_spaces", "n_letters", "in_word", "after_sign",
            "after_label"]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Check digit rule: from the right, every second digit is doubled and its digits added."""
    places = F.transform(F.split(F.reverse(number), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(places, F.lit(0), lambda a, d: a + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def strict(span: Column) -> Column:
    """Whether a match of a fixed format's pattern also passes its check."""
    n = F.length(digits(span["value"]))
    return (F.when(span["kind"] == "email", True)
            .when(span["kind"] == "ip", span["value"].rlike(rf"\A{BYTE}(?:\.{BYTE}){{3}}\z"))
            .when(span["kind"] == "card", F.when(n.between(14, 19), passes_luhn(digits(span["value"]))).otherwise(False))
            .when(span["kind"] == "phone", n.between(10, 15)).otherwise(False))


def wrong_card(value: Column) -> Column:
    """As many digits as a card number, more than nearly all phone numbers, but a wrong check digit."""
    return F.when(F.length(digits(value)).between(14, 19), ~passes_luhn(digits(value))).otherwise(False)


def impossible(span: Column) -> Column:
    """Matches of a fixed format that can be no other personal data either: wrong card numbers, and addresses with a part over 255."""
    return F.when(span["kind"] == "card", wrong_card(span["value"])).when(span["kind"] == "ip", ~strict(span)).otherwise(False)


def candidate_features(span: Column, before: Column, after: Column) -> list[Column]:
    """Shape and surroundings of a candidate; a leading plus sign is left out, so that numbers without one compare."""
    value = F.ltrim(F.regexp_replace(span["value"], r"\A\+[0-9]{1,3}\x20", ""))
    groups = F.array_remove(F.split(value, "[^0-9]+"), "")
    lengths = F.transform(groups, F.length)
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    found = [F.length(digits(value)), F.size(groups), *[F.coalesce(x, F.lit(0)) for x in (F.array_max(lengths), F.array_min(lengths), F.get(lengths, F.size(lengths) - 1))],
             count(r"\."), count(r"[()\[\]]"), count("-"), count(r"\x20"), count("[A-Za-z]"),
             (before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"\A[\p{L}\p{N}]")).cast("int"), before.rlike(r"[=#$%*/&_]\x20?\z").cast("int"),
             before.rlike(r"(?i)(?:tel|phone|call|mail|card|ip|fax)\W*\z").cast("int")]
    return [f.cast("double").alias(name) for f, name in zip(found, FEATURES)]


def training_examples(rows: DataFrame) -> DataFrame:
    """Features, label and weight of all the corpus's examples of either class, and of the labelled shapes.

    Examples with the same features are one row that weighs as much as they
    do; a quarter of all examples, by hash, is ``held_out``.  Within a class
    the corpus and the shapes weigh the same, and both classes do, so neither a
    small nor a one-sided corpus unlearns the shapes.
    """
    held_out = lambda *cols: (F.pmod(F.xxhash64(*cols), F.lit(4)) == 0).alias("held_out")
    known = rows.where("base or broken").select(*FEATURES, F.col("base").cast("double").alias("label"), F.lit("corpus").alias("origin"),
                                                held_out("span", "id"))
    shapes = labelled_shapes(rows.sparkSession).select(
        *candidate_features(F.struct("value"), F.col("before"), F.col("after")), "label", F.lit("shapes").alias("origin"),
        held_out("value", "before"))
    examples = stored(known.union(shapes).groupBy(*FEATURES, "label", "origin", "held_out").agg(F.count("*").alias("n")), "pii-training")
    sizes = examples.groupBy("label", "origin").agg((F.lit(1000.0) / F.sum("n")).alias("each"))
    return examples.join(F.broadcast(sizes), ["label", "origin"]).withColumn("weight", F.col("n") * F.col("each")).drop("n", "each")


def score_candidates(candidates: DataFrame) -> DataFrame:
    """The look-alikes that the trees accept.

    ``candidates`` has base (strictly confirmed), broken (can be no personal
    data) and the features.
    """
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    known = vectors.transform(training_examples(candidates))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=STEP, weightCol="weight", seed=1).fit(known.where("not held_out"))
    chance = vector_to_array("probability")[1]
    # Calibration: the lowest score, one half at least, from which on enough of the held-out examples are right.
    bins = trees.transform(known.where("held_out")).groupBy(F.floor(chance * 100).alias("bin")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).where("bin >= 50").orderBy(F.desc("bin")).collect()
    threshold, right, n = 1.0, 0.0, 0.0
    for row in bins:  # at most 51
        right, n = right + row.right, n + row.n
        if right >= MIN_PRECISION * n:
            threshold = row.bin / 100
    return trees.transform(vectors.transform(candidates.where("not base and not broken"))).where(chance >= threshold)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, text_key, base (spans of the strict formats) and spans (all reported).

    Null and empty texts have none.  Rows that repeat an id are judged each
    by its own text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE, NUMBER, WRITTEN)))
    matches = F.concat(*[find_spans(text, kind, pattern) for kind, pattern in patterns.items()])
    found = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), matches.alias("matches"), text.alias("text"))
    around = F.transform("matches", lambda s: F.struct(
        s.alias("span"), F.substring("text", F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT_CHARS))).alias("before"),
        F.substring("text", s["end"] + 1, F.lit(CONTEXT_CHARS)).alias("after")))
    found = stored(found.select("id", "text_key", around.alias("matches")), "pii-matches")
    found = found.withColumn("base", ordered(F.filter(F.transform("matches", lambda m: m["span"]), strict), KINDS))

    rows = found.select("id", "text_key", "base", F.explode("matches").alias("m")).select(
        "id", "text_key", F.col("m.span").alias("span"), "m.before", "m.after", F.col("base").alias("all_base"))
    plain = F.col("span.kind").isin("number", "written")
    confirmed = strict(F.col("span"))
    broken = impossible(F.col("span")) & ~overlaps(F.col("span"), F.col("all_base"))
    # Digits that hold a strict span, or part of one, are no look-alike of their own, nor is a card number with a wrong check digit.
    look_alike = plain & ~overlaps(F.col("span"), F.col("all_base")) & ~wrong_card(F.col("span.value"))
    rows = rows.where(look_alike | confirmed | broken).select(
        "id", "text_key", "span", confirmed.alias("base"), broken.alias("broken"),
        *candidate_features(F.col("span"), F.col("before"), F.col("after")))
    accepted = score_candidates(stored(rows, "pii-candidates"))
    added = accepted.groupBy("id", "text_key").agg(F.collect_set("span").alias("added"))
    same = F.col("f.id").eqNullSafe(F.col("a.id")) & (F.col("f.text_key") == F.col("a.text_key"))
    return found.alias("f").join(added.alias("a"), same, "left").select(
        "f.id", "f.text_key", "f.base",
        F.when(F.col("a.added").isNull(), F.col("f.base")).otherwise(ordered(F.concat("f.base", ordered(F.col("a.added"), KINDS)), KINDS)).alias("spans"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by format, a digest of the strict spans, and all reported spans."""
    found = find_personal_data(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
