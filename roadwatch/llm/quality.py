"""Text quality rules: fixed counts, and how far a text's make-up lies from its language's.

Each text's histograms of character classes and of common words are compared
with those of good prose in the same language by Jensen-Shannon distance.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_documents, text_groups, text_key
from roadwatch.llm.language_references import GENERAL, REFERENCES

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20

# Character classes of a UTF-8 byte; later bytes of a character are not counted.
CLASSES = {
    "space": b" \t\n\v\f\r", "symbol": b"#*$%&|<>", "digit": b"0123456789", "stop": b".,;:",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
}
OTHER, WIDE, LATER = len(CLASSES), len(CLASSES) + 1, len(CLASSES) + 2
CLASS_OF = np.full(256, OTHER, np.uint8)
for _i, _chars in enumerate(CLASSES.values()):
    CLASS_OF[list(_chars)] = _i
CLASS_OF[0x80:0xC0] = LATER
CLASS_OF[0xC0:] = WIDE

# Each language's common words and their places in its histogram.
COMMON = {language: {w.encode(): i for i, w in enumerate(words)} for language, (_, words) in REFERENCES.items()}

# A text is rejected if both distances are larger, or the one by classes where its language has no reference; the least words they need.
MAX_CLASS_DISTANCE = 0.14
MAX_WORD_DISTANCE = 0.28
MAX_GENERAL_DISTANCE = 0.18
MIN_JUDGED_WORDS = 50


def repeated_words(line: bytes, ends: list[int]) -> int:
    """Words inside a window of five words that occurs more than once."""
    starts = [0, *[e + 1 for e in ends[:-1]]]
    windows = [line[i:j] for i, j in zip(starts, ends[WINDOW_WORDS - 1:])]
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    inside = np.zeros(len(ends) + 1, np.int64)
    twice = np.flatnonzero([times[w] > 1 for w in windows])
    np.add.at(inside, twice, 1)
    np.add.at(inside, twice + WINDOW_WORDS, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def measure(text: bytes, language: str = "") -> tuple[int, int, int, int, int, list[int], list[int]]:
    """Words, characters in words, symbols, repeated lines, repeated words, and both histograms."""
    classes = np.bincount(CLASS_OF[np.frombuffer(text, np.uint8)], minlength=LATER + 1)[:LATER].tolist()
    words = text.split()
    ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
    seen: set[bytes] = set()
    again = 0
    for line in text.split(b"\n"):
        if line in seen:
            again += 1
        elif line.strip():
            seen.add(line)
    places = COMMON.get(language, {})
    common = [0] * (len(places) + 1)
    for place, n in Counter(map(places.get, text.lower().split())).items():
        common[len(places) if place is None else place] = n
    return len(words), sum(classes[1:]), classes[1], again, repeated_words(b" ".join(words), ends), classes, common


MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
            "classes": "array<long>", "common": "array<long>"}


def measures(docs: DataFrame, id_col: str, text_col: str, language_col: str) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, "text"):
            columns = [pa.array(x, pa.list_(pa.int64()) if kind.startswith("array") else pa.int64())
                       for x, kind in zip(zip(*map(measure, texts, rows.column("language").to_pylist())), MEASURES.values())]
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], *columns], [*rows.schema.names[:3], *MEASURES])

    # Without a region, as in en-US.
    language = F.lower(F.regexp_extract(F.coalesce(F.col(language_col).cast("string"), F.lit("")), "^[A-Za-z]+", 0))
    rows = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       language.alias("language"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, text_key long, language string, " + ", ".join(f"{k} {v}" for k, v in MEASURES.items()))


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1)))


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))


def numbers(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def any_script(classes: Column) -> Column:
    """The histogram with white space and all letters as one class, as scripts differ in capitals and spaces."""
    space, symbol, digit, stop, upper, lower, other, wide = (classes[i] for i in range(LATER))
    return F.array(space + upper + lower + wide, symbol, digit, stop, other)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", language_col: str = "lang",
                  max_class_distance: float = MAX_CLASS_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE,
                  max_general_distance: float = MAX_GENERAL_DISTANCE) -> DataFrame:
    """One row per input row: id, text_key, the counts, class_distance, word_distance, base_failed and kept.

    A text fails the fixed rules with under ten words, or with over a fifth
    of its words in repeated windows.  The distances are null, and reject
    nothing, for texts under 50 words.  Languages without a reference, and
    texts without a language, are judged by character classes alone, with
    letters of all scripts alike.
    """
    found = measures(docs, id_col, text_col, language_col)
    reference = F.try_element_at(F.create_map(*[x for language, (classes, words) in REFERENCES.items() for x in (
        F.lit(language), F.struct(numbers(classes).alias("classes"), numbers([*words.values(), 1 - sum(words.values())]).alias("common")))]), F.col("language"))
    enough, known = F.col("n_words") >= MIN_JUDGED_WORDS, F.col("language").isin(*REFERENCES)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    by_class = F.when(known, divergence(shares(F.col("classes")), reference["classes"])).otherwise(
        divergence(shares(any_script(F.col("classes"))), numbers(GENERAL)))
    judged = found.select(
        "id", "text_key", *list(MEASURES)[:5], F.when(enough, by_class).alias("class_distance"),
        F.when(enough & known, divergence(shares(F.col("common")), reference["common"])).alias("word_distance"),
        base_failed.alias("base_failed"))
    strange = F.when(F.col("word_distance").isNull(), F.col("class_distance") > max_general_distance).otherwise(
        (F.col("class_distance") > max_class_distance) & (F.col("word_distance") > max_word_distance))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(strange, F.lit(False)))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows that pass, with all their columns."""
    failed = judge_quality(docs, id_col, text_col, **options).where(~F.col("kept")).select("id", "text_key").distinct()
    same = docs[id_col].eqNullSafe(failed.id) & (text_key(docs[text_col]) == failed.text_key)
    return docs.join(failed, same, "left_anti")


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, distances and verdict."""
    return judge_quality(read_documents(spark, folder)).withColumnRenamed("id", "doc_id").drop("text_key")
