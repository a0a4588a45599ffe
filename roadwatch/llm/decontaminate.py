"""Find benchmark passages in a corpus by a prefix-filtered join on word shingles.

A text holds a passage only if it holds the passage's rarest shingle, so each
passage is joined by that shingle alone.  The shingle's place in the passage
then bounds where the passage would start and end, and the words there are
compared.  The corpus is split into words once, whatever the number of passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import ascii_lower, read_documents, text_key
from roadwatch.session import stored
from roadwatch.sources.tables import read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
# So many shingle hashes are sent to every task; more are joined by a shuffle.
MAX_BROADCAST_KEYS = 1 << 20


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def shingle_key(words: Column, at: Column, size: int) -> Column:
    """Hash of the ``size`` words from place ``at`` on, counted from zero."""
    return F.xxhash64(F.lit(size), *[F.get(words, at + i) for i in range(size)])


def passages(items: DataFrame, id_col: str, text_col: str, window_words: int) -> tuple[DataFrame, DataFrame]:
    """The items' different windows (passage, window), and which items hold them (passage, item)."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1)))
    held = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("window"))
    windows = stored(held.select("window").distinct().withColumn("passage", F.monotonically_increasing_id()), "passages")
    return windows, held.join(windows, "window").select("passage", "item").distinct()


def passage_hits(docs: DataFrame, windows: DataFrame, id_col: str, text_col: str, window_words: int, shingle_words: int) -> DataFrame:
    """Rows of id, text_key, passage, start and end (word numbers) wherever a text holds a passage."""
    size = F.least(F.size("window"), F.lit(shingle_words))
    # Only items shorter than a shingle add further sizes.
    sizes = sorted(row[0] for row in windows.select(size).distinct().collect())
    if not sizes:
        sizes = [shingle_words]
    places = windows.select("passage", "window", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("window") - size)).alias("place"))
    key = F.coalesce(*[F.when(F.col("size") == n, shingle_key(F.col("window"), F.col("place"), n)) for n in sizes])
    shingles = stored(places.select("passage", "place", key.alias("key")), "passage-shingles")
    known = stored(shingles.select("key").distinct(), "shingle-keys")
    if known.count() <= MAX_BROADCAST_KEYS:
        known = F.broadcast(known)

    texts = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"), words_of(F.col(text_col)).alias("words"))
    words = texts.select("id", "text_key", "words", F.posexplode("words").alias("at", "word")).drop("word")
    keys = [shingle_key(F.col("words"), F.col("at"), n) for n in sizes]
    keyed = words.withColumn("key", F.explode(F.array(*keys)) if len(keys) > 1 else keys[0])
    # The words around a shingle that a passage can reach.
    first = F.greatest(F.col("at") - window_words, F.lit(0))
    around = F.slice("words", first + 1, 2 * window_words)
    seen = stored(keyed.join(known, "key", "left_semi").select("id", "text_key", "key", "at", first.alias("first"), around.alias("around")), "seen-shingles")

    times = seen.groupBy("key").count()
    # A passage with a shingle that no text holds is nowhere.
    rarest = shingles.join(times, "key", "left").groupBy("passage").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "place")).alias("rarest")).where("rarest.count > 0")
    prefix = stored(rarest.join(windows, "passage").select("passage", "window", "rarest.key", "rarest.place"), "passage-prefixes")
    start = F.col("at") - F.col("place")
    length = F.size("window")
    offset = start - F.col("first")
    same = ((offset >= 0) & (offset + length <= F.size("around"))
            & (F.slice("around", F.greatest(offset, F.lit(0)) + 1, length) == F.col("window")))
    return seen.join(prefix, "key").where(same).select("id", "text_key", "passage", start.alias("start"), (start + length).alias("end"))


def find_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                  item_text_col: str = "text", window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: id, text_key, n_words, n_hit (words inside a passage) and items (ids found, sorted as strings).

    An item shorter than a window is one passage; one without words is none.
    Rows that repeat an id are judged each by its own text.
    """
    windows, holders = passages(items, item_id_col, item_text_col, window_words)
    hits = stored(passage_hits(docs, windows, id_col, text_col, window_words, shingle_words), "passage-hits")
    none = F.struct(F.lit(0).alias("until"), F.lit(0).alias("n"))
    covered = F.aggregate("hits", none, lambda done, h: F.struct(
        F.greatest(done["until"], h["end"]).alias("until"),
        (done["n"] + F.greatest(h["end"] - F.greatest(done["until"], h["start"]), F.lit(0))).alias("n")), lambda done: done["n"])
    spans = hits.groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("hits"))
    found = hits.select("id", "text_key", "passage").distinct().join(holders, "passage").groupBy("id", "text_key").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    base = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(ANY_WORD)).cast("long").alias("n_words")).alias("b")
    spans = spans.select("id", "text_key", covered.alias("n_hit")).alias("s")
    base = base.join(spans, F.col("b.id").eqNullSafe(F.col("s.id")) & (F.col("b.text_key") == F.col("s.text_key")), "left")
    base = base.join(found.alias("f"), F.col("b.id").eqNullSafe(F.col("f.id")) & (F.col("b.text_key") == F.col("f.text_key")), "left")
    return base.select("b.id", "b.text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                       F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows without any benchmark passage, with all their columns."""
    windows, _ = passages(items, item_id_col, item_text_col, window_words)
    found = passage_hits(docs, windows, id_col, text_col, window_words, shingle_words).select("id", "text_key").distinct()
    return docs.join(found, docs[id_col].eqNullSafe(found.id) & (text_key(docs[text_col]) == found.text_key), "left_anti")


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_passages(read_documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
