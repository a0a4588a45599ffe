"""Find passages that a text repeats right after one another, and keep one copy of each.

A run is a stretch of words with a period: words that far apart are equal.
The dictionary of basic factors names, for each power of two, every stretch of
that many words by its content; each name is a pair of names one level below.
Occurrences of one name that lie within twice its length are evenly spaced,
and the distance to the next one is the period of the run around them.  So
each level finds the runs whose period is at most its length and more than
half of it, and no run is found twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.common import text_groups

MIN_WORDS = 6
MIN_COPIES = 4
GROUP_BYTES = 1 << 20
RUN = "struct<start:long,length:long,period:long>"


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period.

    ``words`` are numbers.  Several texts may follow each other if no two of
    them share a number.
    """
    size = len(words)
    found = [np.empty((0, 3), np.int64)]
    name = np.full(size + 1, -1, np.int64)
    at, key, length = np.arange(size), words, 1
    while len(at):
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        again = key[1:] == key[:-1]  # the next row is the next place with the same name
        step = np.diff(at)
        near = again & (step <= length) & (2 * step > length)
        begin, period = at[:-1][near], step[near]
        order = np.argsort(begin, kind="stable")
        begin, period = begin[order], period[order]
        breaks = np.flatnonzero((np.diff(begin) != 1) | (np.diff(period) != 0)) + 1
        if len(begin):
            first, last = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(begin)])) - 1
            found.append(np.column_stack((begin[first], begin[last] - begin[first] + length + period[first], period[first])))
        # A name that occurs once has no use at the next level.
        repeated = np.concatenate((again, [False])) | np.concatenate(([False], again))
        number = np.concatenate(([0], np.cumsum(~again)))[repeated]
        at = at[repeated]
        name[:] = -1
        name[at] = number
        second = name[np.minimum(at + length, size)]
        at, key = at[second >= 0], (number * size + second)[second >= 0]
        length *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(MIN_WORDS, MIN_COPIES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Each text's runs, and its words without those that repeat the start of a run."""
    split = [text.split() for text in texts]
    counts = [len(words) for words in split]
    words = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode()
    text = np.repeat(np.arange(len(texts)), counts)
    runs = find_runs(text * max(1, len(words.dictionary)) + words.indices.to_numpy().astype(np.int64))
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change) == 0
    begins = np.cumsum([0, *counts])
    cuts = np.searchsorted(runs[:, 0], begins)
    for i, own in enumerate(split):
        found = runs[cuts[i]:cuts[i + 1]] - [begins[i], 0, 0]
        yield found, b" ".join([w for w, keep in zip(own, kept[begins[i]:begins[i + 1]].tolist()) if keep] if len(found) else own)


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, runs (start, length and period in words) and text.

    Words are separated by ASCII white space.  The new text has single spaces
    between them and keeps the first period of each run.  A null, empty or
    blank text has no runs and an empty text; rows that repeat an id are
    treated each.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, "text", GROUP_BYTES):
            runs, kept = zip(*collapse(texts))
            values = np.concatenate(runs)
            items = pa.StructArray.from_arrays([pa.array(values[:, i].copy()) for i in range(3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, runs)]).astype(np.int32), items)
            yield pa.RecordBatch.from_arrays([rows.column("id"), lists, pa.array(kept, pa.binary()).cast(pa.string())], ["id", "runs", "text"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{RUN}>, text string")


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and digests of all runs and of the collapsed text."""
    found = collapse_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
