"""Rank all documents for each of many queries by the words they share.

The documents are indexed once: each one's length and its different terms, as
64-bit hashes, with how often they occur.  A search folds a document's term
impacts into a sketch of fixed size, whose every coordinate keeps the largest
impact that hashes there.  One matrix product looks all queries up in the
sketches of many documents.  What it gives can only be too high, so documents
are scored exactly in descending order of it until no other can reach a
query's best ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.common import read_documents, text_groups
from roadwatch.session import stored
from roadwatch.sources.tables import read_table

RESULTS = 10
COORDINATES = 2048
# Documents, and terms in them, that are looked up at a time; queries in one pass over the index.
DOCUMENTS_AT_ONCE, TERMS_AT_ONCE = 2000, 1 << 20
QUERIES_AT_ONCE = 1000
# Documents of each query that are scored exactly before the next look at the bounds.
SCORED_AT_ONCE = 16
GROUP_BYTES = 1 << 20
# Covers the rounding of 32-bit sums.
SLACK = 1.001
NO_ID = np.iinfo(np.int64).max
# ASCII letters in lower case, digits and all bytes of other characters stay; the rest separates terms.
KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
INDEX = "id long, length long, terms array<long>, counts array<int>"


def count_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Length of each text; then how many different terms it has, and these with their counts, ascending."""
    split = [text.translate(KEPT).split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words = pa.array([word for words in split for word in words], pa.large_binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in words.dictionary.to_pylist()], np.uint64).view(np.int64)
    order = np.argsort(hashes)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    text = np.repeat(np.arange(len(texts)), lengths)
    pairs, counts = np.unique(text * max(1, len(order)) + rank[words.indices.to_numpy()], return_counts=True)
    text, term = np.divmod(pairs, max(1, len(order)))
    return lengths, np.bincount(text, minlength=len(texts)), hashes[order][term], counts


def index_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, length in terms, and the different terms with their counts."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, "text", GROUP_BYTES):
            lengths, different, terms, counts = count_terms(texts)
            ends = np.concatenate(([0], np.cumsum(different))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(values)) for values in (terms, counts.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(lengths), *lists], ["id", "length", "terms", "counts"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(work, INDEX)


class Queries:
    """Weighted terms of some queries, and the best documents found for them so far."""

    def __init__(self, rows: list[tuple[int, int, int]]):
        """``rows`` hold query, term and weight; no pair of query and term occurs twice."""
        query, term, weight = np.array(sorted(rows), np.int64).T
        self.names, query = np.unique(query, return_inverse=True)
        self.terms, self.term = np.unique(term, return_inverse=True)
        self.weight = weight
        self.begin = np.searchsorted(query, np.arange(len(self.names) + 1))
        self.lookup = np.zeros((COORDINATES, len(self.names)), np.float32)
        np.add.at(self.lookup, (term % COORDINATES, query), weight)
        # Query, score and document, best first; and the score that a document must reach.
        self.best = np.empty((0, 3), np.int64)
        self.least = np.ones(len(self.names), np.int64)

    def search(self, ids: np.ndarray, scale: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Take some documents into account.  ``scale`` is the part of a document's length in its impacts."""
        document = np.repeat(np.arange(len(ids)), np.diff(ends))
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * scale[document])
        sketch = np.zeros((len(ids), COORDINATES), np.float32)
        np.maximum.at(sketch, (document, terms % COORDINATES), impact.astype(np.float32))
        bounds = sketch @ self.lookup * SLACK
        order = np.argsort(-bounds, axis=0)
        place = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        asked = self.terms[place] == terms
        held, impact = (document * len(self.terms) + place)[asked], np.append(impact[asked], 0)
        for first in range(0, len(ids), SCORED_AT_ONCE):
            some = order[first:first + SCORED_AT_ONCE]
            row, query = np.nonzero(np.take_along_axis(bounds, some, 0) >= self.least)
            if not len(row):
                break
            found = some[row, query]
            sizes = self.begin[query + 1] - self.begin[query]
            starts = np.cumsum(sizes) - sizes
            part = np.repeat(self.begin[query] - starts, sizes) + np.arange(int(sizes.sum()))
            wanted = np.repeat(found, sizes) * len(self.terms) + self.term[part]
            at = np.searchsorted(held, wanted)
            at[np.append(held, -1)[at] != wanted] = len(held)
            score = np.add.reduceat(self.weight[part] * impact[at], starts)
            self.keep(np.column_stack((query, score, ids[found])))

    def keep(self, rows: np.ndarray) -> None:
        rows = np.concatenate((self.best, rows[rows[:, 1] > 0]))
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        begin = np.searchsorted(rows[:, 0], np.arange(len(self.names)))
        self.best = rows[np.arange(len(rows)) - begin[rows[:, 0]] < RESULTS]
        query, last, size = np.unique(self.best[::-1, 0], return_index=True, return_counts=True)
        full = size == RESULTS
        self.least[query[full]] = self.best[::-1][last[full], 1]


def search_index(index: DataFrame, rows: list[tuple[int, int, int]], documents: int, length: int) -> DataFrame:
    """Each task's best documents for the weighted query terms in ``rows``: query, score and id."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = Queries(rows)
        for batch in batches:
            ids = batch.column("id").fill_null(NO_ID).to_numpy()
            scale = 25 + 75 * batch.column("length").to_numpy() * documents // length
            offsets = batch.column("terms").offsets.to_numpy().astype(np.int64)
            terms, counts = [batch.column(c).values.to_numpy() for c in ("terms", "counts")]
            start = 0
            while start < len(ids):
                stop = int(np.searchsorted(offsets, offsets[start] + TERMS_AT_ONCE))
                stop = min(len(ids), start + DOCUMENTS_AT_ONCE, max(start + 1, stop))
                part = slice(offsets[start], offsets[stop])
                queries.search(ids[start:stop], scale[start:stop], offsets[start:stop + 1], terms[part], counts[part].astype(np.int64))
                start = stop
        query, score, found = queries.best.T
        yield pa.RecordBatch.from_arrays([pa.array(queries.names[query]), pa.array(score), pa.array(found, mask=found == NO_ID)], ["query", "score", "id"])

    return index.mapInArrow(work, "query long, score long, id long")


def best_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ten documents with the highest scores above 0 for every row of ``items``: item, rank, id and score.

    Equal scores go by ascending id, with rows without an id last.  Rows that
    repeat an id, and items that repeat one, count each.  Null texts hold no
    terms; an item without any finds nothing.  Terms are told apart by 64-bit
    hashes.  The index is read once for the queries' term frequencies, and once
    for each thousand items.
    """
    spark = docs.sparkSession
    index = stored(index_terms(docs, id_col, text_col), "search-index")
    numbered = stored(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).withColumn("query", F.monotonically_increasing_id()), "queries")
    asked = index_terms(numbered, "query").select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "counts")).alias("t"))
    asked = stored(asked.select("query", F.col("t.terms").alias("term"), F.col("t.counts").alias("n")), "query-terms")
    documents, length = index.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    found = index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("df"))
    rarity = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1)))
    weighted = stored(asked.join(found, "term").select("query", "term", (F.col("n") * rarity).alias("weight")).where("weight > 0"), "query-weights")
    results = spark.createDataFrame([], "query long, score long, id long")
    names = weighted.select("query").distinct().sort("query").toLocalIterator()
    for block in iter(lambda: [row.query for _, row in zip(range(QUERIES_AT_ONCE), names)], []):
        rows = weighted.where(F.col("query").between(block[0], block[-1])).collect()
        results = results.union(search_index(index, [tuple(row) for row in rows], documents, length))
    best = [F.desc("score"), F.asc_nulls_last("id")]
    # Each task brings ten rows for a query at most; the best of some tasks are chosen before those of all.
    results = results.withColumn("part", F.spark_partition_id() % 64)
    for group in (["query", "part"], ["query"]):
        results = results.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= RESULTS)
    return results.join(numbered, "query").select("item", "rank", "id", "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best matches among all documents for each benchmark item."""
    return best_matches(read_documents(spark, folder), read_table(spark, folder, "benchmark")).toDF("item_id", "rank", "doc_id", "score")
