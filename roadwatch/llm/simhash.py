"""Near-duplicate texts by 64-bit SimHash, with candidates pruned by the pigeonring principle.

Cut two fingerprints into a ring of m equal segments.  If they differ in at
most t bits, some segment starts a chain in which, for every length l, the
first l segments together differ in at most l * t / m bits.  So only pairs
with such a chain need the full comparison, and the chain's first segments,
whose budget is below one bit, must be equal, which makes them a join key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import join_counted, read_documents, text_groups
from roadwatch.operators.components import connected_components
from roadwatch.session import stored

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENTS = 16
# Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if
    it is set in over half of the hashes of all shingles, repeats included.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], SEED) for i, j in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())),
                         np.uint64, len(words) - last)
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[k:k + HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of id and fingerprint (long) for every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_groups(batches, "text"):
            prints = pa.array([simhash(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("id"), prints], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, "id long, fingerprint long")


def rotate(value: Column, bits: int) -> Column:
    """Turn a 64-bit value right, so that bit ``bits`` becomes the lowest."""
    return F.shiftrightunsigned(value, bits).bitwiseOR(F.shiftleft(value, BITS - bits)) if bits else value


def low_bits(n: int) -> Column:
    return F.lit((1 << n) - 1 if n < BITS else -1)


def chain_steps(segments: int, distance: int) -> list[tuple[int, int]]:
    """(bits, budget): after so many bits of a chain, the largest number of differing bits, where the budget rises."""
    width = BITS // segments
    budget = {length * distance // segments: length * width for length in range(1, segments + 1)}
    return [(bits, most) for most, bits in sorted(budget.items())]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Pairs of groups (a, b) that hold fingerprints at most ``distance`` bits apart.

    ``prints`` has the columns fingerprint and group; pairs inside a group
    are left out.  ``distance`` must be below ``segments``.
    """
    (equal, _), (wider, _), *_ = steps = chain_steps(segments, distance)
    # The chain's next stretch may differ in one bit, so one of its halves is equal too.
    half = (wider - equal) // 2
    halves = [(equal, half), (equal + half, wider - equal - half)]
    keys = []
    for start in range(0, BITS, BITS // segments):
        turned = rotate(F.col("fingerprint"), start)
        for k, (at, size) in enumerate(halves):
            part = F.shiftrightunsigned(turned, at).bitwiseAND(low_bits(size))
            exact = F.shiftleft(part, equal).bitwiseOR(turned.bitwiseAND(low_bits(equal)))
            keys.append(F.struct(F.lit(2 * start + k).alias("start"), exact.alias("key"), turned.alias("turned")))
    keyed = prints.select("group", F.explode(F.array(*keys)).alias("k")).select("group", "k.*")
    differing = F.col("x.turned").bitwiseXOR(F.col("y.turned"))
    chain = [F.bit_count(differing.bitwiseAND(low_bits(bits))) <= most for bits, most in steps[1:]]
    pair = ((F.col("x.start") == F.col("y.start")) & (F.col("x.key") == F.col("y.key"))
            & (F.col("x.group") < F.col("y.group")))
    near = reduce(lambda p, q: p & q, chain, pair) & (F.bit_count(differing) <= distance)
    # Spark takes the exploded rows to be as small as the table they come from, and would broadcast them.
    return keyed.alias("x").join(keyed.alias("y").hint("merge"), near).select(F.col("x.group").alias("a"), F.col("y.group").alias("b"))


def crowd_links(nodes: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (first, fingerprint) that tie fingerprints equal in all but ``distance`` neighbouring bits to the smallest of them.

    They link for certain, so a crowd of like texts needs no pairs.
    """
    width = max(distance, 1)
    rest = [F.struct(F.lit(at).alias("at"), F.col("fingerprint").bitwiseAND(~((1 << at + width) - (1 << at)) if at + width < BITS
                                                                           else (1 << at) - 1).alias("rest"))
            for at in range(0, BITS, width)]
    crowd = nodes.select("fingerprint", F.explode(F.array(*rest)).alias("crowd"))
    first = crowd.groupBy("crowd").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")).where("n > 1")
    # At most 2 ** width rows share a crowd, and all fingerprints have many: too many rows to broadcast.
    return crowd.join(first.hint("merge"), "crowd").select("first", "fingerprint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """One row of id, fingerprint and component for every row.

    ``component`` is the smallest id that can be reached over fingerprints at
    most ``distance`` bits apart.  Texts without words share fingerprint 0.
    Null ids are kept, and join a component without naming it unless all its
    ids are null.
    """
    found = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = found.groupBy("fingerprint").agg(F.min("id").alias("least_id"), F.count("*").alias("n"))
    grouped = connected_components(crowd_links(nodes, distance), "simhash-crowds")
    nodes = stored(nodes.join(grouped, nodes.fingerprint == grouped.node, "left").select(
        "fingerprint", "least_id", "n", F.coalesce("component", "fingerprint").alias("group")), "simhash-groups")
    merged = connected_components(near_links(nodes, distance, segments), "simhash-links")
    named = stored(nodes.join(merged, nodes.group == merged.node, "left").select(
        "fingerprint", "least_id", "n", F.coalesce("component", "group").alias("group")), "simhash-merged")
    # A group may hold a third of all fingerprints, and a fingerprint a third of all rows.
    names = stored(named.groupBy("group").agg(F.min("least_id").alias("component"), F.count("*").alias("n")), "simhash-components")
    named = stored(join_counted(named.select("group", "fingerprint", F.col("n").alias("times")), names, "group").select(
        "fingerprint", "component", F.col("times").alias("n")), "simhash-names")
    return join_counted(found, named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep one row of each group of near-duplicates, with all its columns.

    That is the row with the smallest id.  A row without an id stays only if
    its whole group has none; of rows that share the smallest id one stays.
    """
    row = "row_" + "_".join(docs.columns)  # no column has this name
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered, row, text_col, **options).select(F.col("id").alias(row), "component")
    first = F.min(F.struct(F.col("given").isNull().alias("unnamed"), "given", row)).alias("first")
    kept = groups.join(numbered.select(row, F.col(id_col).alias("given")), row).groupBy("component").agg(first)
    return numbered.join(kept.select(F.col(f"first.{row}").alias(row)), row, "left_semi").drop(row)


def run_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    found = near_duplicates(read_documents(spark, folder))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
