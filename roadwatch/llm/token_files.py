"""Token ids of a corpus as compact binary files in document order.

A file starts with ``TOKS``, the version, the number of documents and the
file's partition and place in it.  A table follows: each document's id, token
count and the offset of its first 64-bit word; then come the words, packed by
Simple-8b.  Every document starts a new word, so each can be read by itself.
A line feed ends the file.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.blob_files import read_blobs, write_blobs
from roadwatch.llm.common import read_documents, text_groups
from roadwatch.llm.simple8b import pack, unpack
from roadwatch.session import scratch_path, stored

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAGIC, VERSION = 0x534B4F54, 1  # "TOKS"
HEAD = np.dtype([("magic", "<u4"), ("version", "<u4"), ("documents", "<i8"), ("part", "<i8"), ("place", "<i8")])
ENTRY = np.dtype([("id", "<i8"), ("tokens", "<i8"), ("word", "<i8")])
NO_ID = np.iinfo(np.int64).min
# Packed bytes after which a file is closed, and words remembered by one worker.
FILE_BYTES = 16 << 20
CACHE_WORDS = 120_000
# Text worked on at a time, and words that the library encodes in one call.
GROUP_BYTES, WORDS_IN_CALL = 3 << 20, 2048
# Packed words that are read at a time.
WORDS_AT_ONCE = 1 << 18


# ASCII punctuation, which the tokenizer cuts off a word; an apostrophe may stay with letters.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
# The character that stands for each byte inside the model: itself where it is printable, else the next free one.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: chr(b) for b in PRINTABLE}
BYTE_CHARS |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in BYTE_CHARS)}


class WordEncoder:
    """Encodes texts word by word.

    The tokenizer never joins characters across ASCII white space, so each
    different word needs encoding only once.  A word of Latin letters with
    closing punctuation goes straight to the model as those two pieces; all
    others take the tokenizer's full path.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        # Packed ids by word.  When the first is full it replaces the second, which words in use have left by then.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def remember(self, word: str, ids: bytes) -> bytes:
        if len(self.recent) >= CACHE_WORDS:
            self.older, self.recent = self.recent, {}
        self.recent[word] = ids
        return ids

    def recall(self, word: str) -> bytes | None:
        found = self.recent.get(word)
        if found is None and word in self.older:
            found = self.remember(word, self.older[word])
        return found

    def piece_ids(self, piece: str) -> bytes:
        """The ids of lower-case letters or of punctuation, which the tokenizer leaves in one piece."""
        found = self.recall(piece)
        if found is None:
            tokens = self.tokenize(piece if piece.isascii() else "".join([BYTE_CHARS[b] for b in piece.encode()]))
            found = self.remember(piece, array("I", [t.id for t in tokens]).tobytes())
        return found

    def word_ids(self, words: list[str]) -> list[bytes]:
        found: list[bytes | None] = []
        for word in words:
            start = word.rstrip(PUNCTUATION)
            letters = start.lower()
            if letters.isalpha() and (letters.isascii() or max(letters) < "\u0250"):
                ids = self.piece_ids(letters)
                found.append(ids if len(start) == len(word) else ids + self.piece_ids(word[len(start):]))
            else:
                found.append(self.recall(word))
        rest = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(rest), WORDS_IN_CALL):
            some = rest[first:first + WORDS_IN_CALL]
            encoded = self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)
            for i, tokens in zip(some, encoded):
                found[i] = self.remember(words[i], array("I", tokens.ids).tobytes())
        return found

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.large_string()))
        words = split.values.dictionary_encode()
        known = self.word_ids(words.dictionary.to_pylist())
        lengths = np.array([len(ids) // 4 for ids in known], np.int64)
        begins = np.cumsum(lengths) - lengths
        which = words.indices.to_numpy()
        counts = lengths[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat(begins[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[source]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]


@lru_cache(2)
def encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    return WordEncoder(path)


def packed_tokens(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str, end_id: int) -> DataFrame:
    """id, tokens (their number) and words (packed ids with the end id last) for every row."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_path)
        for rows, texts in text_groups(batches, "text", GROUP_BYTES):
            ids = [np.append(i, end_id).astype(np.uint64) for i in words.encode(texts)]
            packed = [p.tobytes() for p in pack(ids)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([len(i) for i in ids], pa.int64()), pa.array(packed, pa.binary())],
                ["id", "tokens", "words"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, "id long, tokens long, words binary")


def build_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather sorted documents into files of bounded size."""
    part, place, entries, bodies, size = TaskContext.get().partitionId(), 0, [], [], 0

    def close() -> pa.RecordBatch:
        head = np.array([(MAGIC, VERSION, len(entries), part, place)], HEAD)
        content = b"".join([head.tobytes(), np.array(entries, ENTRY).tobytes(), *bodies])
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    for batch in batches:
        for row_id, tokens, words in zip(*[c.to_pylist() for c in batch.columns]):
            if bodies and size + len(words) > FILE_BYTES:
                yield close()
                place, entries, bodies, size = place + 1, [], [], 0
            entries.append((NO_ID if row_id is None else row_id, tokens, size // 8))
            bodies.append(words)
            size += len(words)
    if bodies:
        yield close()


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Write every row's ids, in ascending order of ``id_col``, to a new folder.

    Rows without an id come first; rows that repeat an id follow each other.
    Null and empty texts hold only the end id.  The smallest 64-bit number is
    not a valid id.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The ranges come from the ids alone: sorting by range would encode every text once more to find them.
    bounds = docs.select(F.col(id_col).cast("double").alias("id")).approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)
    tokens = packed_tokens(docs, tokenizer_path, id_col, text_col, end_id)
    place = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]).cast("array<double>"), lambda b: b <= F.coalesce("id", F.lit(NO_ID)).cast("double")))
    tokens = tokens.repartitionById(parts, place).sortWithinPartitions("id", "tokens", "words")
    write_blobs(tokens.mapInArrow(build_files, "content binary"), path)


def parse_file(content: bytes) -> Iterator[tuple[int, int, int | None, int, np.ndarray]]:
    """Partition, place, document id, first token's place in the file and ids of each document."""
    head = np.frombuffer(content, HEAD, 1)[0]
    if head["magic"] != MAGIC or head["version"] != VERSION:
        raise ValueError("not a token file")
    entries = np.frombuffer(content, ENTRY, int(head["documents"]), HEAD.itemsize)
    words = np.frombuffer(content, "<u8", (len(content) - 1 - HEAD.itemsize - entries.nbytes) // 8, HEAD.itemsize + entries.nbytes)
    stops = np.append(entries["word"][1:], len(words))
    start = first = 0
    while first < len(entries):
        # As many documents at once as fill some words, one at least.
        last = max(first + 1, int(np.searchsorted(stops, entries["word"][first] + WORDS_AT_ONCE)))
        numbers = unpack(words[entries["word"][first]:stops[last - 1]]).astype("<u4")
        at = 0
        for row_id, tokens, _ in entries[first:last].tolist():
            yield int(head["part"]), int(head["place"]), None if row_id == NO_ID else row_id, start, numbers[at:at + tokens]
            at, start = at + tokens, start + tokens
        first = last


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: each document's id, start (tokens before it), tokens, and the CRC-32 of its ids."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "place", "id", "at", "tokens", "crc32"]
        for batch in batches:
            for content in batch.column("content"):
                rows = [(part, place, row_id, at, len(ids), zlib.crc32(ids.tobytes()))
                        for part, place, row_id, at, ids in parse_file(content.as_buffer())]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    found = stored(read_blobs(spark, path).select("content").mapInArrow(
        work, "part long, place long, id long, at long, tokens long, crc32 long"), "token-index")
    # One row for each file, so the running sum stays small.
    files = found.groupBy("part", "place").agg(F.sum("tokens").alias("in_file"))
    before = F.sum("in_file").over(Window.orderBy("part", "place")) - F.col("in_file")
    return found.join(files.select("part", "place", before.alias("before")), ["part", "place"]).select(
        "id", (F.col("before") + F.col("at")).alias("start"), "tokens", "crc32")


def run_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' ids to token files, and list them as read back from there."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_file_index(spark, path).toDF("doc_id", "start", "n_tokens", "ids_crc32")
