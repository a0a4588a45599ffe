"""Byte-level BPE: texts to token ids and back.

Pieces are found without a regular expression.  Each character becomes a
transition function over eight states; functions compose associatively, so a
scan over blocks gives the state before every character, and with it the
piece boundaries, for millions of characters of many texts at once.  Each
piece is then looked up in a cache of merged pieces.  Byte offsets of the
tokens are kept, and decoding puts each token's bytes at its offset.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.common import read_documents, text_groups

RANKS_FILE = "byte_bpe_50k.tiktoken"

# What a character is to the scan.  A glue is a space that joins the piece after it.
END, GLUE, LAST_SPACE, SPACE, LETTER, SHORT, PAIR, NUMBER, APOSTROPHE, OTHER = range(10)
# What has been read: the next character starts a piece, or may join a glue, white space, letters and so on.
FRESH, GLUED, IN_SPACE, IN_LETTERS, IN_NUMBER, IN_OTHER, AFTER_APOSTROPHE, IN_PAIR = range(8)
STATES = 8
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Stands between texts; no character has this number.
BETWEEN = 0x110000

# Bytes of text that are scanned at a time; the scan's arrays take about fifty times as much memory.
SCAN_BYTES = 1 << 20
# Pieces remembered by one worker; beyond that it starts afresh.
CACHE_PIECES = 100_000


def step(state: int, kind: int) -> tuple[int, bool]:
    """The state after one more character, and whether that character starts a piece."""
    letters = kind in (LETTER, SHORT, PAIR)
    if state == IN_PAIR and letters:  # the second letter of 're, 've or 'll
        return FRESH, False
    if state == AFTER_APOSTROPHE and kind in (SHORT, PAIR):  # 's, 't, 'm, 'd, or the first letter of 're, 've, 'll
        return (FRESH if kind == SHORT else IN_PAIR), False
    if kind == END or kind == LAST_SPACE:
        return FRESH, True
    if kind == GLUE:
        return GLUED, True
    if kind == SPACE:
        return IN_SPACE, state != IN_SPACE
    if letters:
        return IN_LETTERS, state not in (GLUED, IN_LETTERS)
    if kind == NUMBER:
        return IN_NUMBER, state not in (GLUED, IN_NUMBER)
    joined = state in (GLUED, IN_OTHER, AFTER_APOSTROPHE)
    return (AFTER_APOSTROPHE if kind == APOSTROPHE and not joined else IN_OTHER), not joined


@lru_cache(1)
def tables() -> tuple[np.ndarray, ...]:
    """Kind of each character; all functions that kinds compose to; their products; each kind's function; piece starts."""
    kinds = np.full(BETWEEN + 1, OTHER, np.uint8)
    for i in range(BETWEEN):
        major = unicodedata.category(chr(i))[0]
        if major in "LN":
            kinds[i] = LETTER if major == "L" else NUMBER
    kinds[WHITE_SPACE] = SPACE
    kinds[ord("'")] = APOSTROPHE
    kinds[[ord(c) for c in "stmd"]] = SHORT
    kinds[BETWEEN] = END
    functions = [tuple(step(s, k)[0] for s in range(STATES)) for k in range(10)]
    # Equal functions share a number; number 0 leaves every state as it is.
    known = {f: i for i, f in enumerate(dict.fromkeys([tuple(range(STATES)), *functions]))}
    while True:
        more = {tuple(g[s] for s in f) for f in known for g in known} - known.keys()
        if not more:
            break
        for f in sorted(more):
            known[f] = len(known)
    products = np.array([[known[tuple(g[s] for s in f)] for g in known] for f in known], np.uint16)
    single = np.array([known[f] for f in functions], np.uint16)
    starts = np.array([[step(s, k)[1] for k in range(10)] for s in range(STATES)])
    return kinds, np.array(list(known), np.uint8), products, single, starts.ravel()


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Places in an array of code points, BETWEEN after each text, where a piece starts."""
    kinds, functions, products, single, starts = tables()
    kind = kinds[codes]
    after = np.concatenate((codes[1:], [BETWEEN]))
    gap = (kind == SPACE) & ~np.isin(kinds[after], (SPACE, END))
    kind[gap] = np.where(codes[gap] == 0x20, GLUE, LAST_SPACE)
    for first, second in ("re", "ve", "ll"):
        kind[(codes == ord(first)) & (after == ord(second))] = PAIR
    # Blocks lie side by side: one step of the scan advances them all by a character.
    length = max(64, int(len(codes) ** 0.5) // 4)
    blocks = -(-len(codes) // length)
    padded = np.zeros(blocks * length, np.uint8)
    padded[:len(kind)] = kind
    padded = np.ascontiguousarray(padded.reshape(blocks, length).T)
    width, product = len(functions), products.ravel()
    so_far = np.zeros((length, blocks), np.uint16)  # before each character; 0 changes nothing
    for i in range(1, length):
        so_far[i] = product[so_far[i - 1].astype(np.int32) * width + single[padded[i - 1]]]
    whole = product[so_far[-1].astype(np.int32) * width + single[padded[-1]]].tolist()
    state, begin = FRESH, []
    for f in whole:
        begin.append(state)
        state = int(functions[f, state])
    states = functions[so_far, np.array(begin)]
    return np.flatnonzero(starts[states.astype(np.int32) * 10 + padded].T.ravel()[:len(codes)])


class Vocabulary:
    """Token bytes by rank, and a cache of each piece's merged ids as packed 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merge = tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        by_id = sorted(ranks.items(), key=lambda x: x[1])
        self.lengths = np.zeros(by_id[-1][1] + 1, np.int64)
        self.lengths[[i for _, i in by_id]] = [len(token) for token, _ in by_id]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(token for token, _ in by_id), np.uint8)
        self.cache: dict[str, bytes] = {}

    def packed(self, piece: str) -> bytes:
        found = self.cache.get(piece)
        if found is None:
            if len(self.cache) >= CACHE_PIECES:
                self.cache.clear()
            found = self.cache[piece] = np.array(self.merge(piece), np.int32).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        line = "".join([t + "\0" for t in texts])
        codes = np.frombuffer(line.encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        codes[ends] = BETWEEN
        starts = piece_starts(codes)
        cuts = np.searchsorted(starts, ends).tolist()
        begins = starts.tolist()
        stops = [*begins[1:], len(line)]
        packed, first, found = self.packed, 0, []
        for cut in cuts:
            found.append(np.frombuffer(b"".join([packed(line[i:j]) for i, j in zip(begins[first:cut], stops[first:cut])]), np.int32))
            first = cut + 1
        return found

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """Each token's bytes at its offset."""
        lengths = self.lengths[ids]
        source = np.repeat(self.begins[ids] - offsets, lengths) + np.arange(int(lengths.sum()))
        return self.bytes[source].tobytes()


@lru_cache(2)
def vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).astype(np.int32)))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, token_ids, and offsets (each token's first byte in the UTF-8 text).

    Special-token strings are ordinary text.  Null and empty texts give no
    tokens.  ``ranks_path`` must name the same file on every executor.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_path)
        for rows, texts in text_groups(batches, "text", SCAN_BYTES):
            ids = words.encode([t.decode() for t in texts])
            offsets = [np.cumsum(n) - n for n in (words.lengths[i] for i in ids)]
            yield pa.RecordBatch.from_arrays([rows.column("id"), lists(ids), lists(offsets)], ["id", "token_ids", "offsets"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, offsets array<int>")


def decode_tokens(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """The rows of ``encode_texts`` with the decoded bytes in a further column, ``decoded``."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(ranks_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                pairs = zip(*[[np.asarray(x.values) for x in rows.column(c)] for c in ("token_ids", "offsets")])
                decoded = pa.array([words.decode(ids, offsets) for ids, offsets in pairs], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded], [*rows.schema.names, "decoded"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(work, f"{kinds}, decoded binary")


def run_byte_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    tokens = decode_tokens(encode_texts(read_documents(spark, folder), path), path)
    return tokens.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
