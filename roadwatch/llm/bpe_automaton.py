"""BPE encoding by an automaton over tokens.

The automaton accepts exactly the token sequences that merging would give.  It
starts with one arc for each single character.  Each merge of ``a`` and ``b``
adds a gadget: the state after ``a`` loses its arc ``b``; an arc ``ab`` runs
beside every arc ``a``; and it ends in a copy of the state after ``b``.  As one
gadget differs from what came before in a single arc, states are kept as the
list of gadgets.  An arc is resolved through them once and then stands in the
transition table.

A word has one path through the automaton.  Its arcs are its tokens, and their
labels are what decoding emits.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.common import read_documents, text_groups
from roadwatch.llm.word_table import WordTable

TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Stands for the end of a word while matching; no symbol of the model is white space.
END = "\n"
GROUP_BYTES = 3 << 20
# Arcs in one worker's transition table; beyond that it starts afresh.
TABLE_ARCS = 300_000
# Pieces that one worker remembers; words differ in capitals and punctuation more than in their pieces.
KNOWN_PIECES = 150_000
# The symbol that stands for each byte: itself where it is printable, else the next free one after the bytes.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOLS = {b: chr(b) for b in PRINTABLE}
SYMBOLS |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in SYMBOLS)}
LATIN_END = "\u0250"
# ASCII punctuation without the apostrophe, which may belong to letters.
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'


class MergeAutomaton:
    """``vocabulary`` gives each token's id, ``merges`` the joined pairs in order of rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values()) + 1
        # Per token: the number of the gadget that made it (0: a single character) and its two parts.
        self.born, self.left, self.right = [0] * size, [0] * size, [0] * size
        self.lost: dict[tuple[int, int], int] = {}
        self.table: dict[int, bool] = {}
        unused: set[int] = set()
        for number, (a, b) in enumerate(merges, 1):
            parts, joined = (vocabulary[a], vocabulary[b]), vocabulary[a + b]
            self.born[joined], self.left[joined], self.right[joined] = number, *parts
            if unused.isdisjoint(parts) and self.has_arc(*parts, number):
                self.lost[parts] = number
            else:
                unused.add(joined)  # the parts never meet, so no arc gets this label
        # For every beginning of a token, the longest token that it holds; and for every token the next shorter one.
        self.match: dict[str, int] = {}
        self.length, self.shorter = [0] * size, [-1] * size
        ids = {token.removesuffix(WORD_END) + END if token.endswith(WORD_END) else token: i for token, i in vocabulary.items() if i not in unused}
        for token in sorted(ids, key=len):
            held = -1
            for end in range(1, len(token)):
                held = self.match.setdefault(token[:end], held)
            i = self.match[token] = ids[token]
            self.length[i], self.shorter[i] = len(token), held

    def has_arc(self, token: int, following: int, before: int) -> bool:
        """Whether ``following`` leaves the state after ``token`` when the gadgets below number ``before`` are in place."""
        while True:
            if self.lost.get((token, following), before) < before:
                return False
            made, added = self.born[token], self.born[following]
            if made > added:  # a copy of the state after the right part, before that gadget took its arc
                token, before = self.right[token], made
            elif added:  # runs beside its left part, after that gadget took its arc
                following, before = self.left[following], added + 1
            else:
                return True

    def resolve(self, token: int, following: int) -> bool:
        """Resolve an arc and enter it in the transition table."""
        if len(self.table) >= TABLE_ARCS:
            self.table.clear()
        found = self.table[token << 32 | following] = self.has_arc(token, following, len(self.born) + 1)
        return found

    def longest(self, text: str, at: int) -> int:
        """The longest token at a place of a text that ends with a space, -1 if none."""
        match, end = self.match.get, at + 3  # most words have tokens of three symbols and more
        token = match(text[at:end])
        if token is None:
            token = match(text[at:at + 2])
            return match(text[at:at + 1], -1) if token is None else token
        while True:
            end += 1
            found = match(text[at:end])
            if found is None:
                return token
            token = found

    def encode(self, word: str) -> list[int]:
        """The arcs of the word's path; the word is in symbols and ends with ``END``.

        Longer arcs are tried first.  A place from which the end was not
        reached is not tried again: only one path leads to it.
        """
        length, shorter, table, size = self.length, self.shorter, self.table, len(word)
        token = self.match.get(word, -1)
        if token >= 0 and length[token] == size:
            return [token]
        text, path, dead, at = word + " ", [], set(), 0
        token = self.longest(text, 0)
        while at < size:
            while token >= 0:
                end = at + length[token]
                if end not in dead:
                    allowed = not path or table.get(path[-1] << 32 | token)
                    if allowed or (allowed is None and self.resolve(path[-1], token)):
                        break
                token = shorter[token]
            if token >= 0:
                path.append(token)
                at = end
                token = self.longest(text, at)
            elif path:
                dead.add(at)
                token = path.pop()
                at -= length[token]
                token = shorter[token]
            else:
                raise ValueError(f"no tokens for {word!r}")
        return path


class WordCoder:
    """Splits words as the tokenizer file says and encodes the pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.automaton = MergeAutomaton(model["vocab"], [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        tokenizer = Tokenizer.from_file(path)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.piece_ids = lru_cache(KNOWN_PIECES)(lambda piece: np.array(self.automaton.encode(piece + END), "<u4").tobytes())
        self.table = WordTable(lambda words: [self.word_ids(word) for word in words])
        labels = {i: token.encode() + b" " for token, i in model["vocab"].items()}
        self.lengths = np.array([len(labels.get(i, b"")) for i in range(max(labels) + 1)], np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.labels = np.frombuffer(b"".join(labels[i] for i in sorted(labels)), np.uint8)

    def pieces(self, word: str) -> list[str]:
        """The word's pieces in symbols.  Letters with closing punctuation need no rules."""
        start = word.rstrip(PUNCTUATION)
        letters = start.lower()
        if letters.isalpha() and (letters.isascii() or max(letters) < LATIN_END):
            symbols = letters if letters.isascii() else "".join([SYMBOLS[b] for b in letters.encode()])
            return [symbols, word[len(start):]] if len(start) < len(word) else [symbols]
        return [piece for piece, _ in self.split(self.normalize(word))]

    def word_ids(self, word: str) -> bytes:
        return b"".join([self.piece_ids(piece) for piece in self.pieces(word)])

    def decode(self, ids: np.ndarray) -> bytes:
        """The labels of the tokens, with a space between them."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        source = np.repeat(self.begins[ids] - ends + lengths, lengths) + np.arange(int(lengths.sum()))
        return self.labels[source[:-1]].tobytes()


@lru_cache(2)
def word_coder(path: str) -> WordCoder:
    return WordCoder(path)


def encode_words(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id and token_ids.

    Strings of special tokens are ordinary text.  Null and empty texts give no
    tokens; rows that repeat an id are encoded each.  ``tokenizer_path`` must
    name the same file on every executor.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer_path)
        for rows, texts in text_groups(batches, "text", GROUP_BYTES):
            ids = coder.table.encode(texts)
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).view(np.int32)))
            yield pa.RecordBatch.from_arrays([rows.column("id"), lists], ["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(work, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")


def decode_words(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """The rows of ``encode_words`` with the decoded text in a further column, ``decoded``.

    The vocabulary has no decoder of its own, so tokens stay apart and keep
    their word-end marks.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = batch.slice(at, 256)
                decoded = pa.array([coder.decode(np.asarray(ids.values)) for ids in rows.column("token_ids")], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, decoded.cast(pa.string())], [*rows.schema.names, "decoded"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(work, f"{kinds}, decoded string")


def run_word_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokens = decode_words(encode_words(read_documents(spark, folder), path), path)
    return tokens.select(F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
