"""Encode texts by looking up each different word once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of words and ids that one worker remembers in each of two halves.
REMEMBERED_BYTES = 4 << 20
# New words encoded by one call.
WORDS_AT_ONCE = 4096


class WordTable:
    """Packed ids (32 bits each) of words between ASCII white space.

    ``encode_words`` gives the ids of a list of words.  When the first half of
    the memory is full it replaces the second, which words in use have left by
    then.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]):
        self.encode_words = encode_words
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def remember(self, word: str, ids: bytes) -> bytes:
        if self.size > REMEMBERED_BYTES:
            self.older, self.recent, self.size = self.recent, {}, 0
        self.recent[word] = ids
        self.size += len(word) + len(ids)
        return ids

    def recall(self, word: str) -> bytes | None:
        found = self.recent.get(word)
        if found is None and word in self.older:
            found = self.remember(word, self.older[word])
        return found

    def look_up(self, words: list[str]) -> list[bytes]:
        found = [self.recall(word) for word in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        for first in range(0, len(new), WORDS_AT_ONCE):
            some = new[first:first + WORDS_AT_ONCE]
            for i, ids in zip(some, self.encode_words([words[i] for i in some])):
                found[i] = self.remember(words[i], ids)
        return found

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text, as 32-bit integers."""
        split = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        words = split.values.dictionary_encode()
        known = self.look_up(words.dictionary.to_pylist())
        lengths = np.array([len(ids) // 4 for ids in known], np.int64)
        begins = np.cumsum(lengths) - lengths
        which = words.indices.to_numpy()
        counts = lengths[which]
        ends = np.concatenate(([0], np.cumsum(counts)))
        source = np.repeat(begins[which] - ends[:-1], counts) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(known), "<u4")[source]
        cuts = ends[split.offsets.to_numpy()].tolist()
        return [ids[i:j] for i, j in zip(cuts, cuts[1:])]
