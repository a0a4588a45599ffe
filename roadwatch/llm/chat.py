"""Format conversations for training, with a loss mask aligned by character offsets.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three marks are
tokens of their own.  Inside roles and texts a backslash goes into every
``<|``, and one more where backslashes already stand between the two signs, so
no text can look like a mark and every text can be restored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
# A longer conversation is written in several sections, cut between turns.
SECTION_CHARS = 1 << 20
FORMATTED = ("conv_id long, section int, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
             "loss_mask array<boolean>")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(2)
def chat_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # offsets cover leading spaces too
    return tokenizer


def render(turns: list[tuple[str, str]], role: str = TRAINED_ROLE) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and where the texts of ``role`` stand in it."""
    parts, spans, at = [], [], 0
    for speaker, text in turns:
        head, body = f"{TURN}{escape(speaker)}{TEXT}", escape(text)
        if speaker == role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def mask_spans(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Mark the tokens that lie in a span, by binary search in the sorted token offsets."""
    mask = np.zeros(len(starts), bool)
    if spans:
        bounds = np.array(spans)
        for i, j in zip(np.searchsorted(ends, bounds[:, 0], "right"), np.searchsorted(starts, bounds[:, 1], "left")):
            mask[i:j] = True
    return mask


def format_conversations(turns: DataFrame, tokenizer_path: str, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Sections of formatted text with token ids, their character offsets and the loss mask.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in order of
    turn, then role and text; repeated rows are turns of their own.  Null
    roles and texts are empty; rows without a conv_id form one conversation.
    Most conversations are one section.  The sections of a conversation follow
    each other in one partition.
    """
    def section(conv: int | None, number: int, said: list[tuple[str, str]]) -> tuple:
        formatted, spans = render(said, trained_role)
        encoding = chat_tokenizer(tokenizer_path).encode(formatted, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int32).reshape(-1, 2).T
        return conv, number, formatted, encoding.ids, starts, ends, mask_spans(starts, ends, spans)

    def together(sections: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int32(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*sections), kinds)],
                                          [c.split()[0] for c in FORMATTED.split(", ")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, number, said, size, done, chars = None, 0, [], 0, [], 0
        for batch in batches:
            for conv, _, speaker, text in zip(*[c.to_pylist() for c in batch.columns]):
                if said and (conv != now or size > SECTION_CHARS):
                    done.append(section(now, number, said))
                    chars += size
                    number, said, size = (number + 1 if conv == now else 0), [], 0
                    if chars > SECTION_CHARS:
                        yield together(done)
                        done, chars = [], 0
                now = conv
                said.append((speaker or "", text or ""))
                size += len(text or "")
        if said:
            yield together([*done, section(now, number, said)])

    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"), F.col("role"), F.col("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(work, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted section."""
    pairs = [turn.removesuffix(END).split(TEXT) for turn in formatted.split(TURN)[1:]]
    return [(unescape(speaker), unescape(text)) for speaker, text in pairs]


def masked_texts(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The texts under the loss mask, one for each unbroken run of masked tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    return [unescape(formatted[starts[i]:ends[j - 1]]) for i, j in edges.reshape(-1, 2)]


def conversation_digests(sections: DataFrame) -> DataFrame:
    """What the formatted sections hold, read back: one row for each conversation.

    ``sections`` must come in the order that ``format_conversations`` gives.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now = None

        schema = pa.schema([(n, pa.string() if "sha" in n else pa.int64()) for n in names])
        done = []

        def close() -> None:
            conv, turns, said, chars, loss, length = now
            done.append(dict(zip(names, (conv, turns, said.hexdigest(), chars, loss.hexdigest(), length))))

        for batch in batches:
            for i in range(len(batch)):
                conv, number, formatted = [batch.column(c)[i].as_py() for c in range(3)]
                starts, ends, mask = [batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (4, 5, 6)]
                if number == 0:
                    if now:
                        close()
                    now = [conv, 0, sha256(), 0, sha256(), 0]
                for speaker, text in read_turns(formatted):
                    now[1] += 1
                    now[2].update(f"{speaker}\n{text}\n".encode())
                for text in masked_texts(formatted, starts, ends, mask):
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(formatted)
            yield pa.RecordBatch.from_pylist(done, schema)
            done.clear()
        if now:
            close()
            yield pa.RecordBatch.from_pylist(done, schema)

    return sections.mapInArrow(work, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
