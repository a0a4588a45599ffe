"""Word BPE, repeated passages and ranked search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm import bpe_automaton, ranked_search, repeats, spans, warc

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# Null, empty, blank, repeated rows, other scripts, marks that combine, and a text without a space.
TEXTS = [None, "", " \n\t ", "One two, TWO one!", "One two, TWO one!", "É'S don't  x y 12½ 漢字😀 é İx", "ab" * 20_000, "aaa aaaa aaaaa"]
SCHEMA = "doc_id long, text string, terms string, query string, runs string, rank int"


def documents(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "t", "q", "r", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.skipif(not FOLDER, reason="needs the tokenizer files")
def test_word_bpe_equals_the_library(spark):
    path = os.path.join(FOLDER, bpe_automaton.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    rows = bpe_automaton.decode_words(bpe_automaton.encode_words(documents(spark, TEXTS), path), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("letters", ["a", "ab", "abc"])
def test_automaton_accepts_what_merging_gives(letters):
    rng = random.Random(len(letters))
    for _ in range(60):
        tokens, merges = list(letters) + [c + bpe_automaton.WORD_END for c in letters], []
        for _ in range(12):
            pair = rng.choice([t for t in tokens if not t.endswith(bpe_automaton.WORD_END)]), rng.choice(tokens)
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        automaton = bpe_automaton.MergeAutomaton({t: i for i, t in enumerate(tokens)}, merges)
        for _ in range(40):
            word = rng.choices(letters, k=rng.randint(1, 12))
            merged = [*word[:-1], word[-1] + bpe_automaton.WORD_END]
            for a, b in merges:
                i = 0
                while i < len(merged) - 1:
                    if (merged[i], merged[i + 1]) == (a, b):
                        merged[i:i + 2] = [a + b]
                    i += 1
            assert [tokens[i] for i in automaton.encode("".join(word) + bpe_automaton.END)] == merged


def plain_runs(words):
    """Runs by their definition: try every start and period."""
    found = []
    for start in range(len(words)):
        for period in range(1, min(len(words) // 4, len(words) - start) + 1):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            starts = start == 0 or words[start - 1] != words[start + period - 1]
            smaller = any(all(words[i] == words[i + p] for i in range(start, end - p)) for p in range(1, period))
            if starts and not smaller and end - start >= max(6, 4 * period):
                found.append((start, end - start, period))
    return found


def test_runs_match_their_definition(spark):
    rng = random.Random(5)
    texts = [*TEXTS, "a " * 5000]
    for _ in range(200):
        passage = rng.choices("abc", k=rng.randint(1, 6))
        texts.append("\n".join([*rng.choices("abc", k=rng.randint(0, 5)), *(passage * 7)[:rng.randint(0, 40)], *rng.choices("ab", k=rng.randint(0, 9))]))
    for row in repeats.collapse_repeats(documents(spark, texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id] or "")
        runs = [(0, 5000, 1)] if len(words) == 5000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def plain_search(texts, items):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [Counter(terms(t)) for t in texts]
    n, total, df = sum(map(bool, docs)), sum(sum(d.values()) for d in docs), Counter(t for d in docs for t in d)
    for item, text in items:
        scores = [sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * (25 + 75 * sum(d.values()) * n // total)))
                      for t in terms(text)) for d in docs]
        best = sorted((-score, i) for i, score in enumerate(scores) if score > 0)[:10]
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


def test_search_equals_scoring_everything(spark):
    rng = random.Random(7)
    words = [f"{a}{b}" for a in "aBcdé" for b in "xyz12"]
    texts = [*TEXTS, *[" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]] + ["same words here"] * 30
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(25)] + [(90, "same, same WORDS"), (91, None), (92, "absent"), (None, "ax bx")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((tuple(r) for r in ranked_search.best_matches(documents(spark, texts), asked).collect()), key=str)
    assert got == sorted(plain_search(texts, items), key=str)


def test_search_in_blocks_of_queries(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 2)
    asked = spark.createDataFrame([(i, "one two") for i in range(5)], "item_id long, text string")
    got = ranked_search.best_matches(documents(spark, TEXTS), asked).collect()
    assert sorted((r.item, r.rank, r.id) for r in got) == [(i, k + 1, 3 + k) for i in range(5) for k in range(2)]


def test_empty_tables(spark):
    none = documents(spark, TEXTS).limit(0)
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert repeats.collapse_repeats(none).count() == 0
    assert ranked_search.best_matches(none, asked).count() == 0
    assert ranked_search.best_matches(documents(spark, TEXTS), asked.limit(0)).count() == 0
    if FOLDER:
        assert bpe_automaton.encode_words(none, os.path.join(FOLDER, bpe_automaton.TOKENIZER_FILE)).count() == 0


def test_spans_and_marks_of_many_matches(spark):
    rng = random.Random(1)
    texts = ["", *["".join(rng.choices("é1 2a😀", k=rng.choice([5, 50, 3000]))) for _ in range(60)]]
    found = F.coalesce(spans.find_spans(F.col("text"), "hex", "[0-9]+"), F.array())
    rows = documents(spark, texts).withColumn("found", found).select("text", "found", spans.replace_spans(F.col("text"), F.col("found"), "X").alias("clean"))
    for row in rows.collect():
        assert [(s.start, s.end, s.value) for s in row.found] == [(*m.span(), m[0]) for m in re.finditer("[0-9]+", row.text)]
        assert row.clean == re.sub("[0-9]+", "[X HEX]", row.text)


def test_archives_take_any_id(spark, tmp_path):
    ids = [-2**63, -1, 0, 2**63 - 1]
    warc.write_archives(spark.createDataFrame([(i, "http://a.example/", str(i)) for i in ids], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert sorted(r.id for r in warc.capture_history(spark, str(tmp_path / "warc")).collect()) == ids
