"""Text operators against plain versions that try every possibility, on small random tables."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import decontaminate, personal_data, simhash, url_filter
from roadwatch.llm.common import join_counted


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_passages(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        known = plain_words(passage)
        for i in range(max(1, len(known) - window + 1) if known else 0):
            part = known[i:i + window]
            for at in range(len(words) - len(part) + 1):
                if words[at:at + len(part)] == part:
                    hit |= set(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("window, shingle", [(10, 5), (4, 3), (3, 5)])
def test_passages_in_random_texts(spark, window, shingle):
    # Texts over three words, so that passages overlap and repeat.
    draw = random.Random(window)
    text = lambda longest: " ".join(draw.choice(["a", "B", "é9"]) for _ in range(draw.randrange(longest)))
    items = [(i, text(14)) for i in range(12)] + [(12, None), (13, "b a"), (13, "b a"), (14, "?!")]
    docs = [(i, text(60)) for i in range(40)] + [(40, None), (None, "a b"), (0, "a, b; a"), (0, "a, b; a")]
    got = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string"), window_words=window, shingle_words=shingle)
    rows = sorted(((r.id is None, r.id or 0), r.n_words, r.n_hit, r["items"]) for r in got.collect())
    assert rows == sorted(((i is None, i or 0), *plain_passages(t, items, window)) for i, t in docs)


def test_passages_with_an_empty_side(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert [(r.n_hit, r["items"]) for r in decontaminate.find_passages(docs, items.limit(0)).collect()] == [(0, [])]
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 1


def plain_verdict(url, rules):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    *_, rule, verdict = max(fits, default=(0, 0, None, "allow"))
    return host, path, rule, verdict


@pytest.mark.parametrize("part_keys", [1000, 7])
def test_url_rules_on_random_urls(spark, part_keys):
    draw = random.Random(5)
    host = lambda: ".".join(draw.choice("abc") for _ in range(draw.randrange(1, 4)))
    path = lambda: "/" + "".join(draw.choice("xy") + "/" for _ in range(draw.randrange(3)))
    rules = {(host(), path()): draw.choice(["allow", "block"]) for _ in range(60)}
    rules = [(*place, verdict) for place, verdict in rules.items()]
    urls = [f"http://{host()}{path()}{draw.choice(['', 'x', '?q=/x/', '#/y/'])}" for _ in range(150)]
    urls += [None, "", "a.b/x/", "http://", "HTTP://A.b", "http://a.b?x", "http://a/" + "x/" * 5000, urls[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = url_filter.filter_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), part_keys=part_keys)
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: plain_verdict(u, rules) for i, u in enumerate(urls)}


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    names = rows.groupBy("k").agg(F.count("*").alias("n")).withColumn("name", F.col("k") * 2)
    got = join_counted(rows, names, "k")
    assert got.columns == ["k", "id", "name"]
    assert got.count() == 6000 and got.where("name != k * 2").count() == 0


def joins(frame):
    return re.findall(r"\w+Join", frame._jdf.queryExecution().executedPlan().toString())


def test_rare_keys_are_shuffled(spark):
    names = spark.range(5000).select(F.col("id").alias("k"), F.lit(1).alias("n"))
    assert "SortMergeJoin" in joins(join_counted(names.select("k"), names, "k"))


def test_exploded_fingerprints_are_not_broadcast(spark):
    nodes = spark.range(1000).select((F.col("id") * 16).alias("fingerprint"), F.col("id").alias("group"))
    for links in (simhash.crowd_links(nodes), simhash.near_links(nodes)):
        assert set(joins(links)) == {"SortMergeJoin"}


def test_number_trees_learn_from_every_example(spark):
    rows = spark.range(30000).select(
        "id", F.lit("x").alias("span"), (F.col("id") % 2 == 0).alias("base"), (F.col("id") % 2 == 1).alias("broken"),
        *[(F.col("id") if name == "n_digits" else F.lit(1)).cast("double").alias(name) for name in personal_data.FEATURES])
    examples = personal_data.training_examples(rows.union(rows)).where("origin = 'corpus'")
    assert examples.select("n_digits").distinct().count() == 30000
    assert {r.label: round(r.total) for r in examples.groupBy("label").agg(F.sum("weight").alias("total")).collect()} == {0.0: 1000, 1.0: 1000}
