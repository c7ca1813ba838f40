"""Ranks and scores agree with a plain loop over items and documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterspark.llm.lexical_search import search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, items, k):
    bags = [(key, Counter(terms(text))) for key, text in docs]
    bags = [(key, bag) for key, bag in bags if bag]
    total, df = sum(sum(bag.values()) for _, bag in bags), Counter(w for _, bag in bags for w in bag)
    out = []
    for item, text in items:
        ranked = []
        for key, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                for w in set(terms(text)) if w in bag)
            if score > 0:
                ranked.append((-score, key))
        out += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(ranked)[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_chars", [4_000_000, 60])
def test_agrees_with_loop(spark, block_chars):
    draw = random.Random(3)
    vocabulary = ["Über", "haus", "Tree", "tree", "x1", "rare", "Ünit", "a", "b-c", "d.e", "日本", *(f"w{i}" for i in range(40))]
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 40))) for _ in range(300)]
    texts += ["the same tree"] * 60 + [None, "", "...", "tree " * 5000]  # made up: many copies, odd rows and a long one
    docs = [(i * 7919 % 100_003, text) for i, text in enumerate(texts)]
    items = [(i, " ".join(draw.choices(vocabulary, k=8))) for i in range(12)] + [(50, "the same"), (51, "nowhere"), (52, "?")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                 spark.createDataFrame([*items, (53, None)], "item_id long, text string"), block_chars=block_chars)
    assert sorted(map(tuple, got.collect())) == expected(docs, items, 10)


def test_odd_rows(spark, rows, no_rows):
    items = spark.createDataFrame([("q", "river mill"), ("q", "word"), (None, "one")], "item_id string, text string")
    got = search(rows.union(rows), items, k=3).collect()
    assert {(r.item_id, r["rank"]) for r in got} == {(i, n) for i in ("q", None) for n in (1, 2, 3)}
    assert search(no_rows, items).count() == 0
    assert search(rows, items.where("false")).count() == 0
    nameless = search(rows.withColumn("doc_id", F.lit(None).cast("long")), items, k=2).collect()
    assert len(nameless) == 4 and all(r.doc_id is None for r in nameless)
