"""Near-duplicate components against all pairs in plain Python."""

import random

from rosterspark.llm.components import connected_components
from rosterspark.llm.shingle_join import find_links, join_documents
from tests.llm.conftest import TEXTS


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if linked(a, b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def families():
    """Made-up texts: odd ones, and families of copies that drift apart, all with one passage in common."""
    pick = random.Random(3)
    texts = list(TEXTS)
    for _ in range(12):
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([12, 60, 150]))]
        for _ in range(8):
            texts.append(" ".join([*words, *TEXTS[0].split()]))
            words[pick.randrange(len(words))] = f"v{pick.randrange(500)}"
    return texts


def test_components_match_all_pairs(spark, no_rows):
    texts = families()
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in join_documents(docs).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts)
    assert join_documents(no_rows).count() == 0


def test_every_link_is_found_and_counted(spark, no_rows):
    texts = families()
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    sets = [shingles(t) for t in texts]
    first = {i for i, s in enumerate(sets) if s not in sets[:i]}
    pairs = sorted((a, b) for a in first for b in first if a < b and linked(sets[a], sets[b]))
    assert sorted(tuple(r) for r in find_links(docs).collect()) == pairs
    found = {r["doc_id"]: tuple(r)[1:] for r in join_documents(docs, with_links=True).collect()}
    counts = [sum(linked(a, b) for b in sets) - bool(a) for a in sets]
    assert [found[i] for i in range(len(texts))] == [(*c, n) for c, n in zip(components(texts), counts, strict=True)]
    assert find_links(no_rows).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").repartition(7)
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 200)}
