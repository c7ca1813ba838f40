import math
from collections import Counter

import numpy as np
import pytest

from rosterspark.llm.suffix_tree import BITS, DEPTH, END, SPACE, SYMBOL, fit_corpus, score_texts
from tests.llm.conftest import TEXTS


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize("frequent_words", [500_000, 3])
def test_word_scores_match_plain_python(rows, no_rows, frequent_words):
    train = rows.where("doc_id % 3 != 0")
    model = fit_corpus(train, frequent_words=frequent_words)
    counts = Counter(t for i, text in enumerate(TEXTS) if i % 3 for t in tokens(text))
    total = sum(counts.values())
    for r in score_texts(rows.drop("score"), model, ["doc_id"]).collect():
        own = tokens(TEXTS[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own))
        assert r["score"] < 0
    assert score_texts(no_rows, model, ["doc_id"]).count() == 0


def test_likely_text_scores_higher(spark):
    train = spark.createDataFrame([("the cat sat on the mat and the dog ran to the cat",)] * 50, "text string")
    tests = spark.createDataFrame([(1, "the dog sat on the mat"), (2, "eht god tas no eht tam")], "id long, text string")
    found = {r["id"]: r["score"] for r in score_texts(tests, fit_corpus(train), ["id"]).collect()}
    assert found[1] > found[2] + 5


def symbols(text):
    """Symbols of a text with a space between words and an end, and the bytes they stand for."""
    data = b" ".join((text or "").encode().split())
    return [SPACE if b == 0x20 else int(SYMBOL[b]) for b in data] + [END], [*data, None]


def plain_tree(texts, least, least_gain, smoothing):
    """Chances of next symbols by context, each context a tuple with the nearest symbol last."""
    nexts = [{} for _ in range(DEPTH + 1)]
    for text in texts:
        own = [END] * DEPTH + symbols(text)[0]
        for i in range(DEPTH, len(own)):
            for depth in range(DEPTH + 1):
                nexts[depth].setdefault(tuple(own[i - depth : i]), Counter())[own[i]] += 1
    size = 1 << BITS
    overall = np.array([nexts[0][()][x] + 1 for x in range(size)])
    tree = {(): overall / overall.sum()}
    for depth in range(1, DEPTH + 1):
        for context, counts in nexts[depth].items():
            if sum(counts.values()) >= least:
                above = next(tree[context[i:]] for i in range(1, depth + 1) if context[i:] in tree)
                chance = (np.array([counts[x] for x in range(size)]) + smoothing * above) / (sum(counts.values()) + smoothing)
                if (chance * np.log2(chance / above)).sum() >= least_gain:
                    tree[context] = chance
    return tree


@pytest.mark.parametrize("frequent_words", [500_000, 3])
def test_scores_match_a_plain_tree(rows, frequent_words):
    train = [t for i, t in enumerate(TEXTS) if i % 3]
    model = fit_corpus(rows.where("doc_id % 3 != 0"), least_share=1e-9, frequent_words=frequent_words)
    tree = plain_tree(train, 2, 0.02, 8.0)
    assert sum(map(len, model.tree.states)) == len(tree)
    assert (10.0 ** model.tree.log_next).sum(axis=1) == pytest.approx(1, abs=1e-4)
    counts = Counter(w for t in train for w in tokens(t)[:-1])
    total, once = sum(counts.values()), sum(n == 1 for n in counts.values())
    seen, ends = min(1 - once / total, 0.99), len(train) / total
    for r in score_texts(rows.drop("score"), model, ["doc_id"]).collect():
        text = TEXTS[r["doc_id"]]
        own, data = symbols(text)
        padded, words, score, spelled = [END] * DEPTH + own, iter(tokens(text)[:-1]), 0.0, 0.0
        for i, (symbol, byte) in enumerate(zip(own, data, strict=True)):
            before = tuple(padded[i : i + DEPTH])
            spelled += math.log10(next(tree[before[k:]] for k in range(DEPTH + 1) if before[k:] in tree)[symbol])
            if symbol not in (SPACE, END):
                spelled += float(model.tree.log_byte[byte])
                continue
            share = seen * counts[next(words, None)] / total * (ends if symbol == END else 1 - ends)
            # Very unlikely spellings are below what a float can hold.
            score += math.log10(share + (1 - seen) * 10**spelled) if share else math.log10(1 - seen) + spelled
            spelled = 0.0
        assert r["score"] == pytest.approx(score, rel=1e-4)
