"""Copies found by merging runs agree with a dictionary of texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rosterspark.llm.exact_copies import mark_copies


def expected(rows, largest=True):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    pick = max if largest else min
    return sorted(
        (key, pick(groups[text or ""]), len(groups[text or ""]), key == pick(groups[text or ""]),
         hashlib.sha256((text or "").encode()).hexdigest())
        for key, text in rows)


@pytest.fixture()
def small_batches(spark):
    """Hand runs to Python in several pieces."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, 50)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize(("rounds", "largest"), [(1, True), (2, True), (3, False)])
def test_agrees_with_dictionary(spark, rounds, largest, small_batches):
    # Made up: a third of all rows hold one text, others come once to five times.
    rows = [(i * 7 % 2003, "the same text" if i % 3 == 0 else f"text {i % 401}" if i % 2 else f"text {i}") for i in range(2003)]
    rows += [(5000, None), (5001, ""), (5002, " "), (5003, "The same text")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = mark_copies(df, keep_largest=largest, rounds=rounds)
    assert sorted(map(tuple, got.collect())) == expected(rows, largest)


def test_odd_rows(rows, no_rows):
    both = rows.union(rows)
    got = mark_copies(both).collect()
    assert len(got) == 2 * rows.count()
    # Of repeated rows one is kept.
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})
    assert mark_copies(no_rows).count() == 0
    nameless = mark_copies(rows.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert sum(r.kept for r in nameless) == len({r.text_sha256 for r in nameless})


def test_compares_texts_after_a_change(rows):
    got = {r.doc_id: r for r in mark_copies(rows, text=F.lower("text")).collect()}
    assert got[8].keep_id == 9 and got[8].group_size == 2  # 'a b c d e' and 'A B C D E'
