"""The corpus pipeline: each stage on odd rows, and all of them in order."""

import random

import pytest

import corpus_pipeline
from rosterspark.llm.tables import read

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
WORDS = "the river rose over old mill and stood in water up to its windows for many long days while people came by boat".split()


def made_up(n, seed):
    draw = random.Random(seed)
    return " ".join(draw.choices(WORDS, k=n)) + "."


def table(spark, rows):
    return spark.createDataFrame([(key, text, None if key == 9 else "en", source, len(text or ""), "x") for key, text, source in rows], SCHEMA)


@pytest.fixture()
def benchmark(spark, tmp_dir):
    spark.createDataFrame([("q", made_up(30, 99))], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


@pytest.fixture()
def docs(spark):
    copy, long = made_up(200, 1), made_up(300, 2)
    rows = [(1, copy, "a"), (2, copy + " Indeed.", "b"), (3, long, "a"), (3, long, "a"), (4, made_up(30, 99), "b"), (5, None, "a"),
            (6, "½ 10² 7", "b"), (7, "no", None), (8, "", "b"), (9, "人民" * 30, "b"), (None, made_up(50, 3), None)]
    return table(spark, rows)


def keys(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda k: (k is None, k))


def test_stages(spark, docs, benchmark):
    stages = dict(corpus_pipeline.STAGES)
    assert keys(stages["known_language"](spark, docs, benchmark)) == [1, 2, 3, 3, 4, 7, None]
    assert keys(stages["one_of_each"](spark, docs, benchmark)) == [1, 3, 4, 5, 6, 7, 8, 9, None]
    assert keys(stages["without_benchmarks"](spark, docs, benchmark)) == [1, 2, 3, 3, 5, 6, 7, 8, 9, None]
    mixed = stages["weighted_mix"](spark, docs, benchmark)
    taken = keys(mixed)
    assert not {5, 8} & set(taken) and taken.count(3) in (2, 4, 6)  # two equal rows, up to three times each
    assert all(len(r.text) == r.n_chars for r in mixed.collect())
    assert len(keys(stages["token_files"](spark, docs, benchmark))) == 11
    for name, stage in list(stages.items())[:-1]:
        assert stage(spark, docs, benchmark).schema.names == docs.schema.names, name


def test_no_rows_and_no_labels(spark, docs, benchmark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), benchmark).count() == 0, name
    unlabelled = docs.withColumn("lang", docs.lang.substr(0, 0)).replace("", None, "lang")
    assert keys(corpus_pipeline.known_language(spark, unlabelled, benchmark)) == [1, 2, 3, 3, 4, 7, 9, None]


def test_run(spark, docs, benchmark):
    docs.write.parquet(f"{benchmark}/documents.parquet")
    found = corpus_pipeline.run(spark, benchmark).orderBy("start").collect()
    assert {r.doc_id for r in found} <= {1, 3, 7, None} and {1, 3} <= {r.doc_id for r in found}
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    assert read(spark, benchmark, "documents").count() == 11  # the input stays as it is
