"""From raw documents to token files for training, stage by stage.

Each stage reads what the one before it wrote, so a run that stops can go on
from its last complete stage, and any stage can be run by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.llm.decontamination import mark_benchmark_text
from rosterspark.llm.language_id import fit_languages, in_known_language
from rosterspark.llm.mixing import mixed_documents
from rosterspark.llm.shingle_join import join_documents
from rosterspark.llm.tables import read, written
from rosterspark.llm.token_files import encode_and_read, tokenizer_path


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in some language that the labelled ones teach.

    Those go that have no text, no letter, or twenty characters and more without
    a few letters in a row that any of these languages has. Without labelled
    documents a letter is enough. Repeated rows are judged alike; an empty table
    stays empty.
    """
    return docs.where(in_known_language(fit_languages(docs)))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the lowest id.

    Rows that repeat both id and text count as one document. Documents without
    a word, or without an id, all stay. An empty table stays empty.
    """
    copies = written(join_documents(docs).where("doc_id != component_id").select("doc_id"), "copies")
    repeated = written(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    lowest = docs.join(copies, "doc_id", "left_anti")
    once = lowest.join(repeated, "doc_id", "left_anti")
    again = lowest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark text to a noticeable part.

    Those without text stay, and so do all if there is no benchmark text.
    Repeated rows are judged alike; an empty table stays empty.
    """
    # The verdict's columns may have names that the documents use too.
    names = [f"_{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    judged = mark_benchmark_text(docs.toDF(*names), read(spark, data_dir, "benchmark"), names, text)
    return judged.where("not contaminated").select(*names).toDF(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Those without words go. Documents without a source make up one, and repeated
    rows are taken equally often. An empty table stays empty.
    """
    mixed = mixed_documents(docs)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document's ids in the token files written.

    A document without text has its end id alone; documents without an id come
    first, and repeated rows follow each other. An empty table has no rows.
    """
    return encode_and_read(docs, tokenizer_path())


STAGES = [
    ("known_language", known_language),
    ("one_of_each", one_of_each),
    ("without_benchmarks", without_benchmarks),
    ("weighted_mix", weighted_mix),
    ("token_files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
