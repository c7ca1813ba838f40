"""Exact copies of texts, found by merging sorted runs of digests as a tree.

Every partition sorts the digests of its texts into a run in which equal ones
have become one entry. Partitions then exchange runs in rounds: in each, a
partition deals its run out to a few partners, by one digit of the number of
the partition where a digest belongs, and merges what it receives. After the
last round each digest has one entry, with the row that stays and the number of
copies. As entries combine at every level, a text that fills a third of the
table reaches a partition as a few entries, not as all of its copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.llm.tables import read, written

#: What tells texts apart: SHA-256, verified by length and a second, unrelated hash.
IDENTITY = ["digest", "n_bytes", "check"]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make neighbouring entries of the same text one: the first stays, counts add up."""
    held = None  # the last entry, which the next batch may go on with
    for batch in batches:
        batch = pa.RecordBatch.from_arrays(batch.columns, names=batch.schema.names)
        run = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        if not run.num_rows:
            continue
        new = np.ones(run.num_rows, bool)
        if run.num_rows > 1:
            same = [pc.equal(run[c].slice(1), run[c].slice(0, run.num_rows - 1)) for c in IDENTITY]
            new[1:] = ~pc.and_(pc.and_(same[0], same[1]), same[2]).to_numpy()
        first = np.flatnonzero(new)
        copies = pa.array(np.add.reduceat(run["copies"].to_numpy(), first))
        merged = run.take(first).set_column(run.column_names.index("copies"), "copies", copies).combine_chunks()
        yield from merged.slice(0, len(first) - 1).to_batches()
        held = merged.slice(len(first) - 1).to_batches()[0]
    if held is not None:
        yield held


def _merged_run(entries: DataFrame, order: list[Column]) -> DataFrame:
    return entries.sortWithinPartitions(*IDENTITY, *order).mapInArrow(_merge, entries.schema)


def merge_runs(entries: DataFrame, order: list[Column], partitions: int, rounds: int = 2) -> DataFrame:
    """One entry per text: that which comes first in ``order``, with the ``copies`` of all.

    ``partitions`` is rounded up to a power of the number of partners, so that
    each round sets one digit of a partition's number.
    """
    partners = max(2, round(partitions ** (1 / rounds)))
    partners += partners**rounds < partitions
    run = _merged_run(entries, order)
    home = F.pmod("check", F.lit(partners**rounds))
    for digit in range(rounds):
        unit = partners**digit
        # Lower digits are those of the text's home already.
        here = F.spark_partition_id() if digit == 0 else F.col("at")
        at = (here - F.floor(here / unit) % partners * unit + F.floor(home / unit) % partners * unit).cast("int")
        sent = run.withColumn("at", F.pmod(at, F.lit(partners**rounds)))
        run = _merged_run(sent.repartitionById(partners**rounds, "at"), order)
    return run.drop("at")


def mark_copies(
    df: DataFrame, key: str = "doc_id", text: str | Column = "text", keep_largest: bool = True, rounds: int = 2,
) -> DataFrame:
    """Per row its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts that with the largest key is kept, or the smallest
    if ``keep_largest`` is false; a null key comes after all others. Where rows
    repeat that key as well, one of them is kept. ``text`` may be an expression,
    to compare texts after a change. A null text is empty. Other columns play no
    part and an empty table gives an empty result.
    """
    content = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    rows = written(df.select(
        F.col(key).alias("key"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest"),
        F.octet_length(content).cast("long").alias("n_bytes"), F.xxhash64(content).alias("check"),
        F.monotonically_increasing_id().alias("row")), "text_digests")
    order = [F.desc_nulls_last("key") if keep_largest else F.asc_nulls_last("key"), F.asc("row")]
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = rows.withColumn("copies", F.lit(1).cast("long"))
    groups = written(merge_runs(entries, order, partitions, rounds).where("copies > 1").select(
        *IDENTITY, F.col("key").alias("keep_id"), F.col("row").alias("keep_row"), "copies"), "copied_texts")
    copied = F.col("copies").isNotNull()
    return rows.join(groups, IDENTITY, "left").select(
        F.col("key").alias(key), F.when(copied, F.col("keep_id")).otherwise(F.col("key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"), (~copied | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the largest id of each text stays."""
    return mark_copies(read(spark, data_dir, "documents"))
