"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of 0.8 or more. Linked sets must share a shingle among the first
ones of each, in any order common to all sets; with frequent shingles last,
few unrelated documents do.

Equal sets count once. Sets of equal size with equal first shingles form one
group, and only groups are joined. All links between different sets can be
listed and counted. Components alone need fewer: candidates between neighbours
are verified first, then only pairs that this has not connected are expanded to
members and verified, so a large family of copies costs a link each, not a link
per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from rosterspark.llm.components import connected_components
from rosterspark.llm.tables import map_arrow, map_batches, read, small_batches, written
from rosterspark.llm.words import Slice, find_words, slices, windows

WIDTH = 5
#: Similarity in percent at which two sets link.
PERCENT = 80
#: Bits of the parity sketch that refutes most unlike pairs.
SKETCH_BITS = 2048
_SIEVE_BITS = 22
#: 64-bit words of the sketch's short form, which refutes pairs of short texts within a join.
_SHORT = 4


def shingle_sets(part: Slice) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer words than a shingle make one."""
    words = find_words(part, lower=True)
    count = np.diff(words.first)
    at, found = windows(words, WIDTH)
    borders = np.searchsorted(words.text[at], np.arange(len(part) + 1))
    sets = []
    for a, b in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        own = np.sort(found[a:b])
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
    for width in range(1, WIDTH):
        if (count == width).any():
            at, found = windows(words, width)
            for first, key in zip(at.tolist(), found, strict=True):
                if count[words.text[first]] == width:
                    sets[words.text[first]] = np.array([key])
    return sets


def set_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def common_shingles(df: DataFrame, text: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of frequent shingles, at most ``limit``, in order of hash.

    They only set the order in which shingles are tried; which pairs are found
    doesn't depend on them. Each task leaves out what it has seen only once
    among a million shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def frequent():
            keys = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            n = np.diff(np.append(first, len(keys)))
            keys, n = keys[first][n > 1], n[n > 1]
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(windows(find_words(part, lower=True), WIDTH)[1])
                size += len(held[-1])
                if size > 1_000_000:
                    yield frequent()
                    held, size = [], 0
        if size:
            yield frequent()

    counts = map_arrow(df.select(text), run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    table = counts.orderBy(F.desc("n"), "key").limit(limit).toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def _first_shingles(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """As many shingles as linked sets must have one of in common: rare ones by hash, then by frequency."""
    n = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    at = np.minimum(np.searchsorted(common, shingles), max(len(common) - 1, 0))
    known = common[at] == shingles if len(common) else np.zeros(len(shingles), bool)
    rare = shingles[~known][:n]
    if len(rare) == n:
        return rare
    frequent = shingles[known]
    return np.concatenate([rare, frequent[np.argsort(counts[at[known]], kind="stable")][: n - len(rare)]])


def describe(df: DataFrame, key: str, text: str, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Per row its set's size, id, first shingles with their id, and parity sketch."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, ids, firsts, first_ids, sketches, short = [], [], [], [], [], []
        for part in slices(batch.column("_text")):
            for shingles in shingle_sets(part):
                first = _first_shingles(shingles, common, counts) if len(shingles) else shingles
                parity = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
                firsts.append(first.view(np.int64))
                first_ids.append(set_id(first))
                bits = np.packbits(parity.astype(np.uint8))
                sketches.append(bits.tobytes())
                short.append(np.bitwise_xor.reduce(bits.view(np.int64).reshape(-1, _SHORT), axis=0))
        lists = pa.list_(pa.int64())
        return {"size": sizes, "id": ids, "first": pa.array(firsts, lists), "first_id": first_ids, "sketch": sketches,
                "short": pa.array(short, lists)}

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("_text"))
    return map_batches(rows, ["key"], "size long, id binary, first array<long>, first_id binary, sketch binary, short array<long>", run)


def _collect_sets(df: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the ids in ``wanted``, made again from the texts.

    A sieve of fixed size, with a bit for each wanted id, goes to the tasks; the
    few other sets that it lets through find no partner in later joins.
    """
    slot = F.conv(F.substring(F.hex("id"), 1, 8), 16, 10).cast("long") % (1 << _SIEVE_BITS)
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[wanted.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    sieve = np.packbits(sieve)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = np.unpackbits(sieve), set()
        for batch in batches:
            for part in slices(batch.column(0)):
                ids, sets = [], []
                for shingles in shingle_sets(part):
                    own = set_id(shingles)
                    if bits[int.from_bytes(own[:4], "big") % (1 << _SIEVE_BITS)] and own not in seen:
                        seen.add(own)
                        ids.append(own)
                        sets.append(shingles.tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), pa.array(sets, pa.binary())], names=["id", "set"])

    return map_arrow(df.select(text), run, "id binary, set binary").groupBy("id").agg(F.first("set").alias("set"))


@F.pandas_udf(IntegerType())
def _least_difference(a: pd.Series, b: pd.Series) -> pd.Series:
    """A lower bound of how many shingles are in only one of two sets: bits in which their sketches differ."""
    x, y = (np.frombuffer(b"".join(s), np.uint64).reshape(len(s), -1) for s in (a, b))
    return pd.Series(np.bitwise_count(x ^ y).sum(axis=1).astype(np.int32))


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    """Whether two sorted sets are similar enough."""
    out = []
    for x, y in zip(a, b, strict=True):
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = np.sort(np.concatenate([x, y]))
        common = int((both[1:] == both[:-1]).sum())
        out.append(100 * common >= PERCENT * (len(both) - common))
    return pd.Series(out)


def verify(pairs: DataFrame, sets: DataFrame, df: DataFrame, text: str) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of set numbers that really link."""
    one, two = (sets.select(F.col("number").alias(x), *(F.col(c).alias(f"{c}_{x}") for c in ("size", "sketch"))) for x in "ab")
    # Sets that link differ in at most (100 - PERCENT) / (100 + PERCENT) of their summed sizes.
    most = (100 - PERCENT) * (F.col("size_a") + F.col("size_b")) / (100 + PERCENT)
    likely = written(
        pairs.join(one, "a").join(two, "b").where(_least_difference("sketch_a", "sketch_b") <= most).select("a", "b"),
        "likely_pairs")
    wanted = written(likely.select(F.explode(F.array("a", "b")).alias("number")).distinct().join(
        sets.select("number", "id"), "number"), "wanted_sets")
    with small_batches(df.sparkSession):
        found = written(_collect_sets(df, text, wanted).join(wanted, "id").select("number", "set"), "shingle_sets")
    one, two = (found.select(F.col("number").alias(x), F.col("set").alias(f"set_{x}")) for x in "ab")
    with small_batches(df.sparkSession):
        return written(likely.join(one, "a").join(two, "b").where(_linked("set_a", "set_b")).select("a", "b"), "links")


def _compatible(small: str, large: str):
    return F.col(small) * 100 >= F.col(large) * PERCENT


def _nearest(shared: DataFrame, members: DataFrame) -> DataFrame:
    """A few pairs that connect most copies: each group with the lowest that shares a shingle, each member with its group's lowest."""
    lowest = members.groupBy("group").agg(F.min("number").alias("head"))
    first = F.min(F.struct("group", "size")).over(Window.partitionBy("token"))
    near = shared.withColumn("first", first).where("first.group != group").select(
        F.col("first.group").alias("one"), F.col("first.size").alias("one_size"), F.col("group").alias("two"), "size")
    near = near.where(_compatible("one_size", "size") & _compatible("size", "one_size")).select("one", "two").distinct()
    heads = near.join(lowest.select(F.col("group").alias("one"), F.col("head").alias("a")), "one").join(
        lowest.select(F.col("group").alias("two"), F.col("head").alias("b")), "two")
    within = members.join(lowest, "group").where("head != number").select(F.col("head").alias("a"), F.col("number").alias("b"))
    return heads.select("a", "b").union(within)


def _unconnected(shared: DataFrame, members: DataFrame, stars: DataFrame) -> DataFrame:
    """Candidate pairs whose members no verified link connects yet."""
    members = written(members.join(stars.select(F.col("a").alias("number"), F.col("b").alias("centre")), "number", "left").select(
        "group", "number", "short", F.coalesce("centre", "number").alias("centre")), "group_members")
    # A sketch speaks for a group only if the group has one member.
    alone = F.when(F.count("*") == 1, F.first("short"))
    spans = members.groupBy("group").agg(F.min("centre").alias("low"), F.max("centre").alias("high"), alone.alias("short"))
    known = written(shared.join(spans, "group"), "shared_shingles")
    one, two = (known.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("group", "size", "place", "low", "high", "short"))) for x in "ab")
    differ = sum(F.bit_count(F.get("short_a", F.lit(i)).bitwiseXOR(F.get("short_b", F.lit(i)))) for i in range(_SHORT))
    rest = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    joined = one.join(two, "token").where(
        (F.col("group_a") < F.col("group_b")) & _compatible("size_a", "size_b") & _compatible("size_b", "size_a")
        # At their first common shingle, linked sets have enough shingles left to reach the overlap.
        & (rest * (100 + PERCENT) >= PERCENT * (F.col("size_a") + F.col("size_b")))
        & F.coalesce(differ * (100 + PERCENT) <= (100 - PERCENT) * (F.col("size_a") + F.col("size_b")), F.lit(True))
        & ~((F.col("low_a") == F.col("high_b")) & (F.col("high_a") == F.col("low_b"))))
    pairs = joined.select("group_a", "group_b").distinct()
    mixed = spans.where("low != high").select(F.col("group").alias("group_a"), F.col("group").alias("group_b"))
    one, two = (members.select(F.col("group").alias(f"group_{x}"), F.col("number").alias(x), F.col("centre").alias(f"centre_{x}")) for x in "ab")
    return pairs.union(mixed).join(one, "group_a").join(two, "group_b").where(
        (F.col("centre_a") != F.col("centre_b")) & ((F.col("group_a") != F.col("group_b")) | (F.col("a") < F.col("b")))).select("a", "b")


class _Sets(NamedTuple):
    """What the join works on: described rows, their distinct sets, and shingles that groups of sets share."""

    rows: DataFrame
    sets: DataFrame
    shared: DataFrame


def _distinct_sets(df: DataFrame, key: str, text: str, frequent_shingles: int) -> _Sets:
    common = common_shingles(df, text, frequent_shingles)
    with small_batches(df.sparkSession):
        rows = written(describe(df, key, text, *common), "shingled")
    # Groups that happen to share a number only bring more candidates.
    filled = rows.where("size > 0").withColumn("group", F.xxhash64("size", "first_id"))
    sets = written(filled.groupBy("id").agg(
        F.min("key").alias("lowest"), F.count("*").alias("copies"),
        *(F.first(c).alias(c) for c in ("size", "group", "sketch", "short"))).withColumn(
        "number", F.monotonically_increasing_id()), "distinct_sets")
    heads = filled.groupBy("group", "size", "first_id").agg(F.first("first").alias("first"))
    postings = heads.select("group", F.col("size").cast("int").alias("size"), F.posexplode("first").alias("place", "token"))
    uses = F.count("*").over(Window.partitionBy("token"))
    shared = written(postings.withColumn("uses", uses).where("uses > 1").drop("uses"), "shared_shingles")
    return _Sets(rows, sets, shared)


def _every_link(found: _Sets, df: DataFrame, text: str) -> DataFrame:
    """All pairs of set numbers that link: with nothing connected yet, no candidate is left out."""
    nothing = df.sparkSession.createDataFrame([], "a long, b long")
    return verify(_unconnected(found.shared, found.sets.select("group", "number", "short"), nothing), found.sets, df, text)


def find_links(df: DataFrame, key: str = "doc_id", text: str = "text", frequent_shingles: int = 1_000_000) -> DataFrame:
    """Every link between different shingle sets: keys ``a`` < ``b``, each the lowest key with its set.

    Rows with equal sets link too; the lowest key stands for them all. A family
    in which all are alike has a link per pair. Keys must be unique.
    """
    found = _distinct_sets(df, key, text, frequent_shingles)
    one, two = (found.sets.select(F.col("number").alias(x), F.col("lowest").alias(f"key_{x}")) for x in "ab")
    return _every_link(found, df, text).join(one, "a").join(two, "b").select(
        F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b"))


def join_documents(
    df: DataFrame, key: str = "doc_id", text: str = "text", frequent_shingles: int = 1_000_000, with_links: bool = False,
) -> DataFrame:
    """Per row its key, ``n_shingles`` and ``component_id``, the lowest key reachable by links.

    ``with_links`` adds ``n_links``, the number of other rows that a row links
    with; for this every link is verified, not only those that connect. A null
    text or one without words has an empty set, links with nothing and
    stands for itself. Rows that repeat a key share a component if their texts
    link. Other columns play no part and an empty table gives an empty result.
    """
    found = _distinct_sets(df, key, text, frequent_shingles)
    rows, sets, shared = found
    if with_links:
        links = _every_link(found, df, text)
        stars = connected_components(links)
        both = links.union(links.select("b", "a")).join(sets.select(F.col("number").alias("b"), "copies"), "b")
        others = both.groupBy(F.col("a").alias("number")).agg(F.sum("copies").alias("others"))
        sets = sets.join(others, "number", "left").withColumn(
            "n_links", F.col("copies") - 1 + F.coalesce("others", F.lit(0)))
    else:
        members = sets.select("group", "number", "short")
        stars = connected_components(verify(_nearest(shared, members), sets, df, text))
        more = verify(_unconnected(shared, members, stars), sets, df, text)
        stars = connected_components(stars.union(more))

    counts = ["n_links"] * with_links
    labelled = sets.select("id", "lowest", "number", *counts).join(stars.withColumnRenamed("a", "number"), "number", "left").select(
        "id", "lowest", F.coalesce("b", "number").alias("centre"), *counts)
    lowest = labelled.groupBy("centre").agg(F.min("lowest").alias("component_id"))
    named = written(labelled.join(lowest, "centre").select("id", "component_id", *counts), "named_components")
    return rows.select("key", "size", "id").join(named, "id", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return join_documents(read(spark, data_dir, "documents"))
