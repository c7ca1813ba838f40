"""Documents ranked for benchmark items by the words they share.

Only words of the items matter, so each document becomes a bag: how often it
holds each of these words. Documents with equal bags and equal length norms
score the same for every item; such a class is scored once. The best ``k``
documents of an item lie in its best ``k`` classes, and of each class only the
lowest ``k`` keys can be among them, so no more members are looked up.

Items are taken in blocks of bounded size, with a scan of the documents each.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.llm.tables import map_batches, read, written
from rosterspark.llm.words import ASCII_PUNCTUATION, find_words, slices

#: Characters of items that a task holds at a time; their words and weights take some ten times as many bytes.
BLOCK_CHARS = 4_000_000
#: Cells of the table of bags by words that is multiplied at once.
_CELLS = 4_000_000
#: Stands for a missing key, so that such documents come last among equals.
_LAST = 2**63 - 1

_RESULT = "rank int, doc_id long, score long"


class Vocabulary:
    """Words of a block of items, numbered in the order of their hashes."""

    def __init__(self, texts: list[str]):
        hashes, lengths, owner = [], [], []
        for part in slices(pa.array(texts, pa.string())):
            words = find_words(part, ASCII_PUNCTUATION, lower=True)
            hashes.append(words.hash)
            lengths.append(words.end - words.start)
            owner.append(words.text + part.first)
        hashes, owner = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, int), *owner])
        self.hashes, first, number = np.unique(hashes, return_index=True, return_inverse=True)
        self.lengths = np.concatenate([np.zeros(0, int), *lengths])[first]
        #: Word numbers of each text, once each.
        self.of_text = [np.unique(number[owner == i]) for i in range(len(texts))] if len(texts) < 2 else [
            np.unique(x) for x in np.split(number, np.searchsorted(owner, np.arange(1, len(texts))))]

    def __len__(self) -> int:
        return len(self.hashes)

    def bags(self, column: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Per text its number of words, and its bag: pairs of word number and count, packed as 32-bit integers."""
        counts, sizes, pairs = [], [], []
        for part in slices(column):
            words = find_words(part, ASCII_PUNCTUATION, lower=True)
            counts.append(np.diff(words.first))
            at = np.minimum(np.searchsorted(self.hashes, words.hash), len(self) - 1)
            known = (self.hashes[at] == words.hash) & (self.lengths[at] == words.end - words.start)
            place, n = np.unique(words.text[known] * len(self) + at[known], return_counts=True)
            pairs.append(np.stack([place % len(self), n], axis=1).astype("<i4"))
            sizes.append(np.bincount(place // len(self), minlength=len(part)))
        ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32) * 8
        data = np.concatenate(pairs).tobytes() if pairs else b""
        packed = pa.Array.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return np.concatenate(counts), packed


def _pairs(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of word number and count, and how many each bag has."""
    bags = bags.cast(pa.large_binary())
    _, offsets, data = bags.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(bags) + 1, bags.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]].view("<i4").reshape(-1, 2), np.diff(offsets) // 8


def _document_counts(bags: DataFrame, size: int) -> np.ndarray:
    """In how many documents each word of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(_pairs(batch.column(0))[0][:, 0], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["word", "n"])

    table = bags.select("bag").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(size, np.int64)
    found[table["word"].to_numpy()] = table["n"].to_numpy()
    return found


def _best(score: np.ndarray, lowest: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the lowest key first among equals."""
    return np.lexsort([lowest, -score])[:k]


def _score(items: list[np.ndarray], weights: np.ndarray, k: int):
    """For each item, the ``k`` best classes of a partition."""
    rows = max(1, _CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, object)) for _ in items]
        for whole in batches:
            for begin in range(0, whole.num_rows, rows):
                batch = whole.slice(begin, rows)
                (pairs, sizes), norm, lowest = _pairs(batch["bag"]), batch["m"].to_numpy(), batch["lowest"].to_numpy()
                row, word, count = np.repeat(np.arange(len(sizes)), sizes), pairs[:, 0], pairs[:, 1].astype(np.int64)
                # All values are integers far below 2**53, so sums of products are exact in floating point.
                gain = np.zeros((len(weights), len(sizes)))
                gain[word, row] = 1_000_000_000 * count // (1000 * count + 8 * norm[row])
                for i, words in enumerate(items):
                    score = (weights[words] @ gain[words]).astype(np.int64)
                    known = best[i]
                    least = known[0][-1] if len(known[0]) == k else 1
                    near = np.flatnonzero(score >= max(least, 1))
                    if len(near):
                        near = near[_best(score[near], lowest[near], k)]
                        digests = [hashlib.sha256(batch["bag"][j].as_py()).hexdigest() for j in near.tolist()]
                        both = [np.concatenate(x) for x in zip(
                            known, (score[near], lowest[near], norm[near], np.array(digests, object)), strict=True)]
                        order = _best(both[0], both[1], k)
                        best[i] = tuple(x[order] for x in both)
        names = ["item", "score", "lowest", "m", "digest"]
        number = np.repeat(np.arange(len(items)), [len(x[0]) for x in best])
        columns = [pa.array(np.concatenate(x), t) for x, t in zip(
            zip(*best, strict=True), [pa.int64()] * 3 + [pa.string()], strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(number), *columns], names=names)

    return run


def _first(df: DataFrame, k: int, within: list[str], *order) -> DataFrame:
    """The first ``k`` rows of each group; each task leaves out what can't be among them before it shuffles."""
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_block(df: DataFrame, words: Vocabulary, key: str, text: str, k: int) -> DataFrame:
    """Number of the item, rank, key and score of the best documents for one block of items."""
    def bag(batch: pa.RecordBatch) -> dict[str, object]:
        return dict(zip(("n", "bag"), words.bags(batch.column("_text")), strict=True))

    rows = df.select(F.coalesce(F.col(key), F.lit(_LAST)).cast("long").alias("key"), F.col(text).alias("_text"))
    bags = written(map_batches(rows, ["key"], "n long, bag binary", bag).where("n > 0"), "bags")
    documents, total = bags.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
                        for n in _document_counts(bags, len(words)).tolist()], float)
    # Of a length norm, 10 % are fixed and 90 % follow the document's length; wide numbers can't overflow.
    norm = F.expr(f"10 + cast(cast(90 * n as decimal(38,0)) * {documents} div {max(total, 1)} as long)")
    bags = bags.where(F.length("bag") > 0).withColumn("m", norm)
    classes = bags.groupBy("bag", "m").agg(F.min("key").alias("lowest"))
    scored = classes.mapInArrow(
        _score(words.of_text, weights, k), "item long, score long, lowest long, m long, digest string")
    best = written(_first(scored, k, ["item"], F.desc("score"), "lowest").drop("rank", "lowest"), "best_classes")
    # At most k classes for each item of the block.
    wanted = F.broadcast(best.select("digest", "m").distinct())
    members = bags.select("key", "m", F.sha2("bag", 256).alias("digest")).join(wanted, ["digest", "m"])
    members = _first(members, k, ["digest", "m"], "key").drop("rank")
    ranked = _first(best.join(members, ["digest", "m"]), k, ["item"], F.desc("score"), "key")
    return ranked.select("item", "rank", F.when(F.col("key") != _LAST, F.col("key")).alias("doc_id"), "score")


def _blocks(items: DataFrame, item: str, text: str, block_chars: int) -> Iterator[tuple[list, list[str]]]:
    """Names and texts of items, in blocks of bounded length. Texts of one item are joined."""
    rows = items.groupBy(F.col(item).alias("item")).agg(F.concat_ws(" ", F.collect_list(text)).alias("text"))
    names, texts, size = [], [], 0
    for name, content in rows.orderBy("item").toLocalIterator():
        if texts and size + len(content) > block_chars:
            yield names, texts
            names, texts, size = [], [], 0
        names.append(name)
        texts.append(content)
        size += len(content)
    if texts:
        yield names, texts


def search(
    df: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """The ``k`` best documents for each item: ``item``, ``rank`` from 1, ``doc_id`` and ``score``.

    Scores are above 0; equal ones rank by ascending key, and documents without a
    key come last among them. Rows that repeat a key are ranked one by one. A null text has no words, texts of
    one item count together, and an item that shares no word with any document
    has no row. Other columns play no part; an empty table gives an empty result.
    """
    spark, kind = df.sparkSession, items.schema[item].dataType.simpleString()
    found = []
    for names, texts in _blocks(items, item, item_text, block_chars):
        words = Vocabulary(texts)
        if len(words):
            numbers = spark.createDataFrame(list(enumerate(names)), f"item long, name {kind}")
            found.append(_search_block(df, words, key, text, k).join(numbers, "item").select(
                F.col("name").alias(item), "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], f"{item} {kind}, {_RESULT}")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their words."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
