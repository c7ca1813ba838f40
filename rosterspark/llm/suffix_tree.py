"""Language model scores from a probabilistic suffix tree over characters.

A state of the tree is a context of up to four characters. A longer context is
kept only where it is frequent and its next characters differ enough from what
the shorter one foretells, so the tree is deep where the language needs it and
its size has a bound whatever the corpus. A word is spelled character by
character, each by the state with the longest context that fits.

Words that the training texts hold also count as a whole: a token's chance mixes
its spelling with the word's share of all words, by the chance that a next word
has been seen before. The vocabulary grows with the corpus and is exact: the most
frequent words go to every task, the others are joined. The same counts give a
word frequency baseline.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.llm.tables import map_batches, read, written
from rosterspark.llm.words import ASCII_SPACE, Slice, Words, find_words, slices

DEPTH = 4
BITS = 6
SPACE, END = 26, 27

#: Hash that stands for the end of a text among words.
END_WORD = np.uint64(0x5EED_E2D0_F7E8_7000)


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters in lower case, space, end, digits, stop, comma, the rest, and 32 kinds of other bytes."""
    kind = np.full(256, 31)
    kind[0x61:0x7B] = kind[0x41:0x5B] = np.arange(26)
    kind[0x30:0x3A] = 28
    kind[[0x2E, 0x2C]] = 29, 30
    kind[0x80:] = 32 + (np.arange(0x80, 0x100) & 31)
    return kind.astype(np.uint64)


SYMBOL = _symbols()


def spell(part: Slice, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and symbols of each text, its words set apart by one space and closed by an end, and where it begins."""
    sizes = words.end - words.start + 1
    last = np.cumsum(sizes) - 1
    length = np.bincount(words.text, sizes, len(part)).astype(np.int64)
    empty = length == 0
    begins = np.concatenate([[0], np.cumsum(length + empty)])
    inside = np.ones(int(begins[-1]), bool)
    inside[last + np.cumsum(empty)[words.text]] = False
    inside[begins[1:] - 1] = False
    flags = np.zeros(len(part.data) + 1, np.int8)
    flags[words.start] += 1
    flags[words.end[words.end <= len(part.data)]] -= 1
    data = np.zeros(len(inside), np.uint8)
    data[inside] = part.data[np.cumsum(flags)[:-1] > 0]
    symbols = np.full(len(inside), SPACE, np.uint64)
    symbols[inside] = SYMBOL[data[inside]]
    symbols[begins[1:] - 1] = END
    return data, symbols, begins


def contexts(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The four symbols before each one, the nearest lowest; ends stand before a text's beginning."""
    place = np.arange(len(symbols)) - np.repeat(begins[:-1], np.diff(begins))
    out = np.zeros(len(symbols), np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.full(len(symbols), END, np.uint64)
        before[back:] = symbols[:-back]
        before[place < back] = END
        out |= before << np.uint64(BITS * (back - 1))
    return out


@dataclass(frozen=True)
class SuffixTree:
    """Per depth the contexts kept, and for all states in that order the log probabilities of next symbols."""

    states: list[np.ndarray]
    log_next: np.ndarray
    log_byte: np.ndarray  # of a byte among those of its symbol
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    @classmethod
    def build(
        cls, depths: list[tuple[np.ndarray, np.ndarray]], byte_counts: np.ndarray, least_gain: float, smoothing: float
    ) -> SuffixTree:
        """``depths`` gives for each context length the contexts with their next symbol lowest, and their counts.

        A context must gain ``least_gain`` bits per symbol over the state above
        it. Each state's counts are smoothed by ``smoothing`` symbols drawn
        from the state above.
        """
        size, low = 1 << BITS, np.uint64((1 << BITS) - 1)
        grams, counts = depths[0]
        overall = np.bincount(grams.astype(np.int64), counts, size) + 1
        states, tables = [np.zeros(1, np.uint64)], [(overall / overall.sum())[None]]
        for depth, (grams, counts) in enumerate(depths[1:], 1):
            keys, row = np.unique(grams >> np.uint64(BITS), return_inverse=True)
            table = np.bincount(row * size + (grams & low).astype(np.int64), counts, len(keys) * size).reshape(-1, size)
            above = np.repeat(tables[0], len(keys), axis=0)
            for shorter in range(1, depth):  # the longest state found last stays
                suffix = keys & np.uint64((1 << BITS * shorter) - 1)
                known = np.isin(suffix, states[shorter])
                above[known] = tables[shorter][np.searchsorted(states[shorter], suffix[known])]
            chance = (table + smoothing * above) / (table.sum(axis=1, keepdims=True) + smoothing)
            kept = (chance * np.log2(chance / above)).sum(axis=1) >= least_gain
            states.append(keys[kept])
            tables.append(chance[kept])
        kind = SYMBOL.astype(np.int64)
        byte_counts = np.where(ASCII_SPACE, 0, byte_counts) + 1
        log_byte = np.log10(byte_counts / np.bincount(kind, byte_counts, size)[kind])
        log_byte[kind < 26] = 0.0  # A-Z are taken as a-z
        return cls(states, np.log10(np.concatenate(tables)).astype(np.float32), log_byte.astype(np.float32))

    def longest(self) -> np.ndarray:
        """State of every context of full depth."""
        size = 1 << BITS
        state, first = np.zeros(size**DEPTH, np.int32), 1
        for depth in range(1, DEPTH + 1):
            keys = self.states[depth].astype(np.int64)
            state.reshape(-1, size**depth)[:, keys] = np.arange(first, first + len(keys), dtype=np.int32)
            first += len(keys)
        return state

    def spelled(self, part: Slice, words: Words, state: np.ndarray) -> np.ndarray:
        """Log10 probability of each word's characters and of the space or end after it; a text without words has its end."""
        data, symbols, begins = spell(part, words)
        at = state[contexts(symbols, begins)]
        each = self.log_next[at, symbols.astype(np.int64)]
        each += np.where((symbols == SPACE) | (symbols == END), np.float32(0), self.log_byte[data])
        closing = np.flatnonzero((symbols == SPACE) | (symbols == END))
        return np.add.reduceat(each.astype(np.float64), np.concatenate([[0], closing[:-1] + 1]))


_LONGEST: dict[str, np.ndarray] = {}


def _state_table(tree: SuffixTree) -> np.ndarray:
    """The tree's lookup table, built once in each worker process."""
    if tree.name not in _LONGEST:
        _LONGEST.clear()
        _LONGEST[tree.name] = tree.longest()
    return _LONGEST[tree.name]


WORD_KIND, GRAM_KIND, BYTE_KIND = 0, 1, 2


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


class _Tally:
    """Counts of 64-bit keys, merged whenever many have piled up."""

    def __init__(self, limit: int = 4_000_000):
        self.keys, self.counts, self.waiting, self.limit = [], [], 0, limit

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        self.keys.append(keys[first])
        self.counts.append(np.diff(np.append(first, len(keys))))
        self.waiting += len(first)

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        merged = _merge(np.concatenate(self.keys or [np.zeros(0, np.uint64)]), np.concatenate(self.counts or [np.zeros(0, np.int64)]))
        self.keys, self.counts, self.waiting = [], [], 0
        return merged


def count_corpus(df: DataFrame, text: str) -> DataFrame:
    """Counts over all texts of words, of five-symbol runs and of bytes: ``kind``, ``key`` and ``n``."""
    schema = "kind int, key long, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {WORD_KIND: _Tally(), GRAM_KIND: _Tally()}
        byte_counts = np.zeros(256, np.int64)

        def rows(kind, keys, counts):
            for at in range(0, len(keys), 500_000):
                own = keys[at : at + 500_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), kind, np.int32)), pa.array(own.view(np.int64)),
                     pa.array(counts[at : at + 500_000].astype(np.int64))], names=["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                words = find_words(part, lower=True)
                _, symbols, begins = spell(part, words)
                tallies[WORD_KIND].add(np.concatenate([words.hash, np.full(len(part), END_WORD)]))
                tallies[GRAM_KIND].add((contexts(symbols, begins) << np.uint64(BITS)) | symbols)
                byte_counts += np.bincount(part.data, minlength=256)
                for kind, tally in tallies.items():
                    if tally.waiting > tally.limit:
                        yield from rows(kind, *tally.take())
        for kind, tally in tallies.items():
            yield from rows(kind, *tally.take())
        yield from rows(BYTE_KIND, np.arange(256, dtype=np.uint64), byte_counts)

    return df.select(text).mapInArrow(run, schema).groupBy("kind", "key").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class CorpusModel:
    """The tree, and the words with their counts: all as a table, the most frequent ones also in memory."""

    tree: SuffixTree
    words: DataFrame
    tokens: int
    distinct: int
    texts: int
    seen: float  # chance that a next word is among those counted
    frequent: np.ndarray
    frequent_counts: np.ndarray

    def whole_word(self, count: np.ndarray | Column) -> np.ndarray | Column:
        """Log10 odds factor of a word taken as a whole, from its count."""
        log10 = F.log10 if isinstance(count, Column) else np.log10
        return log10(count) + float(np.log10(self.seen / (1 - self.seen) / max(self.tokens - self.texts, 1)))


def _frequent_contexts(grams: DataFrame, depth: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Contexts of a length that occur ``least`` times or more, with each next symbol and its count."""
    whole = F.col("key").bitwiseAND((1 << BITS * (depth + 1)) - 1)
    rows = grams.groupBy(whole.alias("gram")).agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(F.shiftright("gram", BITS)))
    table = rows.withColumn("total", total).where(F.col("total") >= least).select("gram", "n").toArrow()
    return table["gram"].to_numpy().astype(np.uint64), table["n"].to_numpy()


def fit_corpus(
    df: DataFrame, text: str = "text", least_share: float = 1e-5, least_gain: float = 0.02, smoothing: float = 8.0,
    frequent_words: int = 500_000,
) -> CorpusModel:
    """Count all texts of ``df`` and build the tree and the word table.

    A context must make up ``least_share`` of all, so at most
    ``1 / least_share`` of each length reach the driver, and ``frequent_words``
    words are held in memory. Null texts are empty.
    """
    counts = written(count_corpus(df, text), "corpus_counts")
    words = counts.where(F.col("kind") == WORD_KIND).select(F.col("key").alias("word"), F.col("n").alias("count"))
    zero, end = F.lit(0), F.col("word") == int(END_WORD.view(np.int64))
    tokens, distinct, texts, once = words.agg(
        F.coalesce(F.sum("count"), zero), F.count("*"), F.coalesce(F.sum(F.when(end, F.col("count"))), zero),
        F.count_if((F.col("count") == 1) & ~end)).first()
    # As often as a word of the corpus occurs there once, the next one will be new. Neither way is ever ruled out.
    seen = min(max(1 - once / max(tokens - texts, 1), 0.01), 0.99)
    frequent = words.orderBy(F.desc("count"), "word").limit(frequent_words).toArrow()
    held, held_counts = frequent["word"].to_numpy().view(np.uint64), frequent["count"].to_numpy()
    if distinct > len(held):
        words = words.where(F.col("count") <= int(held_counts.min()))
    order = np.argsort(held)

    grams = counts.where(F.col("kind") == GRAM_KIND)
    least = max(least_share * (grams.agg(F.sum("n")).first()[0] or 0), 2)
    depths = [_frequent_contexts(grams, depth, least if depth else 0) for depth in range(DEPTH + 1)]
    byte_counts = np.zeros(256, np.int64)
    for row in counts.where(F.col("kind") == BYTE_KIND).collect():
        byte_counts[row["key"]] = row["n"]
    tree = SuffixTree.build(depths, byte_counts, least_gain, smoothing)
    return CorpusModel(tree, words, tokens, distinct, texts, seen, held[order], held_counts[order])


def _more_likely(odds: np.ndarray) -> np.ndarray:
    """log10(1 + 10 ** odds), also for odds beyond what a float can hold."""
    return np.logaddexp(0, odds * np.log(10)) / np.log(10)


def score_texts(df: DataFrame, model: CorpusModel, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row with its tokens and its log10 probability by the model and by word frequency.

    ``n_tokens`` counts the words and one end, ``n_known`` those seen in
    training. A null text is empty and has only its end. Repeated rows are
    scored one by one, other columns play no part and an empty table gives an
    empty result.
    """
    tree, frequent = model.tree, model.frequent
    gain = np.log10(model.frequent_counts + 1.0)
    whole = model.whole_word(np.maximum(model.frequent_counts, 1))
    new, ends = np.log10(1 - model.seen), min(max(model.texts / max(model.tokens - model.texts, 1), 1e-6), 0.5)
    schema = "n_tokens long, _known long, _base double, _score double, _rare array<long>, _odds array<double>"

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        state, made = _state_table(tree), []
        for part in slices(batch.column("_text")):
            words = find_words(part, lower=True)
            tokens = np.concatenate([words.hash, np.full(len(part), END_WORD)])
            owner = np.concatenate([words.text, np.arange(len(part))])
            keys, at = np.unique(tokens, return_inverse=True)
            place = np.minimum(np.searchsorted(frequent, keys), max(len(frequent) - 1, 0))
            known = frequent[place] == keys if len(frequent) else np.zeros(len(keys), bool)
            value = np.where(known, gain[place], 0.0) if len(frequent) else np.zeros(len(keys))
            rare = ~known[at]
            spelled = tree.spelled(part, words, state)
            filled = np.diff(words.first) > 0
            place_of = np.arange(len(words.hash)) + np.cumsum(~filled)[words.text]
            # A word's last letter is followed by a space or by the text's end, whole or spelled.
            after = np.full(len(words.hash), np.log10(1 - ends))
            after[words.first[1:][filled] - 1] = np.log10(ends)
            # The end of a text is no word to be taken as a whole.
            odds = np.concatenate([after - spelled[place_of], np.full(len(part), -np.inf)])
            gained = np.where(known[at], _more_likely(odds + whole[place[at]]), 0.0) if len(frequent) else np.zeros(len(tokens))
            each = np.repeat(np.arange(len(part)), np.maximum(np.diff(words.first), 1))
            score = np.bincount(each, spelled + new, len(part)) + np.bincount(owner, gained, len(part))
            order = np.argsort(owner[rare], kind="stable")
            made.append((
                np.bincount(owner, minlength=len(part)), np.bincount(owner[~rare], minlength=len(part)),
                np.bincount(owner, value[at], len(part)), score,
                np.bincount(owner[rare], minlength=len(part)), tokens[rare][order].view(np.int64), odds[rare][order]))
        n, n_known, base, score, n_rare, words, odds = (np.concatenate(x) for x in zip(*made, strict=True))
        offsets = pa.array(np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32))
        return {"n_tokens": n, "_known": n_known, "_base": base, "_score": score,
                "_rare": pa.ListArray.from_arrays(offsets, pa.array(words)),
                "_odds": pa.ListArray.from_arrays(offsets, pa.array(odds))}

    rows = df.select(*keep, F.col(text).alias("_text")).withColumn("_row", F.monotonically_increasing_id())
    scored = written(map_batches(rows, [*keep, "_row"], schema, run), "scored_texts")
    rare = scored.select("_row", F.explode(F.arrays_zip(F.col("_rare").alias("word"), F.col("_odds").alias("odds"))).alias("x"))
    odds = F.col("odds") + model.whole_word(F.col("count"))
    rare = rare.select("_row", "x.*").join(model.words, "word").withColumn(
        "likelier", F.when(odds > 15, odds).otherwise(F.log10(1 + F.pow(F.lit(10.0), odds))))
    sums = rare.groupBy("_row").agg(
        F.count("*").alias("_more"), F.sum(F.log10(F.col("count") + 1)).alias("_gain"), F.sum("likelier").alias("_likelier"))
    floor = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    zero = F.lit(0)
    return scored.join(sums, "_row", "left").select(
        *keep, "n_tokens", (F.col("_known") + F.coalesce("_more", zero)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_gain", zero) - F.col("n_tokens") * floor).alias("base_score"),
        (F.col("_score") + F.coalesce("_likelier", zero)).alias("score"))


def held_out(key: str) -> Column:
    """A seventh of the rows, chosen by the key's checksum."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model of those that aren't held out."""
    documents = read(spark, data_dir, "documents")
    scored = score_texts(documents, fit_corpus(documents.where(~held_out("doc_id"))), ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), *scored.columns[1:])
