"""Find benchmark texts inside training documents.

The windows of all benchmark items go to every task as a hash set. A task
hashes the word windows of its documents, looks them up, and compares the
words of each hit, so a chance collision never counts. Documents that consist
of benchmark text to a noticeable part are contaminated; a caller can drop
them whole or only cut out the words that were hit.

The hash set has a bound: a benchmark beyond ``block_words`` words is taken in
blocks, one scan of the documents after another, each with its own set.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.llm.tables import map_batches, read, written
from rosterspark.llm.words import ASCII_PUNCTUATION, Slice, Words, find_words, slices, windows

WINDOW = 13
#: Words of benchmark text that one task holds at a time, about 1 GB at most.
BLOCK_WORDS = 2_000_000

_HITS = "hits array<struct<item:string,first:int,last:int>>"
_VERDICT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_SIEVE = np.uint64((1 << 22) - 1)


def _spelled(part: Slice, words: Words, first: int, width: int) -> bytes:
    """The words of a window in lower case, one space between them."""
    at = range(first, first + width)
    return b" ".join(part.data[words.start[i] : words.end[i]].tobytes() for i in at).lower()


class WindowSet:
    """Windows of benchmark items: a sieve and a dictionary from hash to words and items."""

    def __init__(self, items: list[tuple[str, str]], width: int = WINDOW):
        self.known: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(dict))
        names = [item for item, _ in items]
        for part in slices(pa.array([text for _, text in items], pa.string())):
            words = find_words(part, ASCII_PUNCTUATION, lower=True)
            for own in {min(width, n) for n in np.diff(words.first).tolist() if n}:
                for at, key in zip(*(x.tolist() for x in windows(words, own)), strict=True):
                    text = int(words.text[at])
                    if own == min(width, words.first[text + 1] - words.first[text]):
                        spelled = self.known[own][key].setdefault(_spelled(part, words, at, own), set())
                        spelled.add(names[part.first + text])
        self.known = {own: dict(found) for own, found in self.known.items()}
        self.sieves = {}
        for own, found in self.known.items():
            self.sieves[own] = np.zeros(int(_SIEVE) + 1, bool)
            self.sieves[own][np.fromiter(found, np.uint64, len(found)) & _SIEVE] = True

    def hits(self, part: Slice, words: Words) -> dict[int, list[tuple[str, int, int]]]:
        """Per text with hits: item, first and last word of each occurrence, joined where windows of one width overlap."""
        found: dict[tuple[int, str, int], list[list[int]]] = defaultdict(list)
        for own, known in self.known.items():
            at, keys = windows(words, own)
            near = self.sieves[own][keys & _SIEVE]
            for first, key in zip(at[near].tolist(), keys[near].tolist(), strict=True):
                if key in known:
                    text = int(words.text[first])
                    start = first - int(words.first[text])
                    for item in known[key].get(_spelled(part, words, first, own), ()):
                        runs = found[text, item, own]  # starts only rise within a width
                        if runs and start <= runs[-1][1] + 1:
                            runs[-1][1] = start + own - 1
                        else:
                            runs.append([start, start + own - 1])
        out = defaultdict(list)
        for (text, item, _), runs in found.items():
            out[text] += [(item, *run) for run in runs]
        return out


def _verdict(hits: list[tuple[str, int, int]], n_words: int) -> tuple[int, int, str, bool]:
    inside = {i for _, first, last in hits for i in range(first, last + 1)}
    items = sorted({item for item, _, _ in hits})
    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
    return len(inside), len(items), digest, bool(inside) and 20 * len(inside) >= n_words


def _cut(text: str, hits: list[tuple[str, int, int]]) -> str:
    """The text without the words that were hit and what stands between them."""
    data = text.encode()
    part = next(slices(pa.array([text])))
    words, pieces, done = find_words(part, ASCII_PUNCTUATION), [], 0
    for first, last in sorted((first, last) for _, first, last in hits):
        if words.end[last] > done:
            pieces.append(data[done : max(done, words.start[first])])
            done = int(words.end[last])
    return b"".join([*pieces, data[done:]]).decode()


def _scan(known: WindowSet, text: str, earlier: bool, last: bool, with_text: bool):
    def scan(batch: pa.RecordBatch) -> dict[str, object]:
        texts = batch.column(text)
        hits = [[tuple(h.values()) for h in x] for x in batch.column("hits").to_pylist()] if earlier else [
            [] for _ in range(len(texts))]
        counts = []
        for part in slices(texts):
            words = find_words(part, ASCII_PUNCTUATION, lower=True)
            counts.append(np.diff(words.first))
            for at, found in known.hits(part, words).items():
                hits[part.first + at] += found
        if not last:
            return {"hits": [[dict(zip(("item", "first", "last"), h, strict=True)) for h in x] for x in hits]}
        n_words = np.concatenate(counts)
        n_hit, n_items, digest, bad = zip(*map(_verdict, hits, n_words.tolist()), strict=True)
        out = {"n_words": n_words, "n_hit": n_hit, "n_items": n_items, "items_sha256": digest, "contaminated": bad}
        if with_text:
            out["clean_text"] = [
                _cut(t.as_py(), h) if h else t.as_py() for t, h in zip(texts, hits, strict=True)]
        return out

    return scan


def _blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    """Items with words, in blocks of bounded length; one empty block for an empty benchmark."""
    rows = benchmark.select(F.col(item).cast("string"), text).where(F.col(item).isNotNull() & F.col(text).isNotNull())
    block, size = [], 0
    for name, content in rows.toLocalIterator():
        if block and size + len(content) // 2 > block_words:
            yield block
            block, size = [], 0
        block.append((name, content))
        size += len(content) // 2
    yield block


def mark_benchmark_text(
    df: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item: str = "item_id",
    item_text: str = "text", with_text: bool = False, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``keep`` columns of each row with its words, hit words, items found and verdict.

    ``with_text`` adds ``clean_text``, the text with hit spans cut out. A null
    text has no words; null items and items without words find nothing; items
    repeated under one id count once. Repeated rows are judged one by one, and
    an empty table gives an empty result.
    """
    blocks = _blocks(benchmark, item, item_text, block_words)
    block, scanned = next(blocks), False
    # A text that is kept anyway goes to Python once.
    held = text if text in keep else "_text"
    state = df.select(*keep) if text in keep else df.select(*keep, F.col(text).alias(held))
    for following in blocks:
        state = written(map_batches(
            state, list(dict.fromkeys([*keep, held])), _HITS, _scan(WindowSet(block), held, scanned, False, False)), "benchmark_hits")
        block, scanned = following, True
    results = _VERDICT + ", clean_text string" * with_text
    return map_batches(state, keep, results, _scan(WindowSet(block), held, scanned, True, with_text))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return mark_benchmark_text(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), ["doc_id"])
