"""Language identification by n-gram filters that answer for all languages at once.

A Bloom filter per language would need one lookup for each. Here every slot
holds a bit for each language, so the slots of an n-gram, joined by AND, give
the set of all languages that may contain it. Counting those bits over a text
gives each language's number of known n-grams; the share that the filter's
fill would let through by chance is taken off, and the largest count wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.llm.tables import map_batches, read
from rosterspark.llm.words import ASCII_PUNCTUATION, Slice, mix, slices

UNKNOWN = "und"

#: Bytes of an n-gram; letters outside ASCII take two or more.
GRAM = 5
HASHES = 2
#: Characters from which a text without a single known n-gram is in no known language.
TELLING = 20

_PLAIN = np.where(ASCII_PUNCTUATION | ((np.arange(256) >= 0x30) & (np.arange(256) < 0x3A)), 0x20, np.arange(256)).astype(
    np.uint64)


def _grams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text number and packed bytes of every n-gram; digits and marks count as spaces."""
    plain = _PLAIN[part.data]
    n = len(plain) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    packed = plain[:n].copy()
    for i in range(1, GRAM):
        packed = (packed << np.uint64(8)) | plain[i : i + n]
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    whole = text[:n] == text[GRAM - 1 :]
    return text[:n][whole], packed[whole]


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; digits, fractions and other numbers aren't."""
    return any(map(str.isalpha, text or ""))


@dataclass(frozen=True)
class LanguageFilter:
    """Languages and the slots: one row of language bits per slot."""

    languages: list[str]
    slots: np.ndarray

    @classmethod
    def build(cls, languages: list[str], grams: np.ndarray, member: np.ndarray, slots_per_gram: int = 12) -> LanguageFilter:
        """``member`` says for each n-gram and language whether it belongs."""
        size = 1 << max(10, int(len(grams) * slots_per_gram).bit_length())
        slots = np.zeros((size, (len(languages) + 7) // 8), np.uint8)
        bits = np.packbits(member, axis=1, bitorder="little") if len(grams) else slots[:0]
        for at in cls._places(grams, size):
            np.bitwise_or.at(slots, at, bits)
        return cls(languages, slots)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        h = mix(grams)
        return [(h >> np.uint64(24 * i)) & np.uint64(size - 1) for i in range(HASHES)]

    def chance(self) -> np.ndarray:
        """Per language, the share of foreign n-grams that the filter lets through."""
        return self.bits_of(self.slots).mean(axis=0) ** HASHES

    def bits_of(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(rows, axis=1, count=len(self.languages), bitorder="little")

    def counts(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Per text, its n-grams and how many of them each language contains."""
        text, grams = _grams(part)
        first, *rest = self._places(grams, len(self.slots))
        held = self.slots[first]
        for at in rest:
            held = held & self.slots[at]
        found = np.zeros((len(part), len(self.languages)))
        every = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        for i in range(held.shape[1]):
            tally = np.bincount(text * 256 + held[:, i], minlength=256 * len(part)).reshape(-1, 256)
            own = found[:, 8 * i : 8 * i + 8]
            own += (tally @ every)[:, : own.shape[1]]
        return np.bincount(text, minlength=len(part)), found

    def predict(self, texts: pa.Array) -> dict[str, object]:
        """Language and score of each text."""
        if not self.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        chance, best, score = self.chance(), [], []
        for part in slices(pc.utf8_lower(texts)):
            total, found = self.counts(part)
            found = np.maximum(found - total[:, None] * chance, 0) / np.maximum(1 - chance, 1e-9)
            best.append(found.argmax(axis=1))
            score.append(found.max(axis=1) / np.maximum(found.sum(axis=1), 1e-9))
        names = [
            self.languages[i] if has_letter(text) else UNKNOWN
            for i, text in zip(np.concatenate(best), texts.to_pylist(), strict=True)]
        sure = np.clip(np.concatenate(score), 0, 1)
        return {"lang_pred": names, "score": np.where(np.array(names) == UNKNOWN, 0.0, sure)}


def _count_grams(batch: pa.RecordBatch) -> dict[str, object]:
    counted = []
    for part in slices(pc.utf8_lower(batch.column("text"))):
        text, grams = _grams(part)
        borders = np.searchsorted(text, np.arange(len(part) + 1))
        counted += [np.unique(grams[a:b], return_counts=True) for a, b in zip(borders[:-1], borders[1:], strict=True)]
    pairs = [[{"gram": g, "n": n} for g, n in zip(g.tolist(), n.tolist(), strict=True)] for g, n in counted]
    return {"grams": pairs}


def fit_languages(
    df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 500,
    min_count: int = 3, min_share: float = 0.25,
) -> LanguageFilter:
    """Learn a filter from labelled rows.

    Learns from about ``rows_per_language`` rows of each language, chosen by
    their key's hash. An n-gram belongs to the languages in which it is at
    least ``min_share`` times as frequent as where it is most frequent, and
    occurs ``min_count`` times or more. Rows without text or language are left
    out; with none left, the filter knows no language and every text is ``und``.
    """
    labelled = df.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = labelled.groupBy(F.col(lang).alias("lang")).count().collect()
    if not sizes:
        return LanguageFilter.build([], np.zeros(0, np.uint64), np.zeros((0, 0), bool))
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], min(1.0, rows_per_language / row["count"]))])
    draw = F.pmod(F.xxhash64(key), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    pairs = map_batches(sample, ["lang"], "grams array<struct<gram:long,n:long>>", _count_grams)
    counts = pairs.select("lang", F.inline("grams")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counts.where(F.col("n") >= min_count).toPandas()
    languages = sorted({row["lang"] for row in sizes})
    grams, at = np.unique(table["gram"].to_numpy(np.uint64), return_inverse=True)
    rate = np.zeros((len(grams), len(languages)))
    rate[at, np.searchsorted(languages, table["lang"].to_numpy(str))] = table["n"]
    rate /= np.maximum(rate.sum(axis=0), 1)
    member = (rate > 0) & (rate >= min_share * rate.max(axis=1, keepdims=True, initial=0))
    return LanguageFilter.build(languages, grams, member)


def identify_language(df: DataFrame, model: LanguageFilter, keep: list[str], text: str = "text") -> DataFrame:
    """``keep`` columns of each row with ``lang_pred`` and a ``score`` from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0. One that no
    language knows gets the first language with score 0. Only the text counts,
    repeated rows agree and an empty table gives an empty result.
    """
    return map_batches(
        df.select(*dict.fromkeys([*keep, text])), keep, "lang_pred string, score double", lambda b: model.predict(b.column(text)))


def in_known_language(model: LanguageFilter, text: str = "text") -> Column:
    """Whether a text has a letter and, if long enough to tell, an n-gram that some language has.

    As a condition it hands only the text to Python. A filter without languages,
    as of a table without labels, asks for a letter alone.
    """

    def known(texts: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([has_letter(t) for t in texts.to_pylist()], pa.bool_())
        found = model.predict(texts)
        short = pc.fill_null(pc.less(pc.utf8_length(texts), TELLING), True).to_numpy(zero_copy_only=False)
        return pa.array((np.array(found["lang_pred"]) != UNKNOWN) & ((found["score"] > 0) | short), pa.bool_())

    return F.arrow_udf(known, "boolean")(F.col(text))


def training_rows(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows to learn from; a quarter, chosen by the key's checksum, is held out."""
    return df.where(~held_out(key))


def held_out(key: str):
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    documents = read(spark, data_dir, "documents")
    found = identify_language(documents, fit_languages(training_rows(documents)), ["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
