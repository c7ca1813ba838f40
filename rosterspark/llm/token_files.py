"""Token ids of documents in word-aligned binary files.

Ids are packed by Simple-8b: each 64-bit word spends four bits on a selector
and sixty on as many equally wide ids as fit. Ids too wide for a word are
escapes, kept beside it. Blocks of neighbouring documents carry the documents'
keys and lengths, so a reader finds any document by sums and unpacks a whole
block with a few array operations.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.llm.record_files import read_files, write_records
from rosterspark.llm.tables import map_arrow, new_folder, read, small_batches, written
from rosterspark.llm.words import Slice, slices, span_hashes

#: How many ids a word may hold, by selector; selector 0 marks an escape.
COUNTS = [0, *sorted({60 // bits for bits in range(1, 61)})]
WIDTHS = [0, *(60 // n for n in COUNTS[1:])]

MAGIC, MARK = b"S8B1", b"S8B\n"
_HEAD = struct.Struct("<4sIIII")

BLOCK_BYTES = 1 << 19
BLOCKS_PER_FILE = 32

TOKENIZER = "byte_bpe_50k.json"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escapes that hold the ids."""
    ids = np.asarray(ids, np.uint64)
    need = np.frexp(ids.astype(np.float64))[1]
    wide = need > 53  # a float says no more about their width
    escapes = ids[wide]
    ids, need = np.where(wide, np.uint64(0), ids), np.where(wide, 61, need)
    n, padded = len(ids), np.concatenate([need, np.zeros(COUNTS[-1], need.dtype)]).astype(np.uint8)
    selector, widest = np.zeros(n, np.int64), padded[:n].copy()
    for s in range(1, len(COUNTS)):
        for i in range(COUNTS[s - 1], COUNTS[s]):  # the widest of so many ids from each one on
            np.maximum(widest, padded[i : i + n], out=widest)
        selector[widest <= WIDTHS[s]] = s
    steps = np.maximum(np.array(COUNTS)[selector], 1).tolist()
    starts, at, end = [], 0, len(steps)
    while at < end:
        starts.append(at)
        at += steps[at]
    first = np.array(starts, np.int64)
    selector = selector[first]
    words = selector.astype(np.uint64) << np.uint64(60)
    ids = np.concatenate([ids, np.zeros(COUNTS[-1], np.uint64)])
    for s in np.unique(selector[selector > 0]).tolist():
        own = np.flatnonzero(selector == s)
        for i in range(COUNTS[s]):
            words[own] |= ids[first[own] + i] << np.uint64(i * WIDTHS[s])
    return words, escapes


def unpack(words: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that the words and escapes hold."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.maximum(np.array(COUNTS)[selector], 1)
    first = np.cumsum(held) - held
    ids = np.zeros(int(held.sum()), np.uint64)
    for s in np.unique(selector).tolist():
        own = np.flatnonzero(selector == s)
        if not s:
            ids[first[own]] = escapes
        for i in range(COUNTS[s]):
            ids[first[own] + i] = (words[own] >> np.uint64(i * WIDTHS[s])) & np.uint64((1 << WIDTHS[s]) - 1)
    return ids[:n]


def write_block(keys: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block: header, keys, lengths, words and escapes."""
    words, escapes = pack(ids)
    known = np.array([k is not None for k in keys], np.uint8)
    return b"".join([
        _HEAD.pack(MAGIC, len(keys), len(words), len(escapes), zlib.crc32(words.tobytes())), known.tobytes(),
        np.array([k or 0 for k in keys], "<i8").tobytes(), np.asarray(lengths, "<u8").tobytes(),
        words.astype("<u8").tobytes(), escapes.astype("<u8").tobytes(),
    ])


def read_blocks(content: bytes) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Keys, lengths and ids of each block of a file; damage raises an error."""
    at = 0
    while at < len(content):
        magic, docs, words, escapes, crc = _HEAD.unpack_from(content, at)
        if magic != MAGIC:
            raise ValueError(f"no block begins at byte {at}")
        at += _HEAD.size
        parts = []
        for kind, n in (("u1", docs), ("<i8", docs), ("<u8", docs), ("<u8", words), ("<u8", escapes)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        known, keys, lengths, packed, wide = parts
        if zlib.crc32(packed.tobytes()) != crc or content[at : at + len(MARK)] != MARK:
            raise ValueError(f"the block that ends at byte {at} is damaged")
        at += len(MARK)
        ids = unpack(packed, wide, int(lengths.sum()))
        yield [k if ok else None for k, ok in zip(keys.tolist(), known.tolist(), strict=True)], lengths, ids


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a letter from A to Z or to one of two bytes from À to ÿ."""
    found = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    found[accented] = found[accented + 1] = True
    return found


class PieceEncoder:
    """Encodes texts by pieces, each distinct piece once.

    The tokenizer never joins characters across a space that comes before
    another kind of character, nor a letter, a mark and a line break, so a text's
    ids are those of its pieces. Ids of about ``limit`` pieces are remembered in
    arrays, some 40 bytes each, by the 64-bit hash of the piece.
    """

    def __init__(self, tokenizer_file: str, limit: int = 700_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_file), limit
        added = self.tokenizer.get_added_tokens_decoder().values()
        #: Whether a plain word goes to the model as it is, with a character for each byte.
        self.direct = (self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
                       and not any(token.content.isalpha() for token in added))
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        self.characters = np.arange(256, dtype="<u4")
        self.characters[others] = 256 + np.arange(len(others))
        self.known, self.uses = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    @staticmethod
    def _starts(part: Slice, letters: np.ndarray) -> np.ndarray:
        """First byte of each piece."""
        data, filled = part.data, part.offsets[:-1][np.diff(part.offsets) > 0]
        mark, line = np.isin(data, np.frombuffer(b".,!?", np.uint8)), data == 0x0A
        begins = np.zeros(len(data), bool)
        # A space of several bytes may start with one of the last four.
        begins[:-1] = (data[:-1] == 0x20) & (data[1:] > 0x20) & ~np.isin(data[1:], np.array([0xC2, 0xE1, 0xE2, 0xE3], np.uint8))
        begins[:-1] |= line[:-1] & letters[1:]
        begins[part.offsets[1:] - 1] = False  # what follows is another text
        begins[1:] |= (letters[:-1] & (mark | line)[1:]) | (mark[:-1] & (letters | line)[1:]) | (line[:-1] & letters[1:])
        begins[filled] = True
        return np.flatnonzero(begins)

    def _learn(self, keys: np.ndarray, data: np.ndarray, spans: np.ndarray, words: np.ndarray) -> None:
        """Remember the ids of new pieces; plain words skip the steps before the model, which cost more than the model itself."""
        raw, words = data.tobytes(), words & self.direct
        encoded = iter(self.tokenizer.encode_batch_fast(
            [raw[a:b].decode() for a, b in spans[~words].tolist()], add_special_tokens=False))
        spelled, tokenize = self.characters[data].tobytes().decode("utf-32-le"), self.tokenizer.model.tokenize
        made = [[token.id for token in tokenize(spelled[a:b])] if word else next(encoded).ids
                for (a, b), word in zip(spans.tolist(), words.tolist(), strict=True)]
        size = np.fromiter(map(len, made), np.int64, len(made))
        at = np.searchsorted(self.known, keys)
        self.first = np.insert(self.first, at, np.cumsum(size) - size + len(self.ids))
        self.size, self.known = np.insert(self.size, at, size), np.insert(self.known, at, keys)
        self.uses = np.insert(self.uses, at, 0)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(made), np.uint32)])

    def _fetch(self, at: np.ndarray) -> np.ndarray:
        """All ids of the pieces in these places."""
        size = self.size[at].astype(np.int64)
        return self.ids[np.repeat(self.first[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())]

    def _forget(self) -> None:
        """Keep the pieces that were used most, two thirds of ``limit``, once there are more than ``limit``."""
        if len(self.known) > self.limit:
            often = np.sort(np.argsort(self.uses)[-(self.limit * 2 // 3):])
            self.ids, self.size = self._fetch(often), self.size[often]
            self.first, self.known, self.uses = np.cumsum(self.size, dtype=np.int64) - self.size, self.known[often], self.uses[often] // 2

    def encode(self, part: Slice, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text and all ids, ``end_id`` after each text."""
        self._forget()
        letters = _letters(part.data)
        start = self._starts(part, letters) if len(part.data) else np.zeros(0, np.int64)
        end = np.append(start[1:], len(part.data))[: len(start)]
        keys, example, number = np.unique(span_hashes(part.data, start, end), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        new = self.known[at] != keys if len(self.known) else np.ones(len(keys), bool)
        if new.any():
            a, b = start[example[new]], end[example[new]]
            inside = np.concatenate([[0], np.cumsum(letters)])
            words = (b - a > 1) & (inside[b] - inside[a] == b - a - (part.data[a] == 0x20))
            self._learn(keys[new], part.data, np.stack([a, b], axis=1), words)
        at = np.searchsorted(self.known, keys)
        self.uses[at] += np.bincount(number, minlength=len(keys)).astype(np.uint32)
        before = np.concatenate([[0], np.cumsum(self.size[at][number])])
        ends = before[np.searchsorted(start, part.offsets[1:])]
        return np.diff(ends, prepend=0) + 1, np.insert(self._fetch(at[number]), ends, end_id)


@cache
def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder that all tasks of a worker process use, one after another.

    Spark sends a task's function along with copies of the variables it reads,
    so a dictionary of encoders would be empty in each task; a function of a
    module stays one. A task has one core, so the tokenizer starts no threads.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(tokenizer_file)


def _encode(tokenizer_file: str, end_id: int, block_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for part in slices(batch.column(1), block_bytes):
                record = write_block(keys[part.first : part.first + len(part)], *encoder.encode(part, end_id))
                yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["record"])

    return run


def write_tokens(
    df: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text", end_id: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write the ids of every text, in ascending order of an integer key, to new files in ``folder``.

    A null text is empty and has only its end id. Null keys come first; rows
    that repeat a key keep to each other in no fixed order. Other columns are
    left out, and an empty table gives no block.
    """
    rows = df.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    records = map_arrow(ordered, _encode(tokenizer_file, end_id, block_bytes), "record binary")
    with small_batches(df.sparkSession):
        write_records(records, "record", folder, MARK, BLOCKS_PER_FILE)


def read_tokens(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Documents of a folder: file order, key, ids, their number and checksum.

    ``start`` counts the ids of all documents before one, over all files.
    """
    schema = "part long, piece long, key long, before long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, piece, content in zip(*batch.columns, strict=True):
                before = 0
                for keys, lengths, ids in read_blocks(content.as_py()):
                    ends = np.cumsum(lengths).astype(np.int64)
                    starts, ids = ends - lengths.astype(np.int64), ids.astype("<u4")
                    crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                    columns = [
                        pa.array([part.as_py()] * len(keys), pa.int64()), pa.array([piece.as_py()] * len(keys), pa.int64()),
                        pa.array(keys, pa.int64()), pa.array(starts + before), pa.array(ends - starts),
                        pa.array(crc, pa.int64()),
                    ]
                    if with_ids:
                        offsets = pa.array(np.append(starts, ends[-1]).astype(np.int32))
                        columns.append(pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32))))
                    before += int(ends[-1])
                    yield pa.RecordBatch.from_arrays(columns, names=[x.split()[0] for x in schema.split(", ")])

    found = written(map_arrow(read_files(spark, folder), run, schema), "token_documents")
    totals = found.groupBy("part", "piece").agg(F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", "piece", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    return found.join(offsets, ["part", "piece"]).withColumn("start", F.col("offset") + F.col("before")).drop(
        "before", "offset")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_and_read(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents' ids to token files and list the documents from those files."""
    folder = new_folder(df.sparkSession, "tokens")
    write_tokens(df, folder, tokenizer_file)
    return read_tokens(df.sparkSession, folder, with_ids=False).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the files."""
    return encode_and_read(read(spark, data_dir, "documents"), tokenizer_path())
