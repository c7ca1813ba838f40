"""Delivered CSV files as numbered records.

Files lie under ``<folder>/<feed>/<time of delivery>/<file name>``, the time
in UTC as in ``20240131T083000.000000Z``.

A large file is read in pieces by several tasks.  A quoted field may hold line
feeds, so whether a line starts a record depends on all quotes before it.  A
first pass therefore cuts each piece into records twice, as if it began outside
a quoted field and as if it began inside one, and keeps only the number of
records and the text that goes over the piece's ends.  Taken in order, these
tell for each piece which of the two holds and how many records come before it.
A second pass then reads all records of all pieces at once.

Files that are too small to be cut into pieces are read once, without the first
pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rosterspark.functions import split_csv_line
from rosterspark.model import CSV_SUFFIX, MSG_REFUSED_FILE
from rosterspark.operators.lines import is_refused
from rosterspark.session import state_dir

DELIVERY_TIME = "yyyyMMdd'T'HHmmss.SSSSSSX"
# A line, begun outside a quoted field, that ends inside one: whole fields, then one that isn't closed.
_LEFT_OPEN = r'(?s)^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+"(?:[^"]++|"")*+\z'

_SIDES = ("outside", "inside")
_WAY = pa.struct([("records", pa.int64()), ("head", pa.string()), ("tail", pa.string()), ("open", pa.bool_())])
_PIECE = pa.schema([*((c, pa.int64()) for c in ("file", "length", "piece", "begin", "bytes")), *((side, _WAY) for side in _SIDES)])
_JOINED = pa.schema([
    ("file", pa.int64()), ("piece", pa.int64()), ("inside", pa.bool_()), ("row_num", pa.int64()), ("text", pa.string())])


class _Records:
    """Cuts the lines of one piece into records, given whether it begins inside a quoted field."""

    def __init__(self, inside: bool):
        self.inside, self.records = inside, 0
        self.head = self.tail = None  # text of records that began before the piece, or go on after it
        self._last: list[str] = []  # lines of the last record so far

    def take(self, lines: list[str], opens: np.ndarray, stays: np.ndarray) -> list[str]:
        """Records that began in the piece and are known to be whole after these lines.

        ``opens`` and ``stays`` say whether a line ends inside a quoted field if
        it begins outside or inside one.
        """
        inside, at = np.empty(len(lines), bool), 0
        for i in np.flatnonzero(opens | ~stays).tolist():
            inside[at : i + 1] = self.inside
            self.inside, at = bool((stays if self.inside else opens)[i]), i + 1
        inside[at:] = self.inside
        starts = np.flatnonzero(~inside).tolist()
        if not starts:
            self._last += lines
            return []
        before = "\n".join(self._last + lines[: starts[0]])
        whole = ["\n".join(lines[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        if self.records:
            whole.insert(0, before)
        else:
            self.head = before
        self.records, self._last = self.records + len(starts), lines[starts[-1] :]
        return whole

    def finish(self) -> list[str]:
        """The last record, if it ends with the piece."""
        rest = "\n".join(self._last)
        if not self.records:
            self.head = rest
        elif self.inside:
            self.tail = rest
        else:
            return [rest]
        return []


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Neighbouring lines of one piece."""
    for batch in batches:
        piece = batch["piece"].to_numpy()
        borders = [0, *(np.flatnonzero(piece[1:] != piece[:-1]) + 1).tolist(), len(piece)]
        for a, b in zip(borders[:-1], borders[1:], strict=True):
            if b > a:
                yield int(piece[a]), batch.slice(a, b - a)


def _columns(lines: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    return lines["line"].to_pylist(), *(lines[c].to_numpy(zero_copy_only=False) for c in ("opens", "stays"))


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece what both ways of cutting it leave over."""
    for key, runs in groupby(_runs(batches), itemgetter(0)):
        ways, size = [_Records(False), _Records(True)], 0
        for _, run in runs:
            columns = _columns(run)
            size += int(run["bytes"].to_numpy().sum())
            for way in ways:
                way.take(*columns)
        for way in ways:
            way.finish()
        made = [{"records": w.records, "head": w.head, "tail": w.tail, "open": w.inside} for w in ways]
        yield pa.RecordBatch.from_pylist([
            {"piece": key, "bytes": size, **{c: run[c][0].as_py() for c in ("file", "length", "begin")},
             **dict(zip(_SIDES, made, strict=True))}], _PIECE)


def _never_closed(text: str, size: int, length: int) -> str:
    """A record whose quoted field goes on to the end of the file, with the last line feed if there is one."""
    return text + "\n" * (size <= length)


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where each piece of a file begins, and the records that lie in several pieces or are never closed."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for file, pieces in groupby(rows, itemgetter("file")):
        inside, before, size, out, parts = False, 0, 0, [], []
        for piece in pieces:
            out.append({"piece": piece["piece"], "inside": inside, "row_num": before})
            found = piece[_SIDES[inside]]
            if inside:
                parts.append(found["head"])
                if found["records"] or not found["open"]:
                    out.append({"file": file, "row_num": before, "text": "\n".join(parts)})
            if found["tail"] is not None:
                parts = [found["tail"]]
            inside, before, size = found["open"], before + found["records"], size + piece["bytes"]
        if inside:
            out.append({"file": file, "row_num": before, "text": _never_closed("\n".join(parts), size, piece["length"])})
        yield pa.RecordBatch.from_pylist(out, _JOINED)


def _numbered(file: int, first: int, texts: list[str]) -> pa.RecordBatch:
    """Records of a file that follow each other."""
    numbers = np.arange(first, first + len(texts))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(texts), file)), pa.array(numbers), pa.array(texts, pa.string())], names=["file", "row_num", "text"])


def _read_pieces(keys: np.ndarray, inside: np.ndarray, before: np.ndarray) -> Callable:
    """Number the records that lie within one piece, given how each piece begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, runs in groupby(_runs(batches), itemgetter(0)):
            at = np.searchsorted(keys, key)
            way, number = _Records(bool(inside[at])), int(before[at]) + 1
            for _, lines in runs:
                file, texts = lines["file"][0].as_py(), way.take(*_columns(lines))
                yield _numbered(file, number, texts)
                number += len(texts)
            yield _numbered(file, number, way.finish())

    return run


def _read_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the records of files that are one piece each."""
    for _, runs in groupby(_runs(batches), itemgetter(0)):
        way, number, size = _Records(False), 1, 0
        for _, lines in runs:
            file, length, texts = lines["file"][0].as_py(), lines["length"][0].as_py(), way.take(*_columns(lines))
            yield _numbered(file, number, texts)
            number, size = number + len(texts), size + int(lines["bytes"].to_numpy().sum())
        last = way.finish()
        yield _numbered(file, number, [_never_closed(way.tail, size, length)] if way.inside else last)


def _path() -> Column:
    return F.col("_metadata.file_path")


def _lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Lines of files that are one piece each, and of larger ones.

    Each has the piece that it lies in and what it does to a quoted field.
    """
    text, quoted = F.col("value"), F.instr("value", '"') > 0
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*{CSV_SUFFIX}").option("lineSep", "\n")
    begin, length = F.col("_metadata.file_block_start"), F.col("_metadata.file_size")
    valid = F.when(F.is_valid_utf8(text), text).otherwise(F.raise_error(F.concat(_path(), F.lit(" is not valid UTF-8"))))
    # Spark never makes pieces smaller than this. The size of a file is known before it is opened.
    conf = spark._jsparkSession.sessionState().conf()
    whole = length <= min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    return tuple(reader.text(folder).where(some).select(
        F.xxhash64(_path()).alias("file"), length.alias("length"), F.xxhash64(_path(), begin).alias("piece"), begin.alias("begin"),
        valid.alias("line"), (F.octet_length(text) + 1).cast("long").alias("bytes"), (quoted & text.rlike(_LEFT_OPEN)).alias("opens"),
        (~quoted | F.concat(F.lit('"'), text).rlike(_LEFT_OPEN)).alias("stays")) for some in (whole, ~whole))


def _files(spark: SparkSession) -> DataFrameReader:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true")


def _deliveries(files: DataFrame) -> DataFrame:
    """Files by number, with the feed, name and time that their path tells."""
    parts = F.split("path", "/")
    return files.select(
        F.xxhash64(_path()).alias("file"), F.element_at(parts, -3).alias("feed"), F.element_at(parts, -1).alias("file_name"),
        F.to_timestamp(F.element_at(parts, -2), DELIVERY_TIME).alias("delivered_at"))


def read_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """feed, file_name, delivered_at, row_num and data of every record.

    ``row_num`` counts all records of a file from 1, blank and ragged ones too.
    A record has to fit into a task's memory, a file doesn't; Spark's
    ``spark.sql.files.maxPartitionBytes`` sets the size of pieces.  Files with
    other names than ``*.csv`` give no rows (see ``refused_csv_files``).  One that
    isn't valid UTF-8 fails the job.
    """
    scratch, (whole, cut) = state_dir(spark, "csv_pieces"), _lines(spark, folder)
    # Spark takes a list of files for as large as the files are. Stored, it is small enough to join without a shuffle of all records.
    _deliveries(_files(spark).option("pathGlobFilter", f"*{CSV_SUFFIX}").load(folder)).repartition("file").write.parquet(f"{scratch}/files")
    in_order = cut.mapInArrow(_summarise, from_arrow_schema(_PIECE)).repartition("file").sortWithinPartitions("file", "begin")
    in_order.mapInArrow(_join_pieces, from_arrow_schema(_JOINED)).write.parquet(f"{scratch}/joined")
    joined = spark.read.parquet(f"{scratch}/joined")
    # Tasks get 17 bytes for each piece, whatever it holds.
    begins = joined.where("piece is not null").select("piece", "inside", "row_num").toPandas().sort_values("piece")
    numbered = "file long, row_num long, text string"
    within = cut.mapInArrow(_read_pieces(*(begins[c].to_numpy() for c in ("piece", "inside", "row_num"))), numbered)
    records = whole.mapInArrow(_read_whole, numbered).unionByName(within).unionByName(
        joined.where("piece is null").select("file", "row_num", "text"))
    return records.join(spark.read.parquet(f"{scratch}/files"), "file").select(
        "feed", "file_name", "delivered_at", "row_num", split_csv_line(F.col("text")).alias("data"))


def refused_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files that are not read because of their name, with the reason."""
    names = _deliveries(_files(spark).load(folder)).select("feed", "file_name", "delivered_at")
    return names.where(is_refused(F.col("file_name"))).withColumn("message", F.lit(MSG_REFUSED_FILE))
