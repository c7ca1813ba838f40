"""Web archives with Zstandard: one frame per record, one dictionary per file.

A file begins with a skippable frame that holds the dictionary with which all
its records are compressed; each record is a frame of its own, so a reader can
start at any of them. Payloads that occur more than once are stored once: the
other pages' records are revisits that name the page which has the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterspark.llm.record_files import read_files, write_records
from rosterspark.llm.tables import new_folder, read, written

#: Little-endian 0x184D2A5D and 0x184D2A50: the dictionary's frame and an empty frame to skip.
DICTIONARY_MAGIC = b"\x5d*M\x18"
MARK = b"P*M\x18\x00\x00\x00\x00"
_SKIPPABLE = re.compile(rb"[\x50-\x5f]\*M\x18")

RECORDS_PER_FILE = 2000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f<>]")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; with ``refers_to`` it is a revisit and leaves the payload out."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_page_uri(page)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: {_page_uri(refers_to)}", f"WARC-Profile: {_REVISIT}"]
    head += [
        f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode().split("\r\n")
    return first, dict(line.split(": ", 1) for line in lines)


def parse(data: bytes) -> dict[str, object]:
    """Fields of a record whose headers, lengths and digest are right; else an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, fields = _headers(head)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields.get('WARC-Record-ID')}: wrong version or length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    length, kind = int(_headers(http)[1]["Content-Length"]), fields["WARC-Type"]
    named = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != length or digest(payload) != named):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its length or digest")
    number = {k: re.fullmatch(r"<urn:page:(-?\d*)>", fields[k])[1] for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    return {
        "page_id": int(number["WARC-Record-ID"]) if number["WARC-Record-ID"] else None,
        "url": fields.get("WARC-Target-URI"), "payload_bytes": length, "payload_digest": named, "record_type": kind,
        "refers_to": int(number["WARC-Refers-To"]) if "WARC-Refers-To" in number else None,
        "payload": payload if kind == "response" else None,
    }


def read_archive(content: bytes) -> Iterator[dict[str, object]]:
    """Records of an archive file, decoded with the dictionary in its leading frame."""
    reader, at, view = zstandard.ZstdDecompressor(), 0, memoryview(content)
    while at < len(content):
        if _SKIPPABLE.match(content, at):
            size = struct.unpack_from("<I", content, at + 4)[0]
            if content[at : at + 4] == DICTIONARY_MAGIC:
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content[at + 8 : at + 8 + size]))
            at += 8 + size
            continue
        frame, pieces = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(content):
                raise ValueError("the last record is cut off")
            pieces.append(frame.decompress(view[at : at + 16384]))
            at = min(at + 16384, len(content))
        at -= len(frame.unused_data)
        yield parse(b"".join(pieces))


def train_dictionary(pages: DataFrame, payload: str, sample_pages: int, size: int = 32768) -> bytes:
    """A dictionary from at most ``sample_pages`` pages of up to 64 KB; from a bare record if those are too few."""
    short = pages.where(F.octet_length(payload).between(1, 65536)).select(payload).limit(sample_pages)
    samples = [record(0, "https://example.net/", row[0].encode(), None, "2000-01-01T00:00:00Z") for row in short.collect()]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return record(0, "https://example.net/", b"<!DOCTYPE html><html><head><title>", None, "2000-01-01T00:00:00Z")


def plan_records(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int) -> DataFrame:
    """Each page with the page that its record refers to, if it repeats a payload."""
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    repeated = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    # From a written table the join shuffles both sides plainly, so Spark can split a payload that very many pages share.
    joined = rows.join(written(repeated, "repeated_payloads"), "digest", "left")
    return joined.select("page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder")).alias("refers_to"))


def write_archives(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0,
    date: str = "2000-01-01T00:00:00Z", sample_pages: int = 300, records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a record for each page to new archive files in ``folder``.

    Of the pages with equal payloads of ``least_bytes`` or more, the one with
    the largest key holds the payload and the others refer to it; rows that
    repeat that key hold it too. A null payload is empty, a null url is left
    out, other columns play no part and an empty table gives no record.
    """
    dictionary = train_dictionary(pages, payload, sample_pages)
    leading = DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        count = 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                frames = []
                for row in batch.slice(start, 256).to_pylist():
                    if count % (records_per_file - 1) == 0:  # the writer starts a new file here
                        frames.append(leading)
                    data = record(row["page_id"], row["url"], row["payload"].encode(), row["refers_to"], date)
                    frames.append(writer.compress(data))
                    count += 1
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["record"])

    records = plan_records(pages, key, url, payload, least_bytes).mapInArrow(run, "record binary")
    write_records(records, "record", folder, MARK, records_per_file)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in a folder."""
    schema = (
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", payload binary" * with_payload)
    types = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for row in read_archive(content.as_py()):
                    rows.append({name: row[name] for name in types.names})
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, types)

    return read_files(spark, folder).select("content").mapInArrow(run, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records read back from the archives."""
    folder = new_folder(spark, "archives")
    write_archives(read(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, with_payload=False).drop("url")
