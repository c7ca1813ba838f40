"""Round trips of archives and token files."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from tokenizers import Tokenizer

from rosterspark.llm.token_files import (
    PieceEncoder, _encode, encode_and_read, pack, read_blocks, tokenizer_path, unpack, write_block,
)
from rosterspark.llm.warc import read_archives, write_archives
from rosterspark.llm.words import slices
from tests.llm.conftest import TEXTS

SPACES = ["a  b", "a   b ", "\n \n x", " \n", "it's  don't 'll x", "a\x1c b \x1c", "x\n\ny", "Ab,!? c.\nDe", "<|endoftext|> a", "日本 語 ١٢ ³",
          "a  ", " ", "x ", "é.É,ÿ!×÷.", "a  \u00a0x \u3000y", "fin.\n\nÀ la ", "…. .a,b c.d", "I'll.We've", "\n.\n a", "ñ\nñ"]


def test_packed_ids_come_back():
    draw = np.random.default_rng(1)
    for n in (0, 1, 7, 5000):
        ids = draw.integers(0, 1 << 62, n, dtype=np.uint64) >> draw.integers(0, 62, n).astype(np.uint64)
        ids[n // 2 : n // 2 + 1] = 2**64 - 1
        words, escapes = pack(ids)
        assert (unpack(words, escapes, n) == ids).all()
    assert len(pack(np.zeros(60, np.uint64))[0]) == 1


def test_damage_is_an_error():
    block = write_block([1], np.array([3]), np.array([5, 6, 7])) + b"S8B\n"
    assert next(read_blocks(block))[2].tolist() == [5, 6, 7]
    broken = bytearray(block)
    broken[-8] ^= 1
    with pytest.raises(ValueError):
        list(read_blocks(bytes(broken)))


def test_pieces_give_the_ids_of_whole_texts():
    whole, pieces = Tokenizer.from_file(tokenizer_path()), PieceEncoder(tokenizer_path(), limit=20)
    texts = [t or "" for t in TEXTS] + SPACES
    for _ in range(2):  # the second time, pieces are known or forgotten
        sizes, ids = pieces.encode(next(slices(pa.array(texts))), 0)
        wanted = [whole.encode(t, add_special_tokens=False).ids + [0] for t in texts]
        assert sizes.tolist() == [len(w) for w in wanted] and ids.tolist() == [i for w in wanted for i in w]


def test_tasks_of_a_worker_share_an_encoder(monkeypatch):
    made, start = [], PieceEncoder.__init__
    monkeypatch.setattr(PieceEncoder, "__init__", lambda self, *a: made.append(self) or start(self, *a))
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["some text"])], names=["key", "text"])
    sent = cloudpickle.dumps(_encode(tokenizer_path(), 0, 1000))
    records = [next(cloudpickle.loads(sent)(iter([batch])))["record"] for _ in range(3)]
    assert len(made) <= 1 and records[0] == records[1] == records[2]


def test_token_files_list_documents_in_order(rows, no_rows):
    whole, start = Tokenizer.from_file(tokenizer_path()), 0
    found = {r["doc_id"]: tuple(r)[1:] for r in encode_and_read(rows.repartition(5), tokenizer_path()).collect()}
    for i, text in enumerate(TEXTS):
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert encode_and_read(no_rows, tokenizer_path()).count() == 0


def test_archives_give_pages_back(spark, tmp_dir):
    pages = [(1, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/ x\r\ny", None), (4, "u", ""), (5, "u", "x" * 300_000),
             (5, "u", "x" * 300_000), (6, "u", "single")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, f"{tmp_dir}/a", records_per_file=3)
    found = read_archives(spark, f"{tmp_dir}/a").orderBy("page_id").collect()
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in found] == [
        (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None), (5, "response", None),
        (6, "response", None)]
    for r, (_, _, html) in zip(found, pages, strict=True):
        assert r["payload_bytes"] == len((html or "").encode())
        assert r["payload"] is None or bytes(r["payload"]).decode() == (html or "")
        assert len(r["payload_digest"]) == 32
    assert found[0]["payload_digest"] == found[1]["payload_digest"]
    assert hashlib.sha1(b"single").digest().hex() == __import__("base64").b32decode(found[-1]["payload_digest"]).hex()
    write_archives(table.where("false"), f"{tmp_dir}/b")
    assert read_archives(spark, f"{tmp_dir}/b").count() == 0
