"""Delivered CSV files: records across lines, refused names, bad text, and a load from them."""

import csv
import datetime as dt
import io
import os
import random
from collections import defaultdict

import pytest

from rosterspark.model import HIRES
from rosterspark.operators.staging import last_line_per_id
from rosterspark.operators.validation import with_error
from rosterspark.sources import csv_files
from rosterspark.sources.csv_files import read_csv_files, refused_csv_files
from tests.test_plans import plan, shuffled


def _put(folder, name, content, feed="hires", at="20240131T083000.000001Z"):
    path = os.path.join(folder, feed, at)
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "wb") as file:
        file.write(content)


#: Made-up files with quotes, line feeds and commas in all places.
FILES = [
    "", "\n", "a,b\n", "a,b", "a,\n", "a,", ",\n", '""\n', '"a\nb",c\n\nd\n', '"say ""hi""",x\n', '"a"b,c\n', 'a"b,c"\n',
    '"open, to\nthe end', '"open,\nwith a last line feed\n', '"a""', " a , b \n", "é,😀\n", 'x,"\n\n\n",y\nz\n',
    *("".join(random.Random(seed).choices('ab,,"""\n\n é', k=400)) for seed in range(40))]


@pytest.fixture(params=[(3, 1), (40, 1), (100_000, 1), (100_000, 100), (100_000, 100_000)])
def piece_size(spark, request):
    """Cut files into pieces of so many bytes at most, and at least."""
    names = dict(zip(("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), request.param, strict=True))
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_records_equal_the_csv_module(spark, tmp_dir, piece_size):
    files = FILES if spark.conf.get("spark.sql.files.maxPartitionBytes") != "3" else FILES[:24]
    for i, text in enumerate(files):
        _put(tmp_dir, f"{i}.csv", text.encode())
    got = defaultdict(dict)
    for r in read_csv_files(spark, tmp_dir).collect():
        assert r.row_num not in got[r.file_name]
        got[r.file_name][r.row_num] = r.data
    for i, text in enumerate(files):
        wanted = dict(enumerate(csv.reader(io.StringIO(text, newline="\n")), 1))
        assert got[f"{i}.csv"] == wanted, text


def test_files_to_numbered_records(spark, tmp_dir):
    _put(tmp_dir, "a b.csv", b'1,"x\ny"\n\n2\n')
    _put(tmp_dir, "a b.csv", b"3,z", at="20240201T000000.000000Z")
    _put(tmp_dir, "empty.csv", b"")
    _put(tmp_dir, "a.CSV", b"\xff")
    got = sorted((r.delivered_at.astimezone(dt.timezone.utc).isoformat(), r.row_num, r.data)
                 for r in read_csv_files(spark, tmp_dir).where("file_name = 'a b.csv' and feed = 'hires'").collect())
    assert got == [("2024-01-31T08:30:00.000001+00:00", 1, ["1", "x\ny"]), ("2024-01-31T08:30:00.000001+00:00", 2, []),
                   ("2024-01-31T08:30:00.000001+00:00", 3, ["2"]), ("2024-02-01T00:00:00+00:00", 1, ["3", "z"])]
    assert read_csv_files(spark, tmp_dir).count() == 4
    assert [(r.file_name, r.message) for r in refused_csv_files(spark, tmp_dir).collect()] == [
        ("a.CSV", "Only CSV files are allowed")]


def _no_lines(batches):
    for batch in batches:
        assert not batch.num_rows
        yield from ()


def test_small_files_are_read_once(spark, tmp_dir, monkeypatch):
    _put(tmp_dir, "a.csv", b'1,"x\ny"\n2,"z\n')
    monkeypatch.setattr(csv_files, "_summarise", _no_lines)
    assert sorted((r.row_num, r.data) for r in read_csv_files(spark, tmp_dir).collect()) == [(1, ["1", "x\ny"]), (2, ["2", "z\n"])]


def test_records_are_not_shuffled(spark, tmp_dir):
    _put(tmp_dir, "a.csv", b"1,Ann\n" * 50_000)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        text = plan(read_csv_files(spark, tmp_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and not shuffled(text)


def test_carriage_returns_are_text(spark, tmp_dir):
    _put(tmp_dir, "a.csv", b'"a"b\r\nc,d\r\n')
    assert sorted(r.data for r in read_csv_files(spark, tmp_dir).collect()) == [["ab\r"], ["c", "d\r"]]


def test_bad_text_fails(spark, tmp_dir):
    _put(tmp_dir, "bad.csv", b"1,caf\xe9\n")
    with pytest.raises(Exception, match="not valid UTF-8"):
        read_csv_files(spark, tmp_dir).collect()


def test_files_can_be_loaded(spark, tmp_dir):
    rows = "".join(f"{n % 1000},P{n},2021-01-01T00:00:00Z,1,1\n" for n in range(25_000))
    _put(tmp_dir, "many.csv", rows.encode())
    records = read_csv_files(spark, tmp_dir).withColumnsRenamed({"row_num": "line_no", "data": "fields"})
    staged = last_line_per_id(with_error(records, HIRES), HIRES)
    assert {r.id: r.name for r in staged.collect()} == {str(n % 1000): f"P{n}" for n in range(24_000, 25_000)}
