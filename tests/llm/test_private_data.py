"""Personal data against plain regular expressions. All names and numbers are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from rosterspark.llm.private_data import KINDS, find_private_data, fit_judge, redact

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.c_d@e.f, 1.2.3.4.5.6.7.8 é x@y.zz", "4111 1111 1111 1111 4111-1111-1111-1111", "+1 (555) 123-4567 or 999.1.1.1",
    "1" * 30_000, "a" * 50_000, "1.2.3.4 " * 700, "0001.2.3.004", "😀 a@b.cd 😀 +4912345678901", None, "", "4111111111111112",
]


def valid(kind, span):
    digits = [int(c) for c in span if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in span.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


@pytest.fixture(scope="module")
def judge(spark):
    return fit_judge(spark)


def test_plain_spans_match_plain_python(spark, judge):
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")
    for r in find_private_data(docs, judge, ["doc_id"]).collect():
        text = TEXTS[r["doc_id"]] or ""
        wanted = [(m.start(), KINDS.index(k), m.end()) for k in PLAIN for m in re.finditer(PLAIN[k], text) if valid(k, m[0])]
        assert [(x["start"], x["kind"], x["end"]) for x in r["base"]] == sorted(wanted)
        assert set(r["base"]) <= set(r["found"])
    assert find_private_data(docs.where("false"), judge, ["doc_id"]).count() == 0


def test_context_decides_on_loose_spans(spark, judge):
    docs = spark.createDataFrame(
        [(1, "please call (055) 123-4567 soon"), (2, "see order no. (055) 123-4567 now"), (3, "ann (at) example.net")], "doc_id long, text string")
    found = find_private_data(docs, judge, ["doc_id", "text"]).withColumn("clean", redact(F.col("text"), F.col("found")))
    assert [r["clean"] for r in found.orderBy("doc_id").collect()] == [
        "please call [phone] soon", "see order no. (055) 123-4567 now", "[email]"]


def test_credentials_and_account_numbers_are_found(spark, judge):
    # All values are made up for the test.
    personal = [
        ('he wrote token = "24be07c1d9a35f6812e4b07dc9a1f3567be20d84" there', "secret"), ("password=hG7x2LqP9vTz4RbN8cWd", "secret"),
        ("my IBAN XX12 3456 7890 1234 5678 90 is", "id"), ("SSN: 123-45-6789", "id")]
    other = ["see the-old-mill-by-the-river-2021 for more", "fixed in commit 24be07c1d9a35f6812e4b07dc9a1f3567be20d84",
             "part 123-45-6789", "a" * 50_000, "a1-" * 3]
    docs = spark.createDataFrame(enumerate([*[t for t, _ in personal], *other]), "doc_id long, text string")
    found = find_private_data(docs, judge, ["doc_id"]).orderBy("doc_id").collect()
    assert [[KINDS[x["kind"]] for x in r["found"]] for r in found] == [[k] for _, k in personal] + [[]] * len(other)
