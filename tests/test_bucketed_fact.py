"""Merging by bucket gives the same fact and leaves other buckets' files alone; report totals add up."""

from collections import Counter

from rosterspark.model import FACT_SCHEMA
from rosterspark.operators.conform import VALID_HIRE_COLUMNS
from rosterspark.plans.bucketed_fact import BucketedFact, refresh_hires_by_bucket
from rosterspark.plans.merges import refresh_hires
from rosterspark.plans.reports import hired_by_quarter, hired_by_quarter_totals
from tests.builders import fact_row


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _files(fact):
    return {tuple(r) for r in fact.read().select("bucket", "_metadata.file_path", "_metadata.file_modification_time").distinct().collect()}


def test_same_fact_as_the_whole_merge(spark, small_dir):
    assert _rows(refresh_hires_by_bucket(spark, small_dir)) == _rows(refresh_hires(spark, small_dir))


def test_only_changed_buckets_are_written(spark, tmp_dir):
    fact = BucketedFact(spark, f"{tmp_dir}/fact", buckets=8)
    fact.create(spark.createDataFrame([fact_row(i, f"P{i}", "2021-01-01 00:00:00", 1, 1) for i in range(100)], FACT_SCHEMA))
    before, stored = _files(fact), fact.read().select(*VALID_HIRE_COLUMNS)
    assert fact.merge(stored) == [] and _files(fact) == before  # nothing differs
    bucket = {r.id_employee: r.bucket for r in fact.read().collect()}
    new = stored.where("id_employee in (3, 4)").replace("P3", "Anna")
    assert fact.merge(new) == [bucket[3]]
    after = _files(fact)
    assert {f for f in after if f[0] != bucket[3]} == {f for f in before if f[0] != bucket[3]}
    assert not {f for f in after if f[0] == bucket[3]} & before
    assert {r.id_employee: r.name for r in fact.read().collect()} == {i: "Anna" if i == 3 else f"P{i}" for i in range(100)}


def test_totals_add_up(spark, small_dir):
    wanted = Counter()
    for r in hired_by_quarter(spark, small_dir).collect():
        for key in ((r.department, r.job, "pair"), (r.department, None, "department"), (None, r.job, "job"), (None, None, "all")):
            for quarter, n in enumerate(r[2:]):
                wanted[key, quarter] += n
    got = hired_by_quarter_totals(spark, small_dir).collect()
    assert {(tuple(r[:3]), q): n for r in got for q, n in enumerate(r[3:])} == dict(wanted)
