"""Labels as of a time, report changes, ids never stored and erasures, against plain loops."""

import csv
import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from rosterspark.functions import to_int32
from rosterspark.model import DEPARTMENTS, FACT_SCHEMA, HIRES, JOBS, LINE_SCHEMA
from rosterspark.operators.as_of import with_last_change
from rosterspark.plans.histories import (
    dimension_label_history, erase_employees, erased_tables, hire_labels_when_hired, hires_never_stored, quarterly_report_changes,
)
from rosterspark.plans.merges import refreshed_dimension
from rosterspark.plans.replay import replay
from rosterspark.plans.reports import hired_by_quarter_of
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_lines, read_table
from tests.builders import UTC, delivery, dim_row, fact_row, write_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_last_change(spark):
    draw = random.Random(4)
    changes = [(draw.choice([1, 2, 3]), draw.randint(0, 30), f"v{i}", i) for i in range(25)]
    rows = [(i, draw.choice([1, 1, 1, 2, 3, 4, None]), draw.randint(-3, 33)) for i in range(300)]

    def last(key, at):
        return max(((t, n, v) for k, t, v, n in changes if k == key and t <= at), default=(0, 0, None))[2]

    got = with_last_change(
        spark.createDataFrame(rows, "i int, k int, t int"), spark.createDataFrame(changes, "k int, t int, label string, n int"),
        "k", "t", "label", ["n"], salts=3)
    assert _rows(got) == sorted(((*r, last(*r[1:])) for r in rows), key=str)


def test_labels_when_hired(spark, small_dir):
    periods = defaultdict(list)
    for r in dimension_label_history(spark, small_dir).collect():
        periods[r.feed, r.id].append((r.valid_from, r.valid_to, r.label))

    def label(feed, key, at):
        found = [v for a, b, v in periods[feed, key] if a.replace(tzinfo=None) <= at and (b is None or at < b.replace(tzinfo=None))]
        return found[0] if found else None

    got = hire_labels_when_hired(spark, small_dir).collect()
    assert len(got) == read_table(spark, small_dir, HIRES.stored_table).count()
    for r in got:
        assert (r.department, r.job) == (label("departments", r.id_department, r.hire_datetime), label("jobs", r.id_job, r.hire_datetime))


def test_report_changes_step_by_step(spark, tmp_dir):
    days = [dt.datetime(2024, 1, day, tzinfo=UTC) for day in (1, 2, 3)]
    deliveries = [
        delivery("a.csv", ["1,Ann,2021-01-05T08:00:00Z,1,1", "2,Bo,2021-02-05T08:00:00Z,2,1", "3,Cy,2020-02-05T08:00:00Z,1,1"], days[0]),
        delivery("b.csv", ["1,Ann,2021-08-05T08:00:00Z,1,1", "2,Bo,2021-03-05T08:00:00Z,2,1", "4,Di,2021-03-05T08:00:00Z,9,1"], days[1]),
        delivery("a.csv", ["3,Cy,2021-12-05T08:00:00Z,3,1", "7,Old,2021-06-01T00:00:00Z,1,1", "2,Bo,2019-03-05T08:00:00Z,2,1"], days[2])]
    tables = {"dim_departments": [dim_row(1, "Sales"), dim_row(2, "Legal"), dim_row(3, "Sales")], "dim_jobs": [dim_row(1, "Clerk")],
              "fact_hired_employees": [fact_row(7, "Old", "2021-05-01 00:00:00", 1, 1)]}
    data = write_tables(spark, tmp_dir, hire_lines=sum(deliveries, []), **tables)
    fact, departments, jobs = (read_table(spark, data, f.stored_table) for f in (HIRES, DEPARTMENTS, JOBS))

    def report(n):
        lines = spark.createDataFrame(sum(deliveries[:n], []), LINE_SCHEMA)
        return {tuple(r[:2]): tuple(r[2:]) for r in hired_by_quarter_of(replay(lines, fact, departments, jobs), departments, jobs).collect()}

    wanted = []
    for n, rows in enumerate(deliveries):
        before, after, none = report(n), report(n + 1), (0,) * 4
        for place in before.keys() | after.keys():
            change = tuple(b - a for a, b in zip(before.get(place, none), after.get(place, none), strict=True))
            if any(change):
                wanted.append((rows[0][0], rows[0][1].day, *place, *change))
    got = quarterly_report_changes(spark, data).withColumn("delivered_at", F.dayofmonth("delivered_at"))
    assert _rows(got) == sorted(wanted, key=str)


def test_ids_never_stored(spark, small_dir):
    lines = read_lines(spark, small_dir, HIRES.name)
    fact = replay(lines, spark.createDataFrame([], FACT_SCHEMA), *(refreshed_dimension(spark, small_dir, f) for f in (DEPARTMENTS, JOBS)))
    stored = {r.id_employee for r in fact.collect()}
    named, last = Counter(), {}
    for r in set(lines.where("endswith(file_name, '.csv')").collect()):
        fields = next(csv.reader([r.line]), [])
        if fields and fields[0]:
            named[fields[0]] += 1
            last[fields[0]] = max(last.get(fields[0], ()), (r.delivered_at, r.file_name, r.line_no)) if fields[0] in last else (
                r.delivered_at, r.file_name, r.line_no)
    ids = spark.createDataFrame([(i,) for i in named], "id string").select("id", to_int32(F.col("id")).alias("n")).collect()
    wanted = {r.id: (named[r.id], *last[r.id]) for r in ids if r.n not in stored}
    got = hires_never_stored(spark, small_dir).collect()
    assert {r.id: (r.lines, r.delivered_at, r.file_name, r.line_no) for r in got} == wanted and len(got) == len(wanted)
    assert all(r.reason for r in got)


def test_erased_employees_do_not_come_back(spark, small_dir, tmp_dir):
    lines, fact = read_lines(spark, small_dir, HIRES.name), read_table(spark, small_dir, HIRES.stored_table)
    ids, store = fact.where("id_employee % 20 = 0").select("id_employee"), SnapshotStore(spark, tmp_dir)
    rest, kept = erase_employees(store, lines, fact, ids)
    assert 0 < rest.count() < lines.count() and kept.count() == fact.count() - ids.count()
    tables = [read_table(spark, small_dir, f.stored_table) for f in (DEPARTMENTS, JOBS)]
    none = spark.createDataFrame([], FACT_SCHEMA)
    before = replay(lines, none, *tables).join(ids, "id_employee", "left_anti")
    assert _rows(replay(rest, none, *tables)) == _rows(before)
    assert _rows(erase_employees(SnapshotStore(spark, f"{tmp_dir}/again"), rest, kept, ids)[0]) == _rows(rest)
    # A second erasure that stops before its end changes nothing for readers.
    store.write(lines.limit(1), HIRES.lines_table)
    assert erased_tables(store)[0].count() == rest.count()
