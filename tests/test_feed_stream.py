"""The stream of all feeds ends the same in any order, and agrees with a plain loop."""

import datetime as dt
import random

import pytest

from rosterspark.model import DEPARTMENTS, FEEDS, HIRES, JOBS, LINE_SCHEMA
from rosterspark.operators.conform import dimension_source, typed_hires, valid_hires, with_dimension_reason, with_hire_reason
from rosterspark.operators.lines import DELIVERY_KEY
from rosterspark.operators.staging import last_line_per_id
from rosterspark.plans.loads import checked_lines
from rosterspark.streaming import all_feeds
from rosterspark.streaming.all_feeds import run_all_feeds, stream_all_feeds
from tests.builders import UTC, delivery
from tests.test_plans import plan, shuffled

T1, T2, T3, T4 = (dt.datetime(2024, 1, day, 23, 30, tzinfo=UTC) for day in (1, 2, 3, 4))


def _hire(i, name, dep=1, job=1):
    return f"{i},{name},2021-02-01T00:00:00Z,{dep},{job}"


#: Made-up deliveries in order of time.
DELIVERIES = [
    (HIRES, "h1.csv", T1, [_hire(1, "Ann"), _hire(2, "Bo", dep=2), _hire(3, "Cy", dep=9), _hire(4, "x" * 101, dep=9), "bad"]),
    (DEPARTMENTS, "d.csv", T2, ["1,Sales", "5,One", "05,Two"]),
    (HIRES, "h2.csv", T2, [_hire(1, "Anna", job=7), _hire(2, "Bob"), _hire(6, "A"), _hire("06", "B"), _hire(7, "Di", dep=5)]),
    (JOBS, "j.csv", T3, ["1,Clerk"]),
    (DEPARTMENTS, "d.csv", T4, ["2,Legal", "1,Shop"]),
    (JOBS, "j.txt", T4, ["7,Refused"]),
]
EXPECTED = [(1, "Ann", 1, 1, "h1.csv", 1, 3), (2, "Bob", 1, 1, "h2.csv", 2, 3)]


def _land(spark, folder, parts):
    """Write each part as a file of its own, in this order."""
    for feed, rows in parts:
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{feed.name}")


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_any_order_and_cut(spark, tmp_dir, seed):
    parts = []
    for feed, name, at, lines in DELIVERIES:
        rows = delivery(name, lines, at)
        cut = len(rows) if seed is None else len(rows) // 2
        parts += [(feed, some) for some in (rows[:cut], rows[cut:]) if some]
    if seed is not None:
        random.Random(seed).shuffle(parts)
    for feed in FEEDS:  # a feed's folder has to be there when the stream begins
        _land(spark, tmp_dir, [(feed, [])])
    half = len(parts) // 2
    paths = {feed.name: f"{tmp_dir}/{feed.name}" for feed in FEEDS}
    for some in (parts[:half], parts[half:]):  # the second run goes on where the first stopped
        _land(spark, tmp_dir, some)
        tables = run_all_feeds(spark, paths, f"{tmp_dir}/state", max_files_per_trigger=1)
    got = sorted((r.id_employee, r.name, r.id_department, r.id_job, r.file_name, r.delivered_at.day, r.complete_at.day)
                 for r in tables.fact.collect())
    assert got == EXPECTED
    assert sorted((r.id_employee, r.name, r.lacks) for r in tables.waiting.collect()) == [
        (1, "Anna", "job"), (3, "Cy", "department"), (7, "Di", "department")]
    assert {(r.id_department, r.department) for r in tables.departments.collect()} == {(1, "Shop"), (2, "Legal")}


def test_agrees_with_loop(spark, small_dir):
    since = {}
    for feed in (DEPARTMENTS, JOBS):
        staged = last_line_per_id(checked_lines(spark, small_dir, feed), feed, DELIVERY_KEY)
        for r in dimension_source(with_dimension_reason(staged, feed, DELIVERY_KEY), DELIVERY_KEY).collect():
            since[feed, r.id] = min(since.get((feed, r.id), r.delivered_at), r.delivered_at)
    typed = typed_hires(last_line_per_id(checked_lines(spark, small_dir, HIRES), HIRES, DELIVERY_KEY), DELIVERY_KEY)
    wanted = {}
    for r in sorted(valid_hires(with_hire_reason(typed, None, None, DELIVERY_KEY), DELIVERY_KEY).collect(),
                    key=lambda r: (r.delivered_at, r.file_name)):
        times = [r.delivered_at, since.get((DEPARTMENTS, r.id_department)), since.get((JOBS, r.id_job))]
        if None not in times:
            wanted[r.id_employee] = (r.name, r.hire_datetime, r.id_department, r.id_job, r.file_name, r.delivered_at, max(times))
    got = {r[0]: tuple(r[1:]) for r in stream_all_feeds(spark, small_dir).collect()}
    assert got == wanted and len(got) > 100


def test_lines_are_shuffled_once_and_stored_unsorted(spark, tmp_dir, monkeypatch):
    plans, write = {}, all_feeds.write_batch_output

    def noted(df, path, partition_by=None):
        plans[path.split("/")[-2]] = plan(df), partition_by
        write(df, path, partition_by)

    monkeypatch.setattr(all_feeds, "write_batch_output", noted)
    for feed in FEEDS:
        _land(spark, tmp_dir, [(feed, delivery("a.csv", [_hire(1, "Ann") if feed is HIRES else "1,One"], T1))])
    tables = run_all_feeds(spark, {feed.name: f"{tmp_dir}/{feed.name}" for feed in FEEDS}, f"{tmp_dir}/state")
    assert [r.name for r in tables.fact.collect()] == ["Ann"]
    text, partition_by = plans["lines"]
    assert not partition_by and not shuffled(text)
    assert len([line for line in shuffled(plans["brought"][0]) if "_number" in line or "id_employee" in line]) == 1


def test_lines_without_a_time_bring_nothing(spark, tmp_dir):
    rows = delivery("a.csv", [_hire(1, "Ann")], T1) + delivery("b.csv", [_hire(2, "Bo")], None)
    for feed in FEEDS:
        _land(spark, tmp_dir, [(feed, rows if feed is HIRES else delivery("a.csv", ["1,One"], T1))])
    tables = run_all_feeds(spark, {feed.name: f"{tmp_dir}/{feed.name}" for feed in FEEDS}, f"{tmp_dir}/state")
    assert [r.name for r in tables.fact.collect()] == ["Ann"] and not tables.waiting.count()
