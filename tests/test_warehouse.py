"""Jobs that share one warehouse, and the replay of all feeds against running them one by one."""

import datetime as dt
import re

from rosterspark.model import DEPARTMENTS, FEEDS, HIRES, JOBS
from rosterspark.plans import all_feeds
from rosterspark.plans.all_feeds import replay_all_feeds
from rosterspark.plans.merges import EmptyStagingError
from rosterspark.plans.pipeline import full_refresh_run
from rosterspark.plans.warehouse import Warehouse
from tests.builders import UTC, delivery, write_tables
from tests.test_plans import plan

T1, T2, T3, T4 = (dt.datetime(2024, m, 1, 8, 30, tzinfo=UTC) for m in (1, 4, 7, 10))


def _hire(i, name, dep=1, job=1, at="2021-02-01T00:00:00Z"):
    return f"{i},{name},{at},{dep},{job}"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


#: Feed, file name, time and lines of deliveries in the order in which they run.
DELIVERIES = [
    (DEPARTMENTS, "d1.csv", T1, ["1,Sales", "3,One", "03,Two"]),
    (JOBS, "j1.csv", T1, ["1,Clerk"]),
    (HIRES, "h1.csv", T1, [_hire(1, "Ann"), _hire(2, "Early", dep=2), _hire(3, "Mixed", dep=3), "bad"]),
    (DEPARTMENTS, "d2.csv", T2, ["2,Legal", "1,Shop"]),
    (HIRES, "h2.csv", T2, [_hire(2, "Bo", dep=2), _hire(1, "Nojob", job=2), _hire(4, "Late", at="2024-05-01T00:00:00Z")]),
    (HIRES, "h2.txt", T2, [_hire(9, "Refused")]),
    (JOBS, "j2.csv", T3, ["2,Cook"]),
    (HIRES, "h3.csv", T3, [_hire(1, "Anna", job=2), _hire("04", "Late", at="2024-05-01T00:00:00Z"), _hire(5, "A"), _hire("05", "B")]),
    (HIRES, "h4.csv", T4, ["nothing"]),
    (DEPARTMENTS, "d3.csv", T4, ["1,Sales"]),
]


def test_replay_of_all_feeds_equals_running_each_delivery(spark, tmp_dir):
    tables = {feed.lines_table: [] for feed in FEEDS}
    house = Warehouse(spark, f"{tmp_dir}/house")
    for i, (feed, name, at, lines) in enumerate(DELIVERIES):
        rows = delivery(name, lines, at)
        tables[feed.lines_table] += rows
        alone = write_tables(spark, f"{tmp_dir}/{i}", **{feed.lines_table: rows})
        as_of = at.replace(tzinfo=None)
        if name.endswith(".csv"):
            house.load(alone, feed, as_of)
            try:
                house.refresh(feed, as_of)
            except EmptyStagingError:
                assert name == "h4.csv"
    fact = replay_all_feeds(spark, write_tables(spark, f"{tmp_dir}/all", **tables), run_id=tmp_dir.rsplit("/", 1)[1])
    assert _rows(fact) == _rows(house.table(HIRES))
    assert {(r.id_employee, r.name, r.id_job) for r in fact.collect()} == {(1, "Anna", 2), (2, "Bo", 1), (4, "Late", 1)}


def test_replay_of_no_deliveries_is_empty(spark, tmp_dir):
    assert replay_all_feeds(spark, write_tables(spark, tmp_dir)).count() == 0


def test_replay_checks_the_lines_of_a_feed_once(spark, tmp_dir, monkeypatch):
    feeds, check = [], all_feeds.checked_lines
    monkeypatch.setattr(all_feeds, "checked_lines", lambda s, d, feed, *a, **k: feeds.append(feed) or check(s, d, feed, *a, **k))
    replay_all_feeds(spark, write_tables(spark, tmp_dir))
    assert feeds == list(FEEDS)


def test_reports_read_the_year_alone(spark, small_dir, tmp_dir):
    house = Warehouse(spark, tmp_dir)
    house.adopt(small_dir)
    for report in (house.hired_by_quarter(), house.departments_above_mean()):
        assert re.search(r"PartitionFilters: \[.*hire_year#\d+ = 2021", plan(report))


def test_jobs_on_one_warehouse_equal_the_full_run(spark, small_dir, tmp_dir):
    house = Warehouse(spark, tmp_dir)
    assert house.hired_by_quarter().count() == 0
    house.adopt(small_dir)
    for feed in FEEDS:
        house.load(small_dir, feed)
    for feed in FEEDS:
        done = house.refresh(feed)
        assert done.stats.count() == 1
    assert _rows(house.hired_by_quarter()) == _rows(full_refresh_run(spark, small_dir))
    again = house.load(small_dir, DEPARTMENTS)
    assert again.summary.first()["rows_replaced"] == again.staging.count() > 0
    first, second = house.export_reports(), house.export_reports()
    for name in first:
        assert first[name] != second[name]
        assert _rows(spark.read.text(first[name])) == _rows(spark.read.text(second[name]))
