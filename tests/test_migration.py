"""A warehouse filled from files equals one filled from the same lines."""

import os

import pytest

from rosterspark.model import DEPARTMENTS, FEEDS, HIRES, JOBS
from rosterspark.plans.loads import load_jobs
from rosterspark.plans.migration import labelled_fact, migrate_files
from rosterspark.plans.warehouse import Warehouse
from tests.builders import delivery, write_tables

LINES = {
    DEPARTMENTS: ["1,Sales", "2,Legal", "x,None", "3"],
    JOBS: ["1,Clerk", "2,Cook"],
    HIRES: ["1,Ann,2021-01-05T08:00:00Z,1,1", "2,Bo,2021-07-05T08:00:00Z,2,2", "3,Cy,2021-07-05T08:00:00Z,9,2", "bad", "",
            "1,Anna,2021-02-05T08:00:00Z,1,2"],
}


def _put(folder, feed, name, text):
    path = os.path.join(folder, feed.name, "20240101T090000.000000Z")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", newline="") as file:
        file.write(text)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_files_give_what_lines_give(spark, tmp_dir):
    lines = write_tables(spark, f"{tmp_dir}/lines", **{f.lines_table: delivery("a.csv", LINES[f]) for f in FEEDS})
    for feed in FEEDS:
        _put(f"{tmp_dir}/files", feed, "a.csv", "\n".join(LINES[feed]))
        _put(f"{tmp_dir}/files", feed, "a.txt", "7,Refused\n")
    by_line = Warehouse(spark, f"{tmp_dir}/a")
    for feed in FEEDS:
        by_line.load(lines, feed)
    for feed in FEEDS:
        by_line.refresh(feed)
    house = migrate_files(spark, f"{tmp_dir}/files", f"{tmp_dir}/b")
    for table in ("stg_hires", "rejects_hires", "load_summary_hires", "quarantine_hires", "merge_stats_departments", "dim_jobs"):
        assert _rows(house.store.read(table)) == _rows(by_line.store.read(table)), table
    assert house.store.read("refused_files").count() == 3
    first = _rows(labelled_fact(house))
    assert [(r[0], r[1], r[4], r[6]) for r in first] == [(1, "Anna", "Sales", "Cook"), (2, "Bo", "Legal", "Cook")]
    again = migrate_files(spark, f"{tmp_dir}/files", f"{tmp_dir}/b")
    assert _rows(labelled_fact(again)) == first
    assert again.store.read("load_summary_hires").first().rows_replaced == 3


def test_line_feeds_around_ids_and_in_names(spark, tmp_dir):
    _put(tmp_dir, DEPARTMENTS, "a.csv", '"\n1\n","Sales\nEast"\n')
    _put(tmp_dir, JOBS, "a.csv", "1,Clerk\n")
    _put(tmp_dir, HIRES, "a.csv", '"\n07","Ann\n",2021-01-05T08:00:00Z,1,1\n8,Bo,"2021-01-05T08:00:00Z\n",1,1\n')
    house = migrate_files(spark, tmp_dir, f"{tmp_dir}/house")
    assert [(r.id_employee, r.name, r.department) for r in labelled_fact(house).collect()] == [(7, "Ann\n", "Sales\nEast")]
    assert [r.error for r in house.store.read("rejects_hires").collect()] == ["Invalid datetime format"]


@pytest.mark.parametrize("job", [load_jobs])
def test_a_second_load_replaces_the_first(spark, small_dir, job):
    assert _rows(job(spark, small_dir)) == _rows(job(spark, small_dir))
