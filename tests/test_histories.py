"""Label periods, traced hires and withdrawn deliveries on handmade tables."""

import datetime as dt

from rosterspark.plans import histories
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_table
from tests.builders import UTC, delivery, dim_row, fact_row, ntz, write_tables

T1, T2, T3, T4 = (dt.datetime(2024, m, 1, tzinfo=UTC) for m in (1, 2, 3, 4))


def _micros(at):
    return int(at.timestamp()) * 1_000_000


def test_label_periods(spark, tmp_dir):
    lines = (delivery("a.csv", ["1,Sales", "2,Legal", "x,Nothing"], T1) + delivery("b.csv", ["01,Sales", "2,legal"], T2)
             + delivery("c.csv", ["1,Shop", "2,One", "02,Two"], T3) + delivery("d.csv", ["1,Sales"], T4)
             + delivery("d.txt", ["2,Refused"], T4))
    write_tables(spark, tmp_dir, department_lines=lines + lines[:2], job_lines=delivery("j.csv", ["7,"], T1))
    got = sorted((r.feed, r.id, r.valid_from.timestamp(), r.label, r.file_name, r.valid_to and r.valid_to.timestamp())
                 for r in histories.dimension_label_history(spark, tmp_dir).collect())
    t1, t2, t3, t4 = (t.timestamp() for t in (T1, T2, T3, T4))
    assert got == [
        ("departments", 1, t1, "Sales", "a.csv", t3), ("departments", 1, t3, "Shop", "c.csv", t4),
        ("departments", 1, t4, "Sales", "d.csv", None),
        ("departments", 2, t1, "Legal", "a.csv", t2), ("departments", 2, t2, "legal", "b.csv", None),
        ("jobs", 7, t1, "", "j.csv", None)]


def test_traced_hires(spark, tmp_dir):
    same = "1,Ann,2021-01-01T00:00:00Z,1,1"
    lines = delivery("a.csv", [same, "001,Ann,2021-01-01T00:00:00Z,01,1", "1,ann,2021-01-01T00:00:00Z,1,1"], T1) + \
        delivery("b.csv", [same, "2,Bo,2021-01-01T00:00:00Z,1,1"], T2)
    stored = [fact_row(i, n, "2021-01-01 00:00:00", 1, 1) for i, n in ((1, "Ann"), (2, "Bob"), (3, "Cy"))]
    write_tables(spark, tmp_dir, hire_lines=lines + lines[:1], fact_hired_employees=stored)
    got = {r.id_employee: (r.lines, r.matches, r.file_name, r.line_no)
           for r in histories.trace_stored_hires(spark, tmp_dir).collect()}
    assert got == {1: (4, 3, "b.csv", 1), 2: (1, 0, None, None), 3: (0, 0, None, None)}


def test_withdrawn_delivery(spark, tmp_dir):
    def hire(i, name):
        return f"{i},{name},2021-01-01T00:00:00Z,1,1"
    lines = (delivery("a.csv", [hire(1, "Old"), hire(5, "Early")], T1)
             + delivery("b.csv", [hire(i, "Wrong") for i in (1, 2, 3, 4)], T2) + delivery("c.csv", [hire(4, "Later")], T3))
    write_tables(spark, tmp_dir, hire_lines=lines, dim_departments=[dim_row(1, "D")], dim_jobs=[dim_row(1, "J")],
                 fact_hired_employees=[fact_row(2, "Stored", "2020-01-01 00:00:00", 1, 1)])
    fact = histories.withdraw_delivery(spark, tmp_dir)
    assert {r.id_employee: r.name for r in fact.collect()} == {1: "Old", 2: "Stored", 4: "Later", 5: "Early"}
    assert {r.created_timestamp for r in fact.where("id_employee != 2").collect()} == {ntz("2026-01-01 00:00:00")}
    tables = (read_table(spark, tmp_dir, t) for t in ("hire_lines", "fact_hired_employees", "dim_departments", "dim_jobs"))
    done = histories.run_withdrawal(SnapshotStore(spark, tmp_dir + "/store"), *tables, "b.csv", _micros(T2))
    assert {(r.id_employee, r.action, r.old_name, r.new_name) for r in done.changes.collect()} == {
        (1, "restored", "Wrong", "Old"), (2, "restored", "Wrong", "Stored"), (3, "removed", "Wrong", None)}


def test_empty_tables(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    for job in (histories.dimension_label_history, histories.trace_stored_hires, histories.withdraw_delivery):
        assert job(spark, tmp_dir).count() == 0
