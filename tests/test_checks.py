"""Integrity checks find the violations planted in deliberately broken tables."""

import random

from rosterspark.model import DIMENSION_FEEDS
from rosterspark.operators.conform import dimension_source
from rosterspark.operators.constraints import missing_parents, recheck_parents
from rosterspark.operators.numbering import number_rows
from rosterspark.plans import checks, merges
from tests.builders import delivery, dim_row, fact_row, write_tables

# Every name, label and time below is made up for the tests.


def _broken(spark, folder):
    deps = [dim_row(1, "Sales"), dim_row(1, "Sales again"), dim_row(None, "No key"), dim_row(3, "L" * 101),
            dim_row(4, "Ops"), dim_row(5, "Ops"), dim_row(6, "Unused")]
    jobs = [dim_row(1, "Clerk"), dim_row(2, None)]
    fact = [fact_row(10, "Ann", "2021-01-01 00:00:00", 1, 1), fact_row(10, "Dup", "2021-01-01 00:00:00", 1, 1),
            fact_row(11, "N" * 101, "2021-01-01 00:00:00", 4, 2), fact_row(12, "Orphan", "2021-01-01 00:00:00", 9, 7),
            (13, None, None, None, 1, None, None)]
    lines = ["1,Sales", "3,Short", "4,Ops"]  # department 5 is no longer delivered but is not referenced
    return write_tables(spark, folder, dim_departments=deps, dim_jobs=jobs, fact_hired_employees=fact,
                        department_lines=delivery("d.csv", lines), job_lines=delivery("j.csv", ["1,Clerk"]))


def test_primary_keys(spark, tmp_dir):
    _broken(spark, tmp_dir)
    got = {(r.table_name, r.key_value, r.rows) for r in checks.primary_key_violations(spark, tmp_dir).collect()}
    assert got == {("dim_departments", 1, 2), ("dim_departments", None, 1), ("fact_hired_employees", 10, 2)}


def test_column_rules(spark, tmp_dir):
    _broken(spark, tmp_dir)
    got = {(r.table_name, r.key_value, r.column_name, r.rule)
           for r in checks.column_rule_violations(spark, tmp_dir).collect()}
    assert got == {("dim_departments", None, "id_department", "required"),
                   ("dim_departments", 3, "department", "too long"),
                   ("dim_jobs", 2, "job", "required"),
                   ("fact_hired_employees", 11, "name", "too long"),
                   ("fact_hired_employees", 13, "name", "required"),
                   ("fact_hired_employees", 13, "hire_datetime", "required"),
                   ("fact_hired_employees", 13, "id_department", "required"),
                   ("fact_hired_employees", 13, "created_timestamp", "required")}


def test_foreign_keys_and_unreferenced_rows(spark, tmp_dir):
    _broken(spark, tmp_dir)
    got = {tuple(r) for r in checks.foreign_key_violations(spark, tmp_dir).collect()}
    assert got == {(12, "department", 9), (12, "job", 7), (13, "department", None)}
    unused = {(r.feed, r.id) for r in checks.unreferenced_dimension_rows(spark, tmp_dir).collect()}
    # The row without a key is unreferenced too: a NULL key never equals a NULL reference.
    assert unused == {("departments", 3), ("departments", 5), ("departments", 6), ("departments", None)}
    labels = {(r.feed, r.label, tuple(r.ids)) for r in checks.duplicate_dimension_labels(spark, tmp_dir).collect()}
    assert labels == {("departments", "Ops", (4, 5))}


def test_restricted_delete(spark, tmp_dir):
    _broken(spark, tmp_dir)
    got = {tuple(r) for r in checks.restricted_delete_violations(spark, tmp_dir).collect()}
    # Delivered departments are 1, 3 and 4; 5 and 6 would go but no hire uses them.
    # Jobs: only 1 is delivered; job 2 is referenced by hire 11.
    assert got == {("jobs", 2, None, 1)}


def test_header_line_is_staged_then_quarantined(spark, tmp_dir):
    write_tables(spark, tmp_dir, department_lines=delivery("d.csv", ["id,department", "1,Sales"]),
                 dim_departments=[dim_row(1, "Sales")])
    reasons = {(r.id, r.reason) for r in merges.dimension_quarantine(spark, tmp_dir).collect()}
    assert reasons == {("id", "id not an integer")}
    refreshed = {tuple(r)[:2] for r in merges.refresh_departments(spark, tmp_dir).collect()}
    assert refreshed == {(1, "Sales")}


CHECKED_BY_SQL = ["primary_key_violations", "column_rule_violations", "foreign_key_violations",
                  "restricted_delete_violations", "unreferenced_dimension_rows", "duplicate_dimension_labels",
                  "dimension_quarantine", "dimension_merge_source", "department_merge_actions", "refresh_departments",
                  "dimension_merge_stats", "table_row_counts"]


def test_checks_match_sql_on_broken_tables(spark, tmp_dir):
    import os

    import duckdb

    from rosterspark.plans.sql import oracle_queries
    from tests.test_oracle import TABLES, job, rows
    _broken(spark, tmp_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tmp_dir, t + '.parquet')}/*.parquet')")
    for name in CHECKED_BY_SQL:
        expected = rows(con.execute(oracle_queries()[name]).fetchall())
        assert rows(tuple(r) for r in job(name)(spark, tmp_dir).collect()) == expected, name


def test_recheck_from_changes_equals_full_check(spark):
    pick = random.Random(4)
    parents = lambda: spark.createDataFrame([(i,) for i in range(12) if pick.random() < 0.7], "id int")
    children = lambda ids: {i: pick.choice([None, *range(14)]) for i in ids}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "key int, parent_key int")
    full = lambda rows, after: missing_parents(frame(rows), "key", "parent_key", after, "id", "p")
    rows, before = children(range(60)), parents()
    for _ in range(3):
        changes, after = children(pick.sample(range(80), 15)), parents()
        found = recheck_parents(full(rows, before), frame(changes), frame(rows), "key", "parent_key", before, after, "id", "p")
        rows, before = rows | changes, after
        assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, full(rows, after).collect()), key=str)


def test_replaced_dimensions_equal_full_check(spark, small_dir):
    fact = merges.refresh_hires(spark, small_dir)
    wanted = []
    for feed in DIMENSION_FEEDS:
        after = dimension_source(merges.reasoned_dimension(spark, small_dir, feed)).select("id")
        wanted += missing_parents(fact, "id_employee", feed.stored_key, after, "id", feed.stored_label).collect()
    found = checks.foreign_keys_after_replacement(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, wanted))


def test_rows_are_numbered_across_ranges(spark):
    pick = random.Random(5)
    values = [(pick.choice([None, *range(40)]), i) for i in range(3000)]
    found = number_rows(spark.createDataFrame(values, "a int, b int").repartition(5), ["a", "b"]).collect()
    wanted = sorted(values, key=lambda v: (v[0] is not None, v[0] or 0, v[1]))
    assert sorted(map(tuple, found)) == [(n, *v) for n, v in enumerate(wanted, 1)]
    assert number_rows(spark.createDataFrame([], "a int"), ["a"]).count() == 0
