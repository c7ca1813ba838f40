"""Merges: quarantine, SCD1 dimension refresh, fact upsert and their counts."""

import pytest

from rosterspark.model import DEPARTMENTS, HIRES
from rosterspark.operators.conform import dimension_source, with_dimension_reason
from rosterspark.operators.merge import dimension_actions, merged_dimension
from rosterspark.plans import loads, merges
from rosterspark.sources.snapshots import SnapshotStore
from tests.builders import delivery, dim_row, fact_row, write_tables

# Every name, label and time below is made up for the tests.


def test_dimension_quarantine_reasons(spark):
    staged = spark.createDataFrame(
        [("1", "A"), ("01", "A"), ("2", "B"), ("02", "C"), ("x", "D"), ("3", "L" * 101), ("4", "L" * 100),
         ("5", "")], "id string, department string")
    reasoned = {r.id: r.reason for r in with_dimension_reason(staged, DEPARTMENTS).collect()}
    assert reasoned == {"1": None, "01": None, "2": "conflicting labels", "02": "conflicting labels",
                        "x": "id not an integer", "3": "label too long", "4": None, "5": None}
    source = sorted(tuple(r) for r in dimension_source(with_dimension_reason(staged, DEPARTMENTS)).collect())
    assert source == [(1, "A"), (4, "L" * 100), (5, "")]


def test_dimension_merge_is_scd1_and_idempotent(spark):
    stored = spark.createDataFrame([dim_row(1, "A"), dim_row(2, "B"), dim_row(9, "Retired")],
                                   "id_department bigint, department string, created_timestamp timestamp_ntz, "
                                   "updated_timestamp timestamp_ntz")
    source = spark.createDataFrame([(1, "A"), (2, "b"), (3, "C")], "id bigint, label string")
    actions = {r.id: r.action for r in dimension_actions(source, stored, DEPARTMENTS).collect()}
    assert actions == {1: "unchanged", 2: "update", 3: "insert", 9: "retain"}
    merged = merged_dimension(dimension_actions(source, stored, DEPARTMENTS), DEPARTMENTS)
    rows = {r.id_department: r for r in merged.collect()}
    assert rows[2].department == "b" and rows[2].updated_timestamp is not None
    assert rows[3].created_timestamp is not None and rows[3].updated_timestamp is None
    assert rows[1].updated_timestamp is None and rows[9].department == "Retired"
    again = {r.id: r.action for r in dimension_actions(source, merged, DEPARTMENTS).collect()}
    assert set(again.values()) <= {"unchanged", "retain"}


def _hires_world(spark, folder, lines):
    deps = [dim_row(1, "Sales"), dim_row(2, "Ops")]
    jobs = [dim_row(1, "Analyst"), dim_row(2, "Clerk")]
    fact = [fact_row(10, "Old", "2020-05-01 00:00:00", 1, 1), fact_row(11, "Keep", "2021-05-01 00:00:00", 2, 2),
            fact_row(12, "Stay", "2021-06-01 00:00:00", 1, 2)]
    return write_tables(spark, folder, hire_lines=delivery("h.csv", lines), dim_departments=deps,
                        dim_jobs=jobs, fact_hired_employees=fact)


def test_fact_refresh_rules_and_counts(spark, tmp_dir):
    lines = ["10,New,2021-03-01T00:00:00Z,2,1",        # update that moves year
             "11,Keep,2021-05-01T00:00:00Z,2,99",      # stored row restaged as orphan: kept
             "20,Ins,2021-07-01T00:00:00Z,1,2",        # insert
             "21,Twin,2021-07-01T00:00:00Z,1,2", "021,Twin,2021-07-01T00:00:00Z,1,2",  # repeated id
             "E1,Bad,2021-07-01T00:00:00Z,1,2",        # id not an integer
             "22," + "N" * 101 + ",2021-07-01T00:00:00Z,1,2",  # name too long
             "23,Ok,2021-07-01T00:00:00Z,1.0,2"]       # department not an integer
    _hires_world(spark, tmp_dir, lines)
    reasons = {r.id: r.reason for r in merges.hire_quarantine(spark, tmp_dir).collect()}
    assert reasons == {"11": "unknown job", "21": "repeated id", "021": "repeated id",
                       "E1": "id not an integer", "22": "name too long", "23": "department_id not an integer"}
    stats = merges.fact_merge_stats(spark, tmp_dir).first().asDict()
    assert stats == {"initial_count": 3, "final_count": 4, "total_processed": 8, "valid_records": 2,
                     "invalid_records": 6}
    fact = {r.id_employee: r for r in merges.refresh_hires(spark, tmp_dir).collect()}
    assert fact[10].name == "New" and fact[10].created_timestamp.year == 2024
    assert fact[11].id_job == 2 and fact[12].name == "Stay"
    assert fact[20].created_timestamp.year == 2026 and fact[20].updated_timestamp is None
    moved = [tuple(r) for r in merges.hires_moved_year(spark, tmp_dir).collect()]
    assert moved == [(10, 2020, 2021)]
    stale = [tuple(r) for r in merges.stale_fact_rows(spark, tmp_dir).collect()]
    assert stale == [(11, "unknown job", 2, 2)]


def test_fact_refresh_refuses_empty_staging(spark, tmp_dir):
    _hires_world(spark, tmp_dir, ["bad line"])
    store = SnapshotStore(spark, tmp_dir + "/state")
    with pytest.raises(merges.EmptyStagingError):
        merges.run_fact_refresh(spark, loads.staging(spark, tmp_dir, HIRES), merges.stored(spark, tmp_dir, DEPARTMENTS),
                                merges.stored(spark, tmp_dir, DEPARTMENTS).withColumnRenamed("id_department", "id_job"),
                                merges.stored(spark, tmp_dir, HIRES), store)
    assert store.latest("fact_hired_employees") is None
    guard = {r.feed: (r.staged_rows, r.merge_allowed, r.message)
             for r in merges.empty_staging_guard(spark, tmp_dir).collect()}
    assert guard["hires"] == (0, False, "No data found in staging table")
    assert guard["departments"] == (0, True, None)


def test_fact_merge_is_idempotent(spark, tmp_dir):
    _hires_world(spark, tmp_dir, ["10,New,2021-03-01T00:00:00Z,2,1", "30,Ins,2021-07-01T00:00:00Z,1,2"])
    store = SnapshotStore(spark, tmp_dir + "/state")
    stg = loads.staging(spark, tmp_dir, HIRES)
    deps, jobs = merges.stored(spark, tmp_dir, DEPARTMENTS), merges.read_table(spark, tmp_dir, "dim_jobs")
    first = merges.run_fact_refresh(spark, stg, deps, jobs, merges.stored(spark, tmp_dir, HIRES), store)
    rows1 = sorted(first.table.collect())
    second = merges.run_fact_refresh(spark, stg, deps, jobs, first.table, store)
    assert sorted(second.table.collect()) == rows1
    assert second.stats.first().final_count == second.stats.first().initial_count == 4


def test_dimension_stats_laws(spark, small_dir):
    for row in merges.dimension_merge_stats(spark, small_dir).collect():
        assert row.inserted == row.final_count - row.initial_count
        assert row.updated >= row.inserted
    acts = merges.department_merge_actions(spark, small_dir).groupBy("action").count().collect()
    assert {r.action for r in acts} <= {"insert", "update", "unchanged", "retain"}


def test_quarantine_reason_counts_add_up(spark, small_dir):
    counts = {(r.feed, r.reason): r.rows for r in merges.quarantine_reason_counts(spark, small_dir).collect()}
    hires = sum(v for (feed, _), v in counts.items() if feed == "hires")
    assert hires == merges.hire_quarantine(spark, small_dir).count()
    dims = sum(v for (feed, _), v in counts.items() if feed != "hires")
    assert dims == merges.dimension_quarantine(spark, small_dir).count()


def test_empty_dimension_staging_changes_nothing(spark, tmp_dir):
    stored_rows = [dim_row(1, "Sales"), dim_row(2, "Ops", updated="2021-01-01 00:00:00")]
    write_tables(spark, tmp_dir, department_lines=delivery("d.txt", ["3,Refused"]), dim_departments=stored_rows)
    refreshed = sorted(tuple(r) for r in merges.refresh_departments(spark, tmp_dir).collect())
    assert refreshed == sorted(stored_rows)
    stats = merges.dimension_merge_stats(spark, tmp_dir).where("feed = 'departments'").first()
    assert (stats.initial_count, stats.final_count, stats.total_processed, stats.inserted, stats.updated) == (2, 2, 0, 0, 0)


def test_an_empty_fact_stays_readable_without_valid_hires(spark, tmp_dir):
    from rosterspark.plans import pipeline, replay
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", ["20,Ins,2021-07-01T00:00:00Z,77,2"]),
                 department_lines=delivery("d.csv", ["1,Sales"]), job_lines=delivery("j.csv", ["2,Clerk"]),
                 dim_departments=[dim_row(1, "Sales")], dim_jobs=[dim_row(2, "Clerk")], fact_hired_employees=[])
    for job in (merges.refresh_hires, replay.rebuild_fact_from_deliveries, pipeline.full_refresh_run):
        assert job(spark, tmp_dir).count() == 0
