"""Loads: line rules, staging, rejects, summaries and progress batches."""

import datetime as dt

import pytest

from rosterspark.model import DEPARTMENTS, HIRES
from rosterspark.plans import loads
from rosterspark.sources.snapshots import SnapshotStore
from tests.builders import T0, delivery, write_tables

# Every name, label and time below is made up for the tests.


def hire_line(i, name="Ann Lee", when="2021-01-15T10:00:00Z", dep="1", job="1"):
    return f"{i},{name},{when},{dep},{job}"


def summary(spark, folder, feed):
    return loads.load_summary(loads.checked_lines(spark, folder, feed), feed).first().asDict()


def test_dimension_rows_and_empty_values(spark, tmp_dir):
    write_tables(spark, tmp_dir, department_lines=delivery("d.csv", ["1,", ",Sales", "3,", "2,Ops"]))
    rows = {r.id: r.department for r in loads.staging(spark, tmp_dir, DEPARTMENTS).collect()}
    assert rows == {"1": "", "": "Sales", "3": "", "2": "Ops"}
    s = summary(spark, tmp_dir, DEPARTMENTS)
    assert (s["total_processed"], s["total_rejected"], s["total_batches"], s["outcome"]) == (4, 0, 1, "loaded")


def test_ragged_dimension_rows_are_all_invalid(spark, tmp_dir):
    write_tables(spark, tmp_dir, department_lines=delivery("d.csv", ["1,a,b", "2"]))
    rej = loads.rejects(loads.checked_lines(spark, tmp_dir, DEPARTMENTS)).collect()
    assert [r.error for r in rej] == ["Invalid number of columns"] * 2
    assert summary(spark, tmp_dir, DEPARTMENTS)["outcome"] == "all_invalid"


def test_large_load_has_two_batches(spark, tmp_dir):
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", [hire_line(i) for i in range(1, 1501)]))
    s = summary(spark, tmp_dir, HIRES)
    assert (s["records"], s["total_processed"], s["total_batches"], s["staged"]) == (1500, 1500, 2, 1500)
    progress = loads.batch_progress(spark.createDataFrame([(1500,)], "total_processed bigint")).collect()
    assert [(r.batch, r.rows_in_batch, r.processed, r.message) for r in progress] == [
        (1, 1000, 1000, "Processed 1000 rows"), (2, 500, 1500, "Processed 1500 rows (final batch)")]


def test_exactly_one_thousand_rows_has_no_final_suffix(spark):
    progress = loads.batch_progress(spark.createDataFrame([(1000,)], "total_processed bigint")).collect()
    assert [(r.batch, r.message) for r in progress] == [(1, "Processed 1000 rows")]
    assert loads.batch_progress(spark.createDataFrame([(0,)], "total_processed bigint")).count() == 0


def test_hire_rules_report_the_first_failure(spark, tmp_dir):
    lines = [hire_line(1), "2,,2021-01-01T00:00:00Z,1,1", "3,Bo,,1,1", "4,Bo,2021-01-01T00:00:00Z,,1",
             "5,Bo,2021-01-01T00:00:00Z,1,", ",Bo,2021-13-01T00:00:00Z,1,1", "7,Bo,2021-13-01T00:00:00Z,1,1",
             "8,Bo,2021-02-30T00:00:00Z,1,1", "9,Bo,soon,1,1", "10,Bo,2026-01-01T00:00:01Z,1,1",
             "11,Bo,2026-01-01T00:00:00Z,1,1", "12,Bo,2021-1-2T3:4:5Z,1,1", "13,Bo,2021-01-01T00:00:00.5Z,1,1",
             "14,Bo,2021-01-01T00:00:00+01:00,1,1", "15,Bo,2021-01-01T00:00:00Z,1", "", "   ",
             "16,Bo,2021-01-01T00:00:00Z,1,1,x", "17,  ,2021-01-01T00:00:00Z,1,1"]
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", lines))
    checked = {r.line_no: r.error for r in loads.checked_lines(spark, tmp_dir, HIRES).collect()}
    assert checked == {
        1: None, 2: "Missing value for name", 3: "Missing value for datetime",
        4: "Missing value for department_id", 5: "Missing value for job_id", 6: "Missing value for id",
        7: "Invalid datetime format", 8: "Invalid datetime format", 9: "Invalid datetime format",
        10: "Hire datetime cannot be in the future", 11: None, 12: None, 13: "Invalid datetime format",
        14: "Invalid datetime format", 15: "Invalid number of columns", 16: "Invalid number of columns",
        17: "Invalid number of columns", 18: "Invalid number of columns", 19: None}
    blank = [r for r in loads.rejects(loads.checked_lines(spark, tmp_dir, HIRES)).collect() if r.line_no == 16]
    assert blank[0].data == []


def test_refused_files_add_nothing(spark, tmp_dir):
    rows = (delivery("h.txt", [hire_line(1)]) + delivery("h.CSV", [hire_line(2)])
            + delivery("h.csv.bak", [hire_line(3)]) + delivery("ok.csv", [hire_line(4)]))
    write_tables(spark, tmp_dir, hire_lines=rows)
    assert [r.id for r in loads.staging(spark, tmp_dir, HIRES).collect()] == ["4"]
    refused = loads.refused_files(spark, tmp_dir).collect()
    assert sorted(r.file_name for r in refused) == ["h.CSV", "h.csv.bak", "h.txt"]
    assert {r.message for r in refused} == {"Only CSV files are allowed"}


def test_last_accepted_line_per_id_wins(spark, tmp_dir):
    later = T0 + dt.timedelta(days=3)
    rows = (delivery("a.csv", [hire_line(1, "Old"), hire_line(1, "Newer"), hire_line("01", "Padded")])
            + delivery("b.csv", [hire_line(1, "Latest"), "1,Bad,soon,1,1"], at=later))
    rows.append(rows[0])  # a line captured twice
    write_tables(spark, tmp_dir, hire_lines=rows)
    staged = {r.id: r.name for r in loads.staging(spark, tmp_dir, HIRES).collect()}
    assert staged == {"1": "Latest", "01": "Padded"}
    s = summary(spark, tmp_dir, HIRES)
    assert (s["records"], s["total_processed"], s["total_rejected"], s["staged"]) == (5, 4, 1, 2)


def test_quoted_labels(spark, tmp_dir):
    write_tables(spark, tmp_dir, department_lines=delivery("d.csv", ['5,"x,y"', '6,"q""r"', "id,department"]))
    rows = {r.id: r.department for r in loads.staging(spark, tmp_dir, DEPARTMENTS).collect()}
    assert rows == {"5": "x,y", "6": 'q"r', "id": "department"}


def test_empty_delivery_is_empty_outcome(spark, tmp_dir):
    write_tables(spark, tmp_dir)
    assert summary(spark, tmp_dir, HIRES)["outcome"] == "empty"


def test_run_load_writes_snapshots_and_rerun_is_identical(spark, tmp_dir):
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", [hire_line(1), hire_line(2), "x"]))
    store = SnapshotStore(spark, tmp_dir + "/state")
    first = sorted(loads.run_load(spark, tmp_dir, HIRES, store).staging.collect())
    second = loads.run_load(spark, tmp_dir, HIRES, store)
    assert sorted(second.staging.collect()) == first
    assert store.versions("stg_hires") == [1, 2]
    assert second.rejects.count() == 1
    assert second.summary.first().total_processed == 2
    assert second.summary.first().rows_replaced == len(first)


def test_snapshot_store_keeps_old_version_until_new_is_complete(spark, tmp_dir):
    store = SnapshotStore(spark, tmp_dir)
    store.write(spark.createDataFrame([(1,)], "a int"), "t")
    import os
    os.makedirs(os.path.join(tmp_dir, "t", "v=2"))  # a write that stopped before its commit
    assert store.latest("t") == 1
    assert store.read("t").collect()[0].a == 1
    store.write(spark.createDataFrame([(2,)], "a int"), "t")
    assert store.latest("t") == 3


@pytest.mark.parametrize("name", ["load_departments", "load_jobs", "load_hires"])
def test_registered_loads_run(spark, small_dir, name):
    assert getattr(loads, name)(spark, small_dir).count() > 0


def test_stopped_write_leaves_previous_staging_visible(spark, tmp_dir):
    import os
    from rosterspark.plans.pipeline import interrupted_load_state
    write_tables(spark, tmp_dir, hire_lines=delivery("h.csv", [hire_line(1), hire_line(2)]))
    store = SnapshotStore(spark, tmp_dir + "/state")
    loads.run_load(spark, tmp_dir, HIRES, store)
    before = sorted(store.read("stg_hires").collect())
    # A second load stopped before its commit: the new version has data files but no _SUCCESS.
    stopped = store.path("stg_hires", 2)
    spark.createDataFrame([("9", "x", "y", "1", "1")], "id string, name string, datetime string, "
                          "department_id string, job_id string").write.parquet(stopped)
    os.remove(os.path.join(stopped, "_SUCCESS"))
    assert sorted(store.read("stg_hires").collect()) == before
    state = {(r.stop_point.split()[0], r.table_name): (r.snapshot, r.rows)
             for r in interrupted_load_state(spark, tmp_dir).collect()}
    assert state[("load", "stg_hired_employees")] == ("previous", 0)
    assert state[("merge", "stg_hired_employees")] == ("new", 2)
    assert state[("merge", "fact_hired_employees")] == ("previous", 0)


def test_progress_batches_span_several_blocks(spark):
    n = 4096 * 1000 * 2 + 1500
    progress = loads.batch_progress(spark.createDataFrame([(n,)], "total_processed bigint"))
    stats = progress.agg({"batch": "max", "rows_in_batch": "sum", "processed": "max"}).first()
    assert (stats["max(batch)"], stats["sum(rows_in_batch)"], stats["max(processed)"]) == (8194, n, n)
    assert progress.where("batch = 8194").first().message == f"Processed {n} rows (final batch)"
    assert progress.where("batch = 4097").first().rows_in_batch == 1000


def test_corrections_and_superseded_lines(spark, tmp_dir):
    from rosterspark.plans import audits
    later = T0 + dt.timedelta(days=30)
    rows = (delivery("a.csv", [hire_line(1, "Ann"), hire_line("001", "Ann"), hire_line(2, "Bo")])
            + delivery("b.csv", [hire_line(1, "Ann B"), hire_line("001", "Ann"), hire_line(2, "Bo")], at=later))
    write_tables(spark, tmp_dir, hire_lines=rows)
    corrections = {r.id: (r.deliveries, r.versions) for r in audits.hire_corrections(spark, tmp_dir).collect()}
    # '1' changed its name later; '001' and '2' were sent again unchanged.
    assert corrections == {"1": (2, 2)}
    superseded = {(r.id, r.file_name, r.kept_file_name) for r in loads.superseded_hire_lines(spark, tmp_dir).collect()}
    assert superseded == {("1", "a.csv", "b.csv"), ("001", "a.csv", "b.csv"), ("2", "a.csv", "b.csv")}


def test_delivery_audit_and_reject_counts(spark, tmp_dir):
    rows = (delivery("ok.csv", [hire_line(1), hire_line(1), "bad", "2,Bo,soon,1,1"])
            + delivery("no.txt", [hire_line(3), "x"]))
    rows.append(rows[0])  # a line captured twice
    write_tables(spark, tmp_dir, hire_lines=rows)
    audit = {r.file_name: (r.refused, r.lines, r.accepted, r.rejected, r.ids)
             for r in loads.delivery_load_audit(spark, tmp_dir).collect() if r.feed == "hires"}
    assert audit == {"ok.csv": (False, 4, 2, 2, 1), "no.txt": (True, 2, 0, 0, 0)}
    counts = {(r.file_name, r.error): r.rejected for r in loads.reject_reason_counts(spark, tmp_dir).collect()
              if r.feed == "hires"}
    assert counts == {("ok.csv", "Invalid number of columns"): 1, ("ok.csv", "Invalid datetime format"): 1}
    assert sum(counts.values()) == summary(spark, tmp_dir, HIRES)["total_rejected"]


def test_line_counts_of_deliveries_count_copies_once(spark):
    """Made-up lines: more than one block of 64, some captured twice, some without a number."""
    from rosterspark.model import LINE_SCHEMA
    from rosterspark.operators.lines import with_fields
    from rosterspark.operators.validation import with_error
    from rosterspark.plans.loads import delivery_line_counts
    good = "{},Name,2021-02-03T04:05:06Z,1,1"
    rows = delivery("a.csv", [good.format(i) if i % 3 else "short" for i in range(150)]) + delivery("b.csv", ["short"])
    rows += rows[40:90] + [("a.csv", rows[0][1], None, good.format(i)) for i in (1, 1, 2)]
    checked = with_error(with_fields(spark.createDataFrame(rows, LINE_SCHEMA)), HIRES)
    counts = {r.file_name: (r.accepted, r.rejected) for r in delivery_line_counts(checked).collect()}
    assert counts == {"a.csv": (102, 50), "b.csv": (0, 1)}
