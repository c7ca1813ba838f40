"""Reports: year boundaries, quarters, label grouping, order and the mean."""

from rosterspark.plans import exports, reports
from tests.builders import dim_row, fact_row, write_tables

# Every name, label and time below is made up for the tests.


def _world(spark, folder, fact, deps=None, jobs=None):
    deps = deps or [dim_row(1, "GPS Lead"), dim_row(2, "Gardener"), dim_row(3, "analyst"), dim_row(4, "analyst")]
    jobs = jobs or [dim_row(1, "Clerk"), dim_row(2, "Clerk")]
    return write_tables(spark, folder, dim_departments=deps, dim_jobs=jobs, fact_hired_employees=fact)


def test_quarter_boundaries_and_collation_order(spark, tmp_dir):
    fact = [fact_row(1, "a", "2021-01-01 00:00:00", 1, 1), fact_row(2, "b", "2021-03-31 23:59:59", 1, 2),
            fact_row(3, "c", "2021-04-01 00:00:00", 2, 1), fact_row(4, "d", "2021-12-31 23:59:59", 3, 1),
            fact_row(5, "e", "2022-01-01 00:00:00", 3, 1), fact_row(6, "f", "2020-12-31 23:59:59", 3, 1),
            fact_row(7, "g", "2021-07-01 00:00:00", 4, 2), fact_row(8, "h", "2021-07-01 00:00:00", 9, 1)]
    _world(spark, tmp_dir, fact)
    rows = [tuple(r) for r in reports.hired_by_quarter(spark, tmp_dir).collect()]
    assert rows == [("analyst", "Clerk", 0, 0, 1, 1), ("Gardener", "Clerk", 0, 1, 0, 0),
                    ("GPS Lead", "Clerk", 2, 0, 0, 0)]
    lines = [r.json for r in exports.hired_by_quarter_json(spark, tmp_dir).orderBy("line_no").collect()]
    assert lines[0] == '{"department":"analyst","job":"Clerk","q1":0,"q2":0,"q3":1,"q4":1}'


def test_above_mean_is_strict_and_ignores_idle_departments(spark, tmp_dir):
    fact = [fact_row(i, "x", "2021-02-01 00:00:00", 1 + (i % 2), 1) for i in range(4)]
    fact.append(fact_row(99, "y", "2019-02-01 00:00:00", 3, 1))
    _world(spark, tmp_dir, fact)
    assert reports.departments_above_mean(spark, tmp_dir).count() == 0
    fact.append(fact_row(50, "z", "2021-05-01 00:00:00", 1, 1))
    _world(spark, tmp_dir, fact)
    rows = [tuple(r) for r in reports.departments_above_mean(spark, tmp_dir).collect()]
    assert rows == [(1, "GPS Lead", 3)]
    mean = reports.mean_hires_per_department(spark, tmp_dir).first()
    assert (mean.departments, mean.total_hired, mean.mean_hired) == (2, 5, 2.5)


def test_shared_labels_combine_in_quarterly_report_but_not_per_id(spark, tmp_dir):
    fact = [fact_row(1, "a", "2021-02-01 00:00:00", 3, 1), fact_row(2, "b", "2021-02-01 00:00:00", 4, 2)]
    _world(spark, tmp_dir, fact)
    assert [tuple(r) for r in reports.hired_by_quarter(spark, tmp_dir).collect()] == [("analyst", "Clerk", 2, 0, 0, 0)]
    assert sorted(tuple(r) for r in reports.hires_per_department(spark, tmp_dir).collect()) == [
        (3, "analyst", 1), (4, "analyst", 1)]


def test_empty_year_mean(spark, tmp_dir):
    _world(spark, tmp_dir, [fact_row(1, "a", "2019-02-01 00:00:00", 1, 1)])
    mean = reports.mean_hires_per_department(spark, tmp_dir).first()
    assert (mean.departments, mean.total_hired, mean.mean_hired) == (0, 0, None)


def test_above_mean_order_and_json(spark, tmp_dir):
    fact = ([fact_row(i, "x", "2021-02-01 00:00:00", 2, 1) for i in range(6)]
            + [fact_row(10 + i, "x", "2021-02-01 00:00:00", 1, 1) for i in range(6)]
            + [fact_row(20 + i, "x", "2021-02-01 00:00:00", 3, 1) for i in range(9)]
            + [fact_row(40, "x", "2021-02-01 00:00:00", 4, 1)])
    _world(spark, tmp_dir, fact)
    rows = [tuple(r) for r in reports.departments_above_mean(spark, tmp_dir).collect()]
    assert rows == [(3, "analyst", 9), (1, "GPS Lead", 6), (2, "Gardener", 6)]
    lines = [tuple(r) for r in exports.departments_above_mean_json(spark, tmp_dir).orderBy("line_no").collect()]
    assert lines == [(1, '{"id":3,"department":"analyst","hired":9}'),
                     (2, '{"id":1,"department":"GPS Lead","hired":6}'),
                     (3, '{"id":2,"department":"Gardener","hired":6}')]
