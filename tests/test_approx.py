"""Approximate aggregates stay within their stated error of exact answers."""

import os

import duckdb
import numpy as np

from rosterspark.plans import audits, reports
from rosterspark.plans.sql import HIRES_CHECKED, parse


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["hire_lines", "dim_departments", "fact_hired_employees"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def test_distinct_names_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(_con(folder).execute(
        "SELECT f.id_department, count(DISTINCT f.name) FROM fact_hired_employees f "
        "JOIN dim_departments d ON f.id_department = d.id_department GROUP BY 1").fetchall())
    got = {r.id: (r.distinct_names, r.hires) for r in reports.approx_distinct_names_by_department(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (estimate, hires) in got.items():
        assert abs(estimate - exact[key]) <= 0.05 * exact[key]
        assert hires >= exact[key]


def test_lag_quantiles_fall_in_their_rank_windows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lags = _con(folder).execute(
        "WITH " + HIRES_CHECKED + f" SELECT fields[4], (epoch_us(delivered_at) - epoch_us({parse('fields[3]')})) / 3.6e9 "
        "FROM hire_accepted").fetchall()
    by_dep = {}
    for dep, lag in lags:
        by_dep.setdefault(dep, []).append(lag)
    got = {r.department_id: r for r in audits.approx_delivery_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(by_dep)
    for dep, values in by_dep.items():
        values = np.sort(np.array(values))
        row = got[dep]
        assert row.lines == len(values)
        for q, estimate in ((0.5, row.p50), (0.9, row.p90)):
            low = values[max(int(np.floor((q - 0.01) * len(values))) - 1, 0)]
            high = values[min(int(np.ceil((q + 0.01) * len(values))), len(values) - 1)]
            assert low - 1e-6 <= estimate <= high + 1e-6, (dep, q)
