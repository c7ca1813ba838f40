"""Every job with a DuckDB restatement returns the same rows on real tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from rosterspark.plans import audits, checks, exports, loads, merges, pipeline, replay, reports
from rosterspark.plans.sql import oracle_queries
from rosterspark.streaming import deliveries, rejects

TABLES = ["department_lines", "job_lines", "hire_lines", "dim_departments", "dim_jobs", "fact_hired_employees"]
MODULES = [audits, checks, exports, loads, merges, pipeline, replay, reports, deliveries, rejects]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(rs):
    return sorted((tuple(norm(x) for x in r) for r in rs), key=repr)


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone='UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return c


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, small_dir, con, name):
    expected = rows(con.execute(oracle_queries()[name]).fetchall())
    got = rows(tuple(r) for r in job(name)(spark, small_dir).collect())
    assert got == expected
