"""Small hand-built tables for tests, written as <name>.parquet folders."""

from __future__ import annotations

import datetime as dt
import os

from rosterspark.model import TABLE_SCHEMAS

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 9, 0, tzinfo=UTC)


def delivery(file_name, lines, at=T0):
    """Rows of one delivery: (file_name, delivered_at, line_no, line)."""
    return [(file_name, at, i + 1, line) for i, line in enumerate(lines)]


def ntz(text):
    return dt.datetime.fromisoformat(text)


def write_tables(spark, folder, **tables):
    """Write each table (rows or None for empty) with its model schema.
    Tables not given are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name) or []
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def dim_row(key, label, created="2020-01-01 00:00:00", updated=None):
    return (key, label, ntz(created), ntz(updated) if updated else None)


def fact_row(key, name, hired, dep, job, created="2024-01-01 00:00:00"):
    return (key, name, ntz(hired), dep, job, ntz(created), None)
