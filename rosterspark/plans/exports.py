"""Report exports: JSON records in report order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.model import DEFAULT_YEAR
from rosterspark.operators.aggregates import report_order
from rosterspark.plans import reports
from rosterspark.session import kept_dir
from rosterspark.sources.exports import write_json_lines
from rosterspark.sources.snapshots import SnapshotStore


def json_records(report: DataFrame, order: list) -> DataFrame:
    """(line_no, json) per report row: compact JSON objects with the report's
    columns as keys in column order.  Reports are bounded by the dimensions,
    so numbering them with a global window is cheap."""
    numbered = report.withColumn("line_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return numbered.select("line_no", F.to_json(F.struct(*report.columns)).alias("json"))


def _export(spark: SparkSession, data_dir: str, lines: DataFrame, name: str) -> DataFrame:
    """Write the records in place of the last export of the same data."""
    store = SnapshotStore(spark, kept_dir(spark, f"export_{name}", data_dir))
    write_json_lines(lines, store.next_path("json"))
    return lines


def hired_by_quarter_json(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the quarterly report as JSON lines; returns (line_no, json)."""
    report = reports.hired_by_quarter(spark, data_dir, year)
    lines = json_records(report, report_order("department", "job") + [F.col("department"), F.col("job")])
    return _export(spark, data_dir, lines, "hired_by_quarter")


def departments_above_mean_json(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Write the above-mean departments report as JSON lines."""
    report = reports.departments_above_mean(spark, data_dir, year)
    lines = json_records(report, [F.desc("hired"), F.asc("id")])
    return _export(spark, data_dir, lines, "departments_above_mean")
