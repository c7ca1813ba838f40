"""Scan delivered line tables and stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterspark.model import FEEDS_BY_NAME, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored or delivered table by name, read with its fixed schema.

    Nothing is inferred, so a table written by another tool with wider types
    is read as the model declares it.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_lines(spark: SparkSession, data_dir: str, feed: str, partitions: int | None = None) -> DataFrame:
    """Raw delivered lines of one feed: file_name, delivered_at, line_no, line.

    ``partitions`` deals the lines out anew before they are split and checked,
    for tables stored in fewer row groups than the work should have tasks.
    """
    lines = read_table(spark, data_dir, FEEDS_BY_NAME[feed].lines_table)
    return lines.repartition(partitions) if partitions else lines
