"""Delivered lines: identity, deliveries, refused files and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspark.functions import split_csv_line
from rosterspark.model import CSV_SUFFIX

LINE_KEY = ["file_name", "delivered_at", "line_no"]
DELIVERY_KEY = ["file_name", "delivered_at"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: rows equal in file_name, delivered_at and line_no are
    copies of one captured line.  Aggregates partially before its shuffle."""
    return lines.dropDuplicates(LINE_KEY)


def is_refused(file_name: Column) -> Column:
    """True when a delivery's name does not end in the exact text '.csv'."""
    return ~F.coalesce(file_name.endswith(CSV_SUFFIX), F.lit(False))


def readable(lines: DataFrame) -> DataFrame:
    """Lines of deliveries every load accepts to read."""
    return lines.where(~is_refused(F.col("file_name")))


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``fields``: the line's CSV fields in order."""
    return lines.withColumn("fields", split_csv_line(F.col("line")))


def delivery_order(prefix: str = "") -> Column:
    """Sort key of deliveries and lines: delivered_at, file_name, line_no."""
    return F.struct(F.col(prefix + "delivered_at").alias("delivered_at"),
                    F.col(prefix + "file_name").alias("file_name"),
                    F.col(prefix + "line_no").alias("line_no"))
