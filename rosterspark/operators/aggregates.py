"""Report aggregates: calendar filters, quarter counts, above-mean tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspark.functions import ntz_literal

# Collation of report sort keys: US English, where case only breaks ties.
REPORT_COLLATION = "en_USA"


def in_year(ts: Column, year: int) -> Column:
    """Half-open range on the wall clock, so Parquet can skip row groups."""
    return (ts >= ntz_literal(f"{year:04d}-01-01 00:00:00")) & (ts < ntz_literal(f"{year + 1:04d}-01-01 00:00:00"))


def quarter_counts(df: DataFrame, keys: list, ts: str = "hire_datetime") -> DataFrame:
    """q1..q4 counts per group; an empty quarter is 0, an empty group absent."""
    quarter = F.quarter(F.col(ts))
    return df.groupBy(*keys).agg(*[F.count_if(quarter == q).alias(f"q{q}") for q in range(1, 5)])


def report_order(*columns: str) -> list[Column]:
    """Sort keys for labels in US-English collation."""
    return [F.collate(F.col(c), REPORT_COLLATION) for c in columns]


def above_mean(counts: DataFrame, measure: str = "hired") -> DataFrame:
    """Rows whose ``measure`` is strictly above the mean over all rows.

    The counts frame has one row per dimension member, so the whole-frame
    mean is a window over a frame whose size is bounded by the dimension.
    """
    mean = F.avg(F.col(measure)).over(Window.partitionBy())
    return counts.withColumn("_mean", mean).where(F.col(measure) > F.col("_mean")).drop("_mean")


def pivot_metrics(parts: list[DataFrame], names: list[str], keys: list[str] | None = None) -> DataFrame:
    """Join one-row (or one-row-per-key) metric frames into one result
    without a cross join: each part is unpivoted to (keys, metric, value),
    the parts are united and pivoted back on the known metric names."""
    keys = list(keys or [])
    long = None
    for part in parts:
        cols = [c for c in part.columns if c not in keys]
        piece = (part.select(*keys, *[F.col(c).cast("bigint").alias(c) for c in cols])
                     .unpivot(keys, cols, "metric", "value"))
        long = piece if long is None else long.unionByName(piece)
    grouped = long.groupBy(*keys).pivot("metric", names).agg(F.first("value"))
    return grouped.select(*keys, *names)
