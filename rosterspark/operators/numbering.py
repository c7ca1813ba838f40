"""Row numbers over whole tables, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterspark.session import state_dir


def number_rows(df: DataFrame, order: list[str], name: str = "line_no") -> DataFrame:
    """``df`` with its rows numbered from 1 in the order of ascending columns.

    Rows are dealt over ranges of the order and written once, so that a range
    keeps its rows when tasks run again. Each range is numbered by itself, from
    where the ones before it end; only the size of each range is summed in one
    place. Rows with equal values in all of ``order`` share a range, so the
    order should tell rows apart.
    """
    spark = df.sparkSession
    folder = state_dir(spark, "numbered_rows")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    placed = spark.read.parquet(folder)
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return placed.withColumn("_place", place).join(starts, "_range").select(
        (F.col("_before") + F.col("_place")).alias(name), *df.columns)
