"""Audits of the delivered hire lines: datetimes, corrections and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.functions import epoch_micros_ntz, ntz_literal, parse_hire_datetime
from rosterspark.model import DEFAULT_AS_OF, HIRES
from rosterspark.operators.lines import DELIVERY_KEY, LINE_KEY, with_fields
from rosterspark.plans.loads import accepted_lines, checked_lines
from rosterspark.sources.tables import read_lines

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def hire_datetime_parse(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each distinct raw hire datetime text (from well-formed five-field lines
    of every file) with its parsed wall clock, a future flag and line count."""
    fields = with_fields(read_lines(spark, data_dir, HIRES.name))
    text = F.when(F.size("fields") == 5, F.get(F.col("fields"), 2))
    lines = fields.select(*LINE_KEY, text.alias("text")).distinct()
    texts = lines.where(F.col("text") != "").groupBy("text").agg(F.count(F.lit(1)).alias("lines"))
    parsed = parse_hire_datetime(F.col("text"))
    return texts.select("text", parsed.alias("parsed"), (parsed > ntz_literal(as_of)).alias("future"),
                        "lines")


def hire_corrections(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ids whose accepted lines differ between deliveries: later corrections.

    Versions and deliveries are first reduced to distinct (id, delivery,
    version) rows, so the per-id count needs no distinct aggregate over raw
    lines and a hot id is combined before its shuffle.
    """
    accepted = accepted_lines(checked_lines(spark, data_dir, HIRES, as_of), HIRES)
    version = F.struct(*[F.col(c) for c in HIRES.fields[1:]])
    per_delivery = accepted.select("id", *DELIVERY_KEY, version.alias("version")).distinct()
    return (per_delivery.groupBy("id").agg(
                F.count_distinct(F.struct(*DELIVERY_KEY)).alias("deliveries"),
                F.count_distinct("version").alias("versions"),
                F.min("delivered_at").alias("first_delivered_at"),
                F.max("delivered_at").alias("last_delivered_at"))
            .where((F.col("deliveries") >= 2) & (F.col("versions") >= 2)))


def _accepted_with_times(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    accepted = accepted_lines(checked_lines(spark, data_dir, HIRES, as_of), HIRES)
    lines = accepted.select(*LINE_KEY, "department_id", "datetime").distinct()
    return lines.withColumn("hired_at", parse_hire_datetime(F.col("datetime")))


def delivery_lag_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per accepted hire delivery: accepted lines, oldest and newest hire, and
    whole days from the newest hire (read as UTC) to the delivery."""
    per = _accepted_with_times(spark, data_dir, as_of).groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("accepted_lines"),
        F.min("hired_at").alias("oldest_hire"),
        F.max("hired_at").alias("newest_hire"))
    lag = F.floor((F.unix_micros("delivered_at") - epoch_micros_ntz(F.col("newest_hire")))
                  / F.lit(MICROS_PER_DAY)).cast("bigint")
    return per.select(*DELIVERY_KEY, "accepted_lines", "oldest_hire", "newest_hire", lag.alias("lag_days"))


def approx_delivery_lag_quantiles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile lag (hours from hire to
    delivery) of accepted hire lines per raw department_id text.

    ``percentile_approx`` keeps a mergeable sketch per group, so a department
    holding a large share of the lines is summarised map-side; with the
    default accuracy the rank error is at most 1/10,000 of the group.
    """
    lines = _accepted_with_times(spark, data_dir, as_of)
    lag = ((F.unix_micros("delivered_at") - epoch_micros_ntz(F.col("hired_at")))
           / F.lit(MICROS_PER_HOUR)).cast("double")
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    return (lines.groupBy("department_id")
                 .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
                 .select("department_id", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
