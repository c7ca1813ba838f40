"""All three feeds as one stream, where hires wait for their department and job.

A micro-batch decides each delivery that it has lines of, from all its lines so
far, and appends what the delivery brings: labels, or hires without a fault of
their own. A list of deliveries by day tells which earlier batches have lines of
them. Only those are read, so its cost doesn't grow with the stream's age.
Whether a hire is complete follows from all that has been brought, so the tables
are derived from these decisions when they are published, and neither the order
of arrival nor the cut into batches matters.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.functions import utc_wall_clock
from rosterspark.model import DEFAULT_AS_OF, DIMENSION_FEEDS, FEEDS, HIRES, Feed
from rosterspark.operators.conform import VALID_HIRE_COLUMNS, dimension_source, with_dimension_reason
from rosterspark.operators.lines import DELIVERY_KEY, readable, with_fields
from rosterspark.operators.staging import last_line_per_id
from rosterspark.operators.validation import dimension_error, hire_error
from rosterspark.plans.replay import valid_rows_of_checked
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore, completed_batches, write_batch_output
from rosterspark.sources.tables import table_path
from rosterspark.streaming.deliveries import line_stream

LINES = "feed string, file_name string, delivered_at timestamp, line_no long, fields array<string>, error string"
DELIVERIES = "feed string, file_name string, delivered_at timestamp, day date, batch_id long"
#: What a delivery brings. One row of each has no id, so that a delivery that brings nothing is known too.
BROUGHT = ("feed string, file_name string, delivered_at timestamp, id long, label string, name string, hire_datetime timestamp_ntz, "
           "id_department long, id_job long, decided_in long")


@dataclass
class Tables:
    """Published tables: both dimensions, the fact, and hires that wait with what each lacks."""

    departments: DataFrame
    jobs: DataFrame
    fact: DataFrame
    waiting: DataFrame


def _brought_by(lines: DataFrame, deliveries: DataFrame, batch_id: int) -> DataFrame:
    """What each of the ``deliveries`` in ``lines`` brings by itself."""
    parts = [deliveries.select("feed", *DELIVERY_KEY)]
    for feed in FEEDS:
        of_feed = lines.where(F.col("feed") == feed.name)
        if feed is HIRES:
            rows = valid_rows_of_checked(of_feed, None, None).withColumnRenamed("id_employee", "id")
        else:
            staged = last_line_per_id(of_feed, feed, within=DELIVERY_KEY)
            rows = dimension_source(with_dimension_reason(staged, feed, DELIVERY_KEY), DELIVERY_KEY)
        parts.append(rows.withColumn("feed", F.lit(feed.name)))
    brought = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return brought.withColumn("decided_in", F.lit(batch_id).cast("long"))


def _known(brought: DataFrame, feed: Feed) -> DataFrame:
    """Each id's latest label and when a delivery first brought it."""
    last = F.max(F.struct(*DELIVERY_KEY[::-1], "label")).alias("last")
    return brought.where((F.col("feed") == feed.name) & F.col("id").isNotNull()).groupBy(F.col("id").alias(feed.stored_key)).agg(
        last, F.min("delivered_at").alias(f"{feed.stored_label}_since")).select(
        feed.stored_key, F.col("last.label").alias(feed.stored_label), f"{feed.stored_label}_since")


def publish(store: SnapshotStore, brought: DataFrame) -> Tables:
    """Write the tables that all deliveries add up to."""
    delivery = ["feed", *DELIVERY_KEY]
    last = brought.groupBy(*delivery).agg(F.max("decided_in").alias("decided_in"))
    brought = brought.join(last, [*delivery, "decided_in"], "left_semi")
    for feed in DIMENSION_FEEDS:
        store.write(_known(brought, feed), feed.stored_table)
    departments, jobs = (store.read(feed.stored_table) for feed in DIMENSION_FEEDS)
    hires = (brought.where((F.col("feed") == HIRES.name) & F.col("id").isNotNull()).withColumnRenamed("id", "id_employee")
             .join(departments.drop("department"), "id_department", "left").join(jobs.drop("job"), "id_job", "left")
             .select(*VALID_HIRE_COLUMNS, *DELIVERY_KEY, "department_since", "job_since"))
    no_department, no_job = F.col("department_since").isNull(), F.col("job_since").isNull()
    lacks = F.when(no_department & no_job, "both").when(no_department, "department").when(no_job, "job")
    store.write(hires.withColumn("lacks", lacks).where("lacks is not null").drop("department_since", "job_since"), "waiting_hires")
    values = VALID_HIRE_COLUMNS[1:]
    complete = hires.where(~no_department & ~no_job).withColumn(
        "complete_at", F.greatest("delivered_at", "department_since", "job_since"))
    latest = F.max(F.struct(*DELIVERY_KEY[::-1], *values, "complete_at")).alias("latest")
    store.write(complete.groupBy("id_employee").agg(latest).select(
        "id_employee", *[f"latest.{c}" for c in (*values, *DELIVERY_KEY, "complete_at")]), HIRES.stored_table)
    return Tables(departments, jobs, store.read(HIRES.stored_table), store.read("waiting_hires"))


def run_all_feeds(spark: SparkSession, lines: dict[str, str], folder: str, as_of=DEFAULT_AS_OF,
                  max_files_per_trigger: int | None = None) -> Tables:
    """Process all landed files of the three feeds, then publish the tables.

    ``lines`` gives the path of each feed's line files. Called again with the same
    ``folder``, the stream goes on where its checkpoint stopped; a batch that runs
    again keeps what it has finished writing.
    """
    lines_dir, deliveries_dir, brought_dir = (os.path.join(folder, name) for name in ("lines", "deliveries", "brought"))

    def earlier_lines(touched: DataFrame, batch_id: int) -> DataFrame | None:
        """Lines of the ``touched`` deliveries that earlier batches brought."""
        days = [r.day for r in touched.select("day").distinct().collect()]
        # Only folders of these days are listed and read.
        same_days = spark.read.schema(DELIVERIES).option("basePath", deliveries_dir).parquet(
            *[f"{deliveries_dir}/batch_id=*/day={day}" for day in days])
        key = ["feed", *DELIVERY_KEY]
        batches = same_days.where(F.col("batch_id") < batch_id).join(touched, key, "left_semi").select("batch_id").distinct().collect()
        if not batches:
            return None
        lines = spark.read.schema(LINES).parquet(*[f"{lines_dir}/batch_id={r.batch_id}" for r in batches])
        return lines.join(touched, key, "left_semi")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        fields = F.col("fields")
        error = F.when(F.col("feed") == HIRES.name, hire_error(fields, as_of)).otherwise(dimension_error(fields))
        checked = with_fields(readable(batch)).drop("line").withColumn("error", error)
        # Not in folders by day, as Spark would have to sort whole lines for that.
        write_batch_output(checked, f"{lines_dir}/batch_id={batch_id}")
        lines = spark.read.schema(LINES).parquet(f"{lines_dir}/batch_id={batch_id}").where("delivered_at is not null")
        touched = lines.select("feed", *DELIVERY_KEY).distinct().withColumn("day", F.to_date(utc_wall_clock(F.col("delivered_at"))))
        write_batch_output(touched, f"{deliveries_dir}/batch_id={batch_id}", ["day"])
        touched = spark.read.schema(DELIVERIES).parquet(f"{deliveries_dir}/batch_id={batch_id}").drop("batch_id")
        if touched.isEmpty():
            return
        earlier = earlier_lines(touched, batch_id)
        lines = lines if earlier is None else lines.unionByName(earlier)
        write_batch_output(_brought_by(lines, touched, batch_id), f"{brought_dir}/batch_id={batch_id}")

    streams = [line_stream(spark, lines[feed.name], max_files_per_trigger).withColumn("feed", F.lit(feed.name)) for feed in FEEDS]
    query = (reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    paths = [f"{brought_dir}/batch_id={b}" for b in completed_batches(spark, brought_dir)]
    brought = spark.read.schema(BROUGHT).parquet(*paths) if paths else spark.createDataFrame([], BROUGHT)
    return publish(SnapshotStore(spark, os.path.join(folder, "tables")), brought)


def stream_all_feeds(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The fact after all feeds have streamed in, each hire with the delivery that brought it and when it was complete."""
    paths = {feed.name: table_path(data_dir, feed.lines_table) for feed in FEEDS}
    return run_all_feeds(spark, paths, state_dir(spark, "stream_all_feeds", run_id)).fact
