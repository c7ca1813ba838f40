"""The warehouse from empty tables through every delivery of all three feeds.

Deliveries run in order of arrival, at equal times departments before jobs
before hires.  Each is loaded alone and merged into the tables as they then
stand, with its own arrival as the run's time.

No dimension row is ever deleted, so what a run finds in a dimension follows
from when each id first arrived.  A hire is valid if its department and job
arrived no later than its own delivery.  That makes the whole sequence a few
aggregations over all deliveries instead of a loop over them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.functions import utc_wall_clock
from rosterspark.model import (
    BATCH_SIZE,
    DEPARTMENTS,
    DIMENSION_FEEDS,
    FACT_SCHEMA,
    HIRES,
    JOBS,
    REASON_DEPARTMENT_NOT_INT,
    REASON_ID_NOT_INT,
    REASON_JOB_NOT_INT,
    REASON_UNKNOWN_DEPARTMENT,
    REASON_UNKNOWN_JOB,
    TABLE_SCHEMAS,
    Feed,
)
from rosterspark.operators.conform import VALID_HIRE_COLUMNS, typed_hires, with_hire_reason
from rosterspark.operators.lines import DELIVERY_KEY
from rosterspark.operators.staging import last_line_per_id
from rosterspark.plans.histories import label_periods
from rosterspark.plans.loads import checked_lines, load_audit, rejects
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore


def arrival() -> Column:
    """The time of the run that loads a line: when its delivery arrived."""
    return utc_wall_clock(F.col("delivered_at"))


def grown_dimension(periods: DataFrame, feed: Feed) -> DataFrame:
    """A dimension that began empty: each id's last label, when it was inserted and when its label last changed."""
    by_id = periods.groupBy("id").agg(
        F.max(F.struct("valid_from", "file_name", "label")).alias("last"), F.min("valid_from").alias("first"),
        F.count("*").alias("labels"))
    return by_id.select(
        F.col("id").cast("long").alias(feed.stored_key), F.col("last.label").alias(feed.stored_label),
        utc_wall_clock(F.col("first")).alias("created_timestamp"),
        F.when(F.col("labels") > 1, utc_wall_clock(F.col("last.valid_from"))).alias("updated_timestamp"))


def hires_with_reason(checked: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Staged hires of each delivery, with the reason why the dimensions of that time or another rule refuse them."""
    staged = last_line_per_id(checked, HIRES, within=DELIVERY_KEY)
    # An unknown department or job has no time of arrival, so one join with each dimension answers both questions.
    rows = with_hire_reason(typed_hires(staged, within=DELIVERY_KEY), None, None, within=DELIVERY_KEY)
    for feed, dimension in ((DEPARTMENTS, departments), (JOBS, jobs)):
        since = dimension.select(feed.stored_key, F.col("created_timestamp").alias(f"{feed.name}_since"))
        rows = rows.join(since, feed.stored_key, "left")
    reason = F.col("reason")
    return rows.withColumn(
        "reason",
        F.when(reason.isin(REASON_ID_NOT_INT, REASON_DEPARTMENT_NOT_INT, REASON_JOB_NOT_INT), reason)
         .when(F.col("departments_since").isNull() | (F.col("departments_since") > arrival()), REASON_UNKNOWN_DEPARTMENT)
         .when(F.col("jobs_since").isNull() | (F.col("jobs_since") > arrival()), REASON_UNKNOWN_JOB)
         .otherwise(reason))


def grown_fact(hires: DataFrame) -> DataFrame:
    """A fact that began empty: each employee's last valid row, inserted when the first one arrived."""
    values = VALID_HIRE_COLUMNS[1:]
    by_id = hires.where("reason is null").groupBy("id_employee").agg(
        F.max(F.struct(*DELIVERY_KEY[::-1], *values)).alias("last"), F.min("delivered_at").alias("first"))
    return by_id.select(
        F.col("id_employee").cast("long").alias("id_employee"),
        *[F.col(f"last.{c}").cast(FACT_SCHEMA[c].dataType).alias(c) for c in values],
        utc_wall_clock(F.col("first")).alias("created_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("updated_timestamp"))


def delivery_loads(audit: DataFrame) -> DataFrame:
    """Per delivery its counts, its batches and the rows of the staging that it replaced."""
    earlier = Window.partitionBy("feed").orderBy("delivered_at", "file_name").rowsBetween(Window.unboundedPreceding, -1)
    replaced = F.last(F.when(~F.col("refused"), F.col("ids")), ignorenulls=True).over(earlier)
    return audit.withColumn("batches", F.ceil(F.col("accepted") / BATCH_SIZE)).withColumn(
        "rows_replaced", F.when(F.col("refused"), 0).otherwise(F.coalesce(replaced, F.lit(0))))


def replay_all_feeds(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """The fact after every delivery of all feeds, from empty tables.

    Both dimensions, the fact, the rejected lines, the skipped hires and each
    delivery's counts are written under one run folder.  With the ``run_id``
    of a stopped run, tables that it finished are kept.
    """
    store = SnapshotStore(spark, state_dir(spark, "replay_all_feeds", run_id))

    def stored(df: DataFrame, table: str) -> DataFrame:
        if store.latest(table) is None:
            store.write(df, table)
        return store.read(table, df.schema)

    # Each line is split and checked once; all tables below start from what was found.
    checked = {feed.name: stored(checked_lines(spark, data_dir, feed, arrival(), include_refused=True), f"checked_{feed.name}")
               for feed in (*DIMENSION_FEEDS, HIRES)}
    read = {name: lines.where("not refused").drop("refused") for name, lines in checked.items()}
    departments, jobs = (
        stored(grown_dimension(label_periods(read[feed.name], feed), feed), feed.stored_table) for feed in DIMENSION_FEEDS)
    hires = stored(hires_with_reason(read[HIRES.name], departments, jobs), "staged_hires")
    stored(hires.where("reason is not null").select(*DELIVERY_KEY, "id", "reason"), "quarantine_hires")
    for name, lines in read.items():
        stored(rejects(lines), f"rejects_{name}")
    stored(delivery_loads(load_audit(checked)), "delivery_loads")
    return stored(grown_fact(hires), HIRES.stored_table).select(*TABLE_SCHEMAS[HIRES.stored_table].names)
