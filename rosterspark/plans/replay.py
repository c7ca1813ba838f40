"""Replays of hire deliveries: the fact at a cutoff, or rebuilt from nothing.

Deliveries apply in order of delivered_at, then file_name.  Each is a load
(last accepted line per id text within it) followed by a fact merge against
fixed dimensions.  Because validity is decided inside each delivery, the
result of applying them one by one is, per employee, the valid row of the
latest delivery that has one, laid over the starting fact.  The replay is
therefore one aggregation over all deliveries rather than a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.functions import ntz_literal, utc_micros
from rosterspark.model import DEFAULT_AS_OF, DEPARTMENTS, FACT_COLUMNS, FACT_SCHEMA, FACT_SNAPSHOT_SCHEMA, HIRES, JOBS
from rosterspark.operators.conform import typed_hires, valid_hires, with_hire_reason
from rosterspark.operators.lines import DELIVERY_KEY, readable, with_fields
from rosterspark.operators.merge import latest_versions
from rosterspark.operators.staging import last_line_per_id
from rosterspark.operators.validation import with_error
from rosterspark.plans.merges import refreshed_dimension
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_lines, read_table, table_path

DEFAULT_CUTOFF = "2023-01-01 00:00:00"


def valid_rows_by_delivery(lines: DataFrame, departments: DataFrame, jobs: DataFrame,
                           as_of=DEFAULT_AS_OF) -> DataFrame:
    """Valid typed hires of each delivery on its own: file_name, delivered_at,
    id_employee, name, hire_datetime, id_department, id_job.

    ``lines`` are raw delivered hire lines; copies of a line are harmless
    because staging keeps the last line per id text.
    """
    checked = with_error(with_fields(readable(lines)), HIRES, as_of)
    return valid_rows_of_checked(checked, departments, jobs)


def valid_rows_of_checked(checked: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """As ``valid_rows_by_delivery``, from lines already split and checked."""
    staged = last_line_per_id(checked, HIRES, within=DELIVERY_KEY, per_number=True)
    reasoned = with_hire_reason(typed_hires(staged, within=[*DELIVERY_KEY, "repeated"]), departments, jobs,
                                within=DELIVERY_KEY, repeated=F.col("repeated"))
    return valid_hires(reasoned, within=DELIVERY_KEY)


def overlay(fact: DataFrame, latest: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lays the latest valid versions over ``fact``: matched employees take
    the new values and keep their audit columns; new ones are inserted at
    ``as_of``; the rest stay."""
    new = latest.select("id_employee", *[F.col(c).alias("new_" + c) for c in FACT_COLUMNS[1:5]],
                        F.lit(True).alias("_new"))
    old = fact.select(*FACT_COLUMNS, F.lit(True).alias("_old"))
    joined = old.join(new, "id_employee", "full_outer")
    is_new = F.col("_new").isNotNull()
    inserted = F.col("_old").isNull()
    return joined.select(
        "id_employee",
        *[F.when(is_new, F.col("new_" + c)).otherwise(F.col(c)).alias(c) for c in FACT_COLUMNS[1:5]],
        F.when(inserted, ntz_literal(as_of)).otherwise(F.col("created_timestamp")).alias("created_timestamp"),
        F.when(inserted, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("updated_timestamp"))
         .alias("updated_timestamp"))


def replay(lines: DataFrame, fact: DataFrame, departments: DataFrame, jobs: DataFrame,
           as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fact after applying every delivery in ``lines`` in order."""
    latest = latest_versions(valid_rows_by_delivery(lines, departments, jobs, as_of))
    return overlay(fact, latest, as_of)


def fact_as_of_delivery(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """The stored fact after the hire deliveries received before ``cutoff``
    (UTC), applied in order against the stored dimensions."""
    # An instant built from epoch microseconds is zone-independent and folds
    # to a constant, so the comparison reaches the Parquet scan.
    lines = read_lines(spark, data_dir, HIRES.name) \
        .where(F.col("delivered_at") < F.timestamp_micros(F.lit(utc_micros(cutoff))))
    return replay(lines, read_table(spark, data_dir, HIRES.stored_table),
                  read_table(spark, data_dir, DEPARTMENTS.stored_table),
                  read_table(spark, data_dir, JOBS.stored_table), as_of)


def rebuild_fact_from_deliveries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                                 run_id: str | None = None) -> DataFrame:
    """Backfill the fact from nothing by replaying every hire delivery against
    freshly refreshed dimensions, and write it as a new snapshot.

    The replay runs as the delivery stream over the hire lines, so its
    checkpoint lets a stopped rebuild resume after the last applied
    micro-batch; pass the same ``run_id`` to resume.  The rebuilt fact is
    then written as a new snapshot, partitioned by hire year.
    """
    from rosterspark.streaming.deliveries import run_delivery_stream

    folder = state_dir(spark, "rebuild_fact", run_id)
    store = SnapshotStore(spark, folder + "/tables")
    for feed in (DEPARTMENTS, JOBS):
        if store.latest(feed.stored_table) is None:
            store.write(refreshed_dimension(spark, data_dir, feed, as_of), feed.stored_table)
    empty = spark.createDataFrame([], FACT_SCHEMA)
    result = run_delivery_stream(spark, table_path(data_dir, HIRES.lines_table), folder, empty,
                                 store.read(DEPARTMENTS.stored_table), store.read(JOBS.stored_table), as_of)
    store.write(result.fact.withColumn("hire_year", F.year("hire_datetime")), HIRES.stored_table,
                partition_by=["hire_year"])
    return store.read(HIRES.stored_table, FACT_SNAPSHOT_SCHEMA).select(*FACT_COLUMNS)
