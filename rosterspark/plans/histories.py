"""Where stored rows come from, how labels changed, and taking a delivery back."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterspark.functions import parse_hire_datetime, split_csv_line, to_int32, utc_wall_clock
from rosterspark.model import (
    DEFAULT_AS_OF, DEFAULT_YEAR, DEPARTMENTS, DIMENSION_FEEDS, FACT_COLUMNS, FACT_SCHEMA, HIRES, JOBS, LINE_SCHEMA, Feed,
)
from rosterspark.operators.aggregates import in_year
from rosterspark.operators.as_of import with_last_change
from rosterspark.operators.conform import dimension_source, typed_hires, with_dimension_reason, with_hire_reason
from rosterspark.operators.lines import DELIVERY_KEY, LINE_KEY, delivery_order, readable
from rosterspark.operators.merge import latest_versions
from rosterspark.operators.staging import last_line_per_id
from rosterspark.plans.loads import accepted_lines, checked_lines
from rosterspark.plans.merges import refreshed_dimension
from rosterspark.plans.replay import overlay, valid_rows_by_delivery
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_lines, read_table


def label_periods(checked: DataFrame, feed: Feed) -> DataFrame:
    """From when to when each id carried which label, and the file that brought it.

    Every delivery is staged and conformed on its own.  Repeating the label an
    id already carries opens no period.
    """
    staged = last_line_per_id(checked, feed, within=DELIVERY_KEY)
    brought = dimension_source(with_dimension_reason(staged, feed, within=DELIVERY_KEY), within=DELIVERY_KEY)
    in_order = Window.partitionBy("id").orderBy("delivered_at", "file_name")
    changed = brought.withColumn("before", F.lag("label").over(in_order)).where("before is null or before != label")
    return changed.select(F.lit(feed.name).alias("feed"), "id", "label", "file_name", F.col("delivered_at").alias("valid_from"),
                          F.lead("delivered_at").over(in_order).alias("valid_to"))


def dimension_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which label each department and job carried from when to when."""
    departments, jobs = (label_periods(checked_lines(spark, data_dir, f), f) for f in DIMENSION_FEEDS)
    return departments.unionByName(jobs)


def hire_labels_when_hired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored hire with the department and job labels in force when the employee was hired.

    A label is null where the hire came before the id's first delivery.
    """
    hires = read_table(spark, data_dir, HIRES.stored_table).select("id_employee", "hire_datetime", "id_department", "id_job")
    for feed in DIMENSION_FEEDS:
        periods = label_periods(checked_lines(spark, data_dir, feed), feed).select(
            F.col("id").cast("long").alias(feed.stored_key), F.col("label").alias(feed.stored_label),
            utc_wall_clock(F.col("valid_from")).alias("hire_datetime"), "file_name")
        hires = with_last_change(hires, periods, feed.stored_key, "hire_datetime", feed.stored_label, ["file_name"])
    return hires.select("id_employee", "hire_datetime", "id_department", "department", "id_job", "job")


def quarterly_report_changes(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How each hire delivery changed the quarterly report: counts after it minus those before.

    An employee's valid rows follow each other by delivery, after the stored row.
    Each takes one hire from where the row before it counted and adds one where it
    counts itself, so no delivery needs the report of another.
    """
    fact, departments, jobs = (read_table(spark, data_dir, f.stored_table) for f in (HIRES, DEPARTMENTS, JOBS))
    place = F.struct("hire_datetime", "id_department", "id_job").alias("place")
    stored = fact.select("id_employee", place)
    brought = valid_rows_by_delivery(read_lines(spark, data_dir, HIRES.name), departments, jobs, as_of).select(
        "id_employee", place, *DELIVERY_KEY)
    in_order = Window.partitionBy("id_employee").orderBy(F.asc_nulls_first("delivered_at"), "file_name")
    moves = (brought.unionByName(stored, allowMissingColumns=True).withColumn("before", F.lag("place").over(in_order))
             .where(F.col("delivered_at").isNotNull() & ~F.col("place").eqNullSafe(F.col("before"))))
    signs = F.array(F.struct(F.lit(1).alias("sign"), F.col("place")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("place")))
    counted = (moves.select(*DELIVERY_KEY, F.explode(signs).alias("c")).select(*DELIVERY_KEY, "c.sign", "c.place.*")
               .where(in_year(F.col("hire_datetime"), year))
               .join(departments.select("id_department", "department"), "id_department").join(jobs.select("id_job", "job"), "id_job"))
    quarter = F.quarter("hire_datetime")
    sums = counted.groupBy(*DELIVERY_KEY, "department", "job").agg(
        *[F.sum(F.when(quarter == q, F.col("sign")).otherwise(0)).cast("long").alias(f"q{q}") for q in range(1, 5)])
    return sums.where("q1 != 0 or q2 != 0 or q3 != 0 or q4 != 0")


def hires_never_stored(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ids that delivered lines name but that a rebuild of the fact never stores, with the reason of their last line."""
    checked = checked_lines(spark, data_dir, HIRES, as_of)
    store = SnapshotStore(spark, state_dir(spark, "hires_never_stored"))
    departments, jobs = (refreshed_dimension(spark, data_dir, feed, as_of) for feed in DIMENSION_FEEDS)
    staged = typed_hires(last_line_per_id(checked, HIRES, within=DELIVERY_KEY), within=DELIVERY_KEY)
    store.write(with_hire_reason(staged, departments, jobs, within=DELIVERY_KEY).select(*DELIVERY_KEY, "id", "id_employee", "reason"),
                "staged_hires")
    staged = store.read("staged_hires")
    named = checked.select(F.get("fields", F.lit(0)).alias("id"), *LINE_KEY, "error").where("id != ''").distinct()
    last = F.max(F.struct(delivery_order(), "error")).alias("last")
    ids = named.groupBy("id").agg(F.count("*").alias("lines"), last).select("id", "lines", "last.*").select(
        "id", "lines", *[F.col(f"col1.{c}").alias(c) for c in LINE_KEY], "error")
    valid = staged.where("reason is null").select("id_employee").distinct()
    never = ids.withColumn("id_employee", to_int32(F.col("id"))).join(valid, "id_employee", "left_anti").drop("id_employee")
    reasons = staged.where("reason is not null").select(*DELIVERY_KEY, "id", "reason")
    return never.join(reasons, [*DELIVERY_KEY, "id"], "left").select(
        "id", "lines", *LINE_KEY, F.coalesce("error", "reason").alias("reason"))


def erase_employees(store: SnapshotStore, lines: DataFrame, fact: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write the hire lines and the fact without the employees whose ``id_employee`` is in ``ids``.

    A line belongs to an employee if its first field is their id, whatever is
    wrong with the rest of it or with its file. Other lines stay as they are.
    Readers of ``erased_tables`` see both new tables at once, or still the old ones.
    """
    gone = ids.select(F.col("id_employee").alias("_gone")).where("_gone is not null").distinct()
    owner = to_int32(F.get(split_csv_line(F.col("line")), F.lit(0)))
    store.write(lines.join(gone, owner == F.col("_gone"), "left_anti"), HIRES.lines_table)
    store.write(fact.join(gone, F.col("id_employee") == F.col("_gone"), "left_anti"), HIRES.stored_table)
    versions = [(store.latest(HIRES.lines_table), store.latest(HIRES.stored_table))]
    store.write(lines.sparkSession.createDataFrame(versions, "lines long, fact long"), "erasures")
    return erased_tables(store)


def erased_tables(store: SnapshotStore) -> tuple[DataFrame, DataFrame]:
    """Hire lines and fact as the last finished erasure left them."""
    last = store.read("erasures").first()
    read = store.spark.read
    return (read.schema(LINE_SCHEMA).parquet(store.path(HIRES.lines_table, last.lines)),
            read.schema(FACT_SCHEMA).parquet(store.path(HIRES.stored_table, last.fact)))


def trace_stored_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per stored hire, how many accepted lines carry its id, how many agree with
    it, and the latest that does.

    Lines that say the same are counted before they meet the fact, so an id
    that fills many lines joins as a few rows.
    """
    accepted = accepted_lines(checked_lines(spark, data_dir, HIRES, as_of), HIRES)
    values = ["name", "hire_datetime", "id_department", "id_job"]
    said = (accepted.select(*LINE_KEY, to_int32(F.col("id")).alias("id_employee"), "name",
                            parse_hire_datetime(F.col("datetime")).alias("hire_datetime"),
                            to_int32(F.col("department_id")).alias("id_department"),
                            to_int32(F.col("job_id")).alias("id_job"))
            .where("id_employee is not null").distinct()
            .groupBy("id_employee", F.struct(*values).alias("said"))
            .agg(F.count("*").alias("n"), F.max(delivery_order()).alias("latest")))
    stored = read_table(spark, data_dir, HIRES.stored_table).select("id_employee", F.struct(*values).alias("stored"))
    agrees = F.col("said").eqNullSafe(F.col("stored"))
    traced = stored.join(said, "id_employee", "left").groupBy("id_employee").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("lines"), F.coalesce(F.sum(F.when(agrees, F.col("n"))), F.lit(0)).alias("matches"),
        F.max(F.when(agrees, F.col("latest"))).alias("latest"))
    return traced.select("id_employee", "lines", "matches", *[f"latest.{c}" for c in LINE_KEY])


@dataclass
class Withdrawal:
    fact: DataFrame
    changes: DataFrame


def largest_delivery(lines: DataFrame) -> tuple | None:
    """File name and epoch microseconds of the delivery with the most lines; the latest of equals."""
    top = lines.groupBy(*DELIVERY_KEY).agg(F.count_distinct("line_no").alias("n")).orderBy(
        F.desc("n"), F.desc("delivered_at"), F.desc("file_name")).select("file_name", F.unix_micros("delivered_at")).first()
    return top and tuple(top)


def run_withdrawal(store: SnapshotStore, lines: DataFrame, fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                   file_name: str, delivered_micros: int, as_of=DEFAULT_AS_OF) -> Withdrawal:
    """Write the fact as if one delivery had never arrived, and what that changes.

    ``fact`` is the table before any of the deliveries in ``lines``.  The
    changes list employees whose row came from the withdrawn delivery, with
    old and new values: ``restored`` to what the others leave, or ``removed``.
    A failed run leaves the earlier snapshot.
    """
    store.write(valid_rows_by_delivery(lines, departments, jobs, as_of), "valid_versions")
    versions = store.read("valid_versions")
    withdrawn = (F.col("file_name") == file_name) & (F.col("delivered_at") == F.timestamp_micros(F.lit(delivered_micros)))
    store.write(overlay(fact, latest_versions(versions.where(~withdrawn)), as_of), HIRES.stored_table)
    new = store.read(HIRES.stored_table, FACT_SCHEMA)
    values = FACT_COLUMNS[1:5]
    old = latest_versions(versions).select(
        F.col("applied_file_name").alias("file_name"), F.col("applied_delivered_at").alias("delivered_at"), "id_employee",
        *[F.col(c).alias(f"old_{c}") for c in values]).where(withdrawn).drop(*DELIVERY_KEY)
    after = new.select("id_employee", F.lit(True).alias("stays"), *[F.col(c).alias(f"new_{c}") for c in values])
    changes = old.join(after, "id_employee", "left").withColumn(
        "action", F.when(F.col("stays"), "restored").otherwise("removed")).drop("stays")
    store.write(changes, "withdrawal_changes")
    return Withdrawal(new, store.read("withdrawal_changes"))


def withdraw_delivery(spark: SparkSession, data_dir: str, file_name: str | None = None, delivered_micros: int | None = None,
                      as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """The fact without one wrongly sent hire delivery, by default the largest."""
    lines = readable(read_lines(spark, data_dir, HIRES.name))
    fact, departments, jobs = (read_table(spark, data_dir, f.stored_table) for f in (HIRES, DEPARTMENTS, JOBS))
    if file_name is None:
        top = largest_delivery(lines)
        if top is None:
            return fact
        file_name, delivered_micros = top
    store = SnapshotStore(spark, state_dir(spark, "withdraw_delivery", run_id))
    return run_withdrawal(store, lines, fact, departments, jobs, file_name, delivered_micros, as_of).fact
