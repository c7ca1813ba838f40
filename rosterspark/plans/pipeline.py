"""The full refresh: loads, dimension refreshes, fact refresh, reports.

Every step writes its outputs as snapshots under one run folder, in order.
A step whose output is already complete in the folder is skipped, so a run
restarted after a stop finishes from where it stopped with the same results.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.model import (
    DEFAULT_AS_OF,
    DEFAULT_YEAR,
    DEPARTMENTS,
    FACT_SNAPSHOT_SCHEMA,
    HIRES,
    JOBS,
    TABLE_SCHEMAS,
)
from rosterspark.operators.aggregates import report_order
from rosterspark.operators.conform import typed_hires, valid_hires, with_hire_reason
from rosterspark.operators.merge import hire_actions, merged_fact
from rosterspark.plans.exports import json_records
from rosterspark.plans.loads import run_load, staging
from rosterspark.plans.merges import EmptyStagingError, run_dimension_refresh, run_fact_refresh
from rosterspark.plans.reports import departments_above_mean_of, hired_by_quarter_of
from rosterspark.plans.warehouse import Warehouse
from rosterspark.session import state_dir
from rosterspark.sources.exports import write_json_lines
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_table


def _in_parallel(tasks) -> list:
    """Run independent steps as concurrent Spark jobs (they share the
    executors; small jobs overlap instead of queueing) and re-raise the
    first failure."""
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
        return [f.result() for f in futures]


def run_full_refresh(spark: SparkSession, data_dir: str, folder: str, as_of=DEFAULT_AS_OF,
                     year: int = DEFAULT_YEAR) -> DataFrame:
    """Run every step into ``folder``; returns the quarterly report rows.

    The three loads are independent, and so are the two dimension
    refreshes, so each group runs concurrently; the fact refresh waits for
    both dimensions, and the reports for the fact.
    """
    store = SnapshotStore(spark, folder + "/tables")

    def load(feed):
        return lambda: (store.latest(f"load_progress_{feed.name}") is None
                        and run_load(spark, data_dir, feed, store, as_of))

    _in_parallel([load(feed) for feed in (DEPARTMENTS, JOBS, HIRES)])

    def refresh(feed):
        return lambda: (store.latest(f"merge_stats_{feed.name}") is None
                        and run_dimension_refresh(spark, feed, store.read(f"stg_{feed.name}"),
                                                  read_table(spark, data_dir, feed.stored_table), store, as_of))

    _in_parallel([refresh(feed) for feed in (DEPARTMENTS, JOBS)])
    dims = {feed.name: store.read(feed.stored_table, TABLE_SCHEMAS[feed.stored_table])
            for feed in (DEPARTMENTS, JOBS)}
    if store.latest("merge_stats_hires") is None:
        run_fact_refresh(spark, store.read(f"stg_{HIRES.name}"), dims["departments"], dims["jobs"],
                         read_table(spark, data_dir, HIRES.stored_table), store, as_of)
    # The refreshed fact is partitioned by hire year: filtering on the
    # partition column makes the reports read only the reported year.
    fact = store.read(HIRES.stored_table, FACT_SNAPSHOT_SCHEMA).where(F.col("hire_year") == year).drop("hire_year")
    quarterly = hired_by_quarter_of(fact, dims["departments"], dims["jobs"], year)
    above = departments_above_mean_of(fact, dims["departments"], year)

    def report(df, table):
        return lambda: store.latest(table) is None and store.write(df, table)

    _in_parallel([report(quarterly, "report_hired_by_quarter"), report(above, "report_departments_above_mean")])
    q = store.read("report_hired_by_quarter")
    a = store.read("report_departments_above_mean")
    exports = SnapshotStore(spark, folder + "/exports")
    _in_parallel([
        lambda: write_json_lines(json_records(q, report_order("department", "job")
                                              + [F.col("department"), F.col("job")]),
                                 exports.next_path("hired_by_quarter")),
        lambda: write_json_lines(json_records(a, [F.desc("hired"), F.asc("id")]),
                                 exports.next_path("departments_above_mean"))])
    return q.orderBy(*report_order("department", "job"))


def full_refresh_run(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, year: int = DEFAULT_YEAR,
                     run_id: str | None = None) -> DataFrame:
    """Delivered files to report rows; pass ``run_id`` to resume a stopped run."""
    return run_full_refresh(spark, data_dir, state_dir(spark, "full_refresh", run_id), as_of, year)


def _write_and_fail(store: SnapshotStore, rows: DataFrame, table: str) -> None:
    """Write ``rows`` as the table's next snapshot beside a task that fails, so that the write stops midway."""
    fields = rows.schema.fields
    broken = store.spark.range(1).select(
        F.raise_error(F.lit("write stopped")).cast(fields[0].dataType).alias(fields[0].name),
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields[1:]])
    try:
        store.write(rows.unionByName(broken), table)
    except Exception as error:
        if "write stopped" not in str(error):
            raise


def interrupted_load_state(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What staging and the fact hold when a hire load or the fact merge
    stops midway, before any restart.

    Runs the load and the merge on a warehouse of their own, lets the write of
    each fail once, and looks at the tables as the failure leaves them.  A
    snapshot only becomes visible once complete, so a stop leaves the previous one of the table
    being written: staging keeps its earlier rows (none, for a first load) and
    the fact keeps the stored rows.  One row per stop point and table:
    stop_point, table_name, snapshot ('previous' or 'new'), rows and ids
    (distinct raw id texts for staging, distinct id_employee for the fact).
    """
    house = Warehouse(spark, state_dir(spark, "interrupted_load"))
    house.adopt(data_dir)
    found = []

    def look(stop_point: str, staging_snapshot: str, fact_snapshot: str) -> None:
        for name, table, key, snapshot in (("stg_hired_employees", house.staged(HIRES), "id", staging_snapshot),
                                           ("fact_hired_employees", house.table(HIRES), "id_employee", fact_snapshot)):
            counts = table.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("ids"))
            found.append(counts.select(F.lit(stop_point).alias("stop_point"), F.lit(name).alias("table_name"),
                                       F.lit(snapshot).alias("snapshot"), "rows", "ids"))

    _write_and_fail(house.store, staging(spark, data_dir, HIRES, as_of), f"stg_{HIRES.name}")
    look("load stopped before its staging snapshot completed", "previous", "previous")
    house.load(data_dir, HIRES, as_of)
    valid = valid_hires(with_hire_reason(typed_hires(house.staged(HIRES)), house.table(DEPARTMENTS), house.table(JOBS)))
    merged = merged_fact(hire_actions(valid, house.table(HIRES)), as_of)
    _write_and_fail(house.store, merged.withColumn("hire_year", F.year("hire_datetime")), HIRES.stored_table)
    look("merge stopped before its fact snapshot completed", "new", "previous")
    try:
        house.refresh(HIRES, as_of)
    except EmptyStagingError:  # a merge without staged rows leaves the fact as it is
        look("merge refused as staging is empty", "new", "previous")
    else:
        look("run completed", "new", "new")
    return reduce(DataFrame.unionByName, found)
