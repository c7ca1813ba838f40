"""Loads, refreshes, reports and exports that work on one set of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterspark.model import (
    DEFAULT_AS_OF, DEFAULT_YEAR, DEPARTMENTS, FACT_COLUMNS, FACT_SNAPSHOT_SCHEMA, FEEDS, HIRES, JOBS, TABLE_SCHEMAS, Feed,
)
from rosterspark.operators.aggregates import report_order
from rosterspark.plans.exports import json_records
from rosterspark.plans.loads import LoadResult, checked_records, run_load, store_load
from rosterspark.plans.merges import RefreshResult, run_dimension_refresh, run_fact_refresh
from rosterspark.plans.reports import departments_above_mean_of, hired_by_quarter_of
from rosterspark.sources.csv_files import read_csv_files
from rosterspark.sources.exports import write_json_lines
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_table


class Warehouse:
    """Tables kept in one folder, where each job finds what earlier jobs stored.

    A table that no job has written yet reads as empty.  Every write adds a
    snapshot, so a job that fails leaves the earlier table in place.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.store = spark, SnapshotStore(spark, folder)

    def table(self, feed: Feed) -> DataFrame:
        """The stored dimension or fact that a feed refreshes."""
        schema = TABLE_SCHEMAS[feed.stored_table]
        return self.store.read(feed.stored_table, FACT_SNAPSHOT_SCHEMA if feed is HIRES else schema).select(*schema.names)

    def staged(self, feed: Feed) -> DataFrame:
        """What the feed's last load staged."""
        return self.store.read(f"stg_{feed.name}", StructType([StructField(name, StringType()) for name in feed.fields]))

    def adopt(self, data_dir: str) -> None:
        """Take over the dimensions and the fact stored in another folder."""
        for feed in FEEDS:
            stored = read_table(self.spark, data_dir, feed.stored_table)
            if feed is HIRES:
                self.store.write(stored.withColumn("hire_year", F.year("hire_datetime")), feed.stored_table, ["hire_year"])
            else:
                self.store.write(stored, feed.stored_table)

    def load(self, data_dir: str, feed: Feed, as_of=DEFAULT_AS_OF) -> LoadResult:
        """Replace the feed's staging by its delivered lines; returns staging, rejects and counts."""
        return run_load(self.spark, data_dir, feed, self.store, as_of)

    def load_files(self, folder: str, feed: Feed, as_of=DEFAULT_AS_OF) -> LoadResult:
        """As ``load``, from all CSV files of the feed in a folder of deliveries."""
        return store_load(checked_records(read_csv_files(self.spark, f"{folder}/{feed.name}"), feed, as_of), feed, self.store)

    def refresh(self, feed: Feed, as_of=DEFAULT_AS_OF) -> RefreshResult:
        """Merge the feed's staging into its stored table; returns the table, counts and skipped rows."""
        staged, current = self.staged(feed), self.table(feed)
        if feed is HIRES:
            return run_fact_refresh(self.spark, staged, self.table(DEPARTMENTS), self.table(JOBS), current, self.store, as_of)
        return run_dimension_refresh(self.spark, feed, staged, current, self.store, as_of)

    def hires_in(self, year: int) -> DataFrame:
        """The fact's hires of a year, read from that year's partition alone."""
        fact = self.store.read(HIRES.stored_table, FACT_SNAPSHOT_SCHEMA)
        return fact.where(F.col("hire_year") == year).select(*FACT_COLUMNS)

    def hired_by_quarter(self, year: int = DEFAULT_YEAR) -> DataFrame:
        """Hires of a year per department, job and quarter."""
        return hired_by_quarter_of(self.hires_in(year), self.table(DEPARTMENTS), self.table(JOBS), year)

    def departments_above_mean(self, year: int = DEFAULT_YEAR) -> DataFrame:
        """Departments that hired more than the mean in a year."""
        return departments_above_mean_of(self.hires_in(year), self.table(DEPARTMENTS), year)

    def export_reports(self, year: int = DEFAULT_YEAR) -> dict[str, str]:
        """Write both reports as JSON lines, in place of earlier exports; returns their folders."""
        quarters = [*report_order("department", "job"), F.col("department"), F.col("job")]
        reports = {"hired_by_quarter": (self.hired_by_quarter(year), quarters),
                   "departments_above_mean": (self.departments_above_mean(year), [F.desc("hired"), F.asc("id")])}
        for name, (report, order) in reports.items():
            write_json_lines(json_records(report, order), self.store.next_path(f"export_{name}"))
        return {name: self.store.path(f"export_{name}", self.store.latest(f"export_{name}")) for name in reports}
