"""Move a folder of historical CSV files into a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterspark.model import DEFAULT_AS_OF, DEPARTMENTS, FEEDS, HIRES, JOBS
from rosterspark.plans.warehouse import Warehouse
from rosterspark.sources.csv_files import refused_csv_files


def migrate_files(spark: SparkSession, files: str, folder: str, as_of=DEFAULT_AS_OF) -> Warehouse:
    """Load and merge all CSV files of ``files`` into a warehouse in ``folder``, then export its reports.

    All files of a feed are one load. The warehouse also lists the files that were
    refused for their name. Running again replaces every staging and report, and
    leaves the same rows; a run without hires leaves the fact as it is.
    """
    house = Warehouse(spark, folder)
    house.store.write(refused_csv_files(spark, files), "refused_files")
    for feed in FEEDS:
        house.load_files(files, feed, as_of)
    for feed in (DEPARTMENTS, JOBS, HIRES):
        if feed is not HIRES or not house.staged(HIRES).isEmpty():
            house.refresh(feed, as_of)
    house.export_reports()
    return house


def labelled_fact(house: Warehouse) -> DataFrame:
    """The warehouse's hires with the labels of their department and job."""
    departments = house.table(DEPARTMENTS).select("id_department", "department")
    hires = house.table(HIRES).join(departments, "id_department").join(house.table(JOBS).select("id_job", "job"), "id_job")
    return hires.select("id_employee", "name", "hire_datetime", "id_department", "department", "id_job", "job")
