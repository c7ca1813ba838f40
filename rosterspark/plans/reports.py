"""Gold: workforce reports over the stored fact and dimensions.

Reports filter the year as a half-open range on hire_datetime (pushed to the
Parquet scan), join the small dimensions (broadcast by Spark while under its
size threshold), and aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.model import DEFAULT_YEAR, FACT_COLUMNS
from rosterspark.operators.aggregates import above_mean, in_year, quarter_counts, report_order
from rosterspark.operators.numbering import number_rows
from rosterspark.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "fact_hired_employees"),
            read_table(spark, data_dir, "dim_departments"),
            read_table(spark, data_dir, "dim_jobs"))


def _dep_labels(dim_departments: DataFrame) -> DataFrame:
    return dim_departments.select("id_department", "department")


def _job_labels(dim_jobs: DataFrame) -> DataFrame:
    return dim_jobs.select("id_job", "job")


# -- DataFrame-level reports (take tables, so they also run on refreshed ones)

def hires_in_year_of(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    return fact.where(in_year(F.col("hire_datetime"), year)).select(*FACT_COLUMNS)


def hired_by_quarter_of(fact: DataFrame, departments: DataFrame, jobs: DataFrame,
                        year: int = DEFAULT_YEAR) -> DataFrame:
    """q1..q4 hires per (department label, job label) in ``year``, in report
    order.  Ids sharing a label count together."""
    hires = (hires_in_year_of(fact, year).select("hire_datetime", "id_department", "id_job")
             .join(_dep_labels(departments), "id_department").join(_job_labels(jobs), "id_job"))
    return quarter_counts(hires, ["department", "job"]).orderBy(*report_order("department", "job"))


def hires_per_department_of(fact: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    counts = (hires_in_year_of(fact, year).groupBy("id_department")
              .agg(F.count(F.lit(1)).alias("hired")))
    return counts.join(_dep_labels(departments), "id_department") \
                 .select(F.col("id_department").alias("id"), "department", "hired")


def departments_above_mean_of(fact: DataFrame, departments: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments hiring strictly more than the mean of departments that
    hired in ``year``; most hires first, ties by id."""
    return above_mean(hires_per_department_of(fact, departments, year)) \
        .orderBy(F.desc("hired"), F.asc("id"))


# -- Jobs over a data folder

def hires_in_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stored hires of one calendar year, all columns."""
    return hires_in_year_of(read_table(spark, data_dir, "fact_hired_employees"), year)


def hires_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hires numbered from the first hired to the last, to page through
    or deal out a table of any size; equal times follow by employee."""
    hires = read_table(spark, data_dir, "fact_hired_employees").select(
        "hire_datetime", "id_employee", "name", "id_department", "id_job")
    return number_rows(hires, hires.columns)


def hires_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hires with their department and job labels (known ones only)."""
    fact, deps, jobs = _tables(spark, data_dir)
    return (fact.join(_dep_labels(deps), "id_department").join(_job_labels(jobs), "id_job")
                .select("id_employee", "name", "hire_datetime", "id_department", "department", "id_job", "job"))


def hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Hires per department id and label in one year."""
    fact, deps, _ = _tables(spark, data_dir)
    return hires_per_department_of(fact, deps, year)


def mean_hires_per_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments that hired, their total hires and the mean per department."""
    counts = hires_per_department(spark, data_dir, year)
    return counts.agg(F.count(F.lit(1)).alias("departments"),
                      F.coalesce(F.sum("hired"), F.lit(0)).cast("bigint").alias("total_hired"),
                      F.avg("hired").cast("double").alias("mean_hired"))


def hired_by_quarter(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Quarterly hires per department and job label for one year."""
    return hired_by_quarter_of(*_tables(spark, data_dir), year)


def hired_by_quarter_totals(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The quarterly report with totals per department, per job and of all, from one pass over the hires.

    ``total_of`` says what a row adds up: ``pair``, ``department``, ``job`` or
    ``all``; the labels that it doesn't go by are null.
    """
    fact, departments, jobs = _tables(spark, data_dir)
    pairs = hired_by_quarter_of(fact, departments, jobs, year)
    department, job = F.col("department"), F.col("job")
    sums = pairs.groupingSets([[department, job], [department], [job], []], department, job).agg(
        F.grouping_id().alias("level"), *[F.coalesce(F.sum(f"q{q}"), F.lit(0)).alias(f"q{q}") for q in range(1, 5)])
    names = F.element_at(F.array(*map(F.lit, ("pair", "department", "job", "all"))), F.col("level").cast("int") + 1)
    return sums.select("department", "job", names.alias("total_of"), *[f"q{q}" for q in range(1, 5)])


def departments_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Departments whose hires in one year exceed the mean of those that hired."""
    fact, deps, _ = _tables(spark, data_dir)
    return departments_above_mean_of(fact, deps, year)


def jobs_above_mean(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Jobs whose hires in one year exceed the mean of jobs that hired."""
    fact, _, jobs = _tables(spark, data_dir)
    counts = (hires_in_year_of(fact, year).groupBy("id_job").agg(F.count(F.lit(1)).alias("hired"))
              .join(_job_labels(jobs), "id_job").select(F.col("id_job").alias("id"), "job", "hired"))
    return above_mean(counts).orderBy(F.desc("hired"), F.asc("id"))


def hires_per_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per department and calendar year, over all years."""
    fact, deps, _ = _tables(spark, data_dir)
    counts = fact.groupBy("id_department", F.year("hire_datetime").alias("year")) \
                 .agg(F.count(F.lit(1)).alias("hired"))
    return counts.join(_dep_labels(deps), "id_department") \
                 .select(F.col("id_department").alias("id"), "department", "year", "hired")


def hired_by_quarter_by_department(spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Quarterly hires per department label for one year (known jobs only)."""
    fact, deps, jobs = _tables(spark, data_dir)
    hires = (hires_in_year_of(fact, year).select("hire_datetime", "id_department", "id_job")
             .join(_dep_labels(deps), "id_department").join(jobs.select("id_job"), "id_job", "left_semi"))
    return quarter_counts(hires, ["department"]).orderBy(*report_order("department"))


def hired_by_quarter_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly hires per year, department label and job label."""
    fact, deps, jobs = _tables(spark, data_dir)
    hires = (fact.select("hire_datetime", "id_department", "id_job")
             .join(_dep_labels(deps), "id_department").join(_job_labels(jobs), "id_job"))
    return quarter_counts(hires, [F.year("hire_datetime").alias("year"), "department", "job"])


def approx_distinct_names_by_department(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names and exact hires per known department.

    HyperLogLog++ sketches merge map-side; rsd 0.01 keeps estimates well
    within 5% of the exact count.
    """
    fact, deps, _ = _tables(spark, data_dir)
    counts = fact.groupBy("id_department").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("distinct_names"),
        F.count(F.lit(1)).alias("hires"))
    return counts.join(_dep_labels(deps), "id_department") \
                 .select(F.col("id_department").alias("id"), "department", "distinct_names", "hires")


def hires_per_job_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per job and calendar year over all years (known jobs only), the
    job-side counterpart of hires_per_department_year."""
    fact, _, jobs = _tables(spark, data_dir)
    counts = fact.groupBy("id_job", F.year("hire_datetime").alias("year")).agg(F.count(F.lit(1)).alias("hired"))
    return counts.join(_job_labels(jobs), "id_job").select(F.col("id_job").alias("id"), "job", "year", "hired")
