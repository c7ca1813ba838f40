"""Integrity checks of the stored tables and of a proposed replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.model import DEFAULT_AS_OF, DIMENSION_FEEDS, HIRES
from rosterspark.operators.constraints import (
    column_violations,
    key_violations,
    missing_parents,
    recheck_parents,
    referencing_counts,
)
from rosterspark.operators.conform import dimension_source
from rosterspark.operators.merge import INSERT, hire_actions, merged_fact
from rosterspark.plans.merges import reasoned_dimension, valid_staged_hires
from rosterspark.sources.tables import read_table


def _stored(spark, data_dir):
    return (read_table(spark, data_dir, "dim_departments"), read_table(spark, data_dir, "dim_jobs"),
            read_table(spark, data_dir, "fact_hired_employees"))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or repeated in the dimensions and the fact."""
    deps, jobs, fact = _stored(spark, data_dir)
    return (key_violations(deps, "dim_departments", "id_department")
            .unionByName(key_violations(jobs, "dim_jobs", "id_job"))
            .unionByName(key_violations(fact, "fact_hired_employees", "id_employee")))


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required values and labels or names over 100 characters."""
    deps, jobs, fact = _stored(spark, data_dir)
    return (column_violations(deps, "dim_departments", "id_department",
                              ["id_department", "department", "created_timestamp"], ["department"])
            .unionByName(column_violations(jobs, "dim_jobs", "id_job",
                                           ["id_job", "job", "created_timestamp"], ["job"]))
            .unionByName(column_violations(
                fact, "fact_hired_employees", "id_employee",
                ["id_employee", "name", "hire_datetime", "id_department", "id_job", "created_timestamp"],
                ["name"])))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored hires whose department or job is missing from the dimensions."""
    deps, jobs, fact = _stored(spark, data_dir)
    return (missing_parents(fact, "id_employee", "id_department", deps, "id_department", "department")
            .unionByName(missing_parents(fact, "id_employee", "id_job", jobs, "id_job", "job")))


def foreign_keys_after_replacement(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hires that would lack a department or job once staged hires are merged
    and the delivered files replace both dimensions.

    Starts from what the check of the stored tables finds and looks only at
    merged hires that change and at hires of removed departments and jobs.
    """
    deps, jobs, fact = _stored(spark, data_dir)
    known = foreign_key_violations(spark, data_dir)
    actions = hire_actions(valid_staged_hires(spark, data_dir, as_of), fact)
    changes = merged_fact(actions.where((F.col("action") == INSERT) | F.col("changed")), as_of)
    parts = []
    for feed, before in zip(DIMENSION_FEEDS, (deps, jobs), strict=True):
        after = dimension_source(reasoned_dimension(spark, data_dir, feed, as_of)).select(F.col("id").alias(feed.stored_key))
        parts.append(recheck_parents(known, changes, fact, "id_employee", feed.stored_key, before, after,
                                     feed.stored_key, feed.stored_label))
    return parts[0].unionByName(parts[1])


def restricted_delete_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored dimension rows that replacing the dimension by the delivered
    files would remove while stored hires still reference them."""
    fact = read_table(spark, data_dir, HIRES.stored_table)
    parts = []
    for feed in DIMENSION_FEEDS:
        dim = read_table(spark, data_dir, feed.stored_table) \
            .select(F.col(feed.stored_key).alias("id"), F.col(feed.stored_label).alias("label"))
        proposed = dimension_source(reasoned_dimension(spark, data_dir, feed, as_of)).select("id")
        removed = dim.join(proposed, "id", "left_anti")
        fk = "id_department" if feed.name == "departments" else "id_job"
        parts.append(removed.join(referencing_counts(fact, fk), "id")
                     .select(F.lit(feed.name).alias("feed"), "id", "label", "referencing_hires"))
    return parts[0].unionByName(parts[1])


def unreferenced_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored departments and jobs that no stored hire references."""
    fact = read_table(spark, data_dir, HIRES.stored_table)
    parts = []
    for feed in DIMENSION_FEEDS:
        fk = "id_department" if feed.name == "departments" else "id_job"
        dim = read_table(spark, data_dir, feed.stored_table) \
            .select(F.col(feed.stored_key).alias("id"), F.col(feed.stored_label).alias("label"))
        used = fact.select(F.col(fk).alias("id")).where(F.col("id").isNotNull()).distinct()
        parts.append(dim.join(used, "id", "left_anti").select(F.lit(feed.name).alias("feed"), "id", "label"))
    return parts[0].unionByName(parts[1])


def duplicate_dimension_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels held by two or more ids of one stored dimension (exact compare).

    Each group is bounded by the dimension's size, so its ids are listed.
    """
    parts = []
    for feed in DIMENSION_FEEDS:
        dim = read_table(spark, data_dir, feed.stored_table)
        parts.append(dim.groupBy(F.col(feed.stored_label).alias("label"))
                     .agg(F.array_sort(F.collect_list(feed.stored_key)).alias("ids"))
                     .where(F.size("ids") >= 2)
                     .select(F.lit(feed.name).alias("feed"), "label", "ids"))
    return parts[0].unionByName(parts[1])
