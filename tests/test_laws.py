"""Relations that must hold between jobs, checked on real tables."""

import os

import pytest
from pyspark.sql import functions as F

from rosterspark.model import DEFAULT_YEAR
from rosterspark.plans import loads, merges, reports
from rosterspark.sources.tables import read_table


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_years_partition_the_fact(spark, mid_dir):
    fact = read_table(spark, mid_dir, "fact_hired_employees")
    years = [r.y for r in fact.select(F.year("hire_datetime").alias("y")).distinct().collect()]
    united = None
    for y in years:
        part = reports.hires_in_year(spark, mid_dir, y)
        united = part if united is None else united.unionByName(part)
    assert rows(united) == rows(fact)


def test_quarterly_reports_agree(spark, mid_dir):
    by_pair = reports.hired_by_quarter(spark, mid_dir)
    all_years = reports.hired_by_quarter_all_years(spark, mid_dir).where(F.col("year") == DEFAULT_YEAR).drop("year")
    assert rows(all_years) == rows(by_pair)
    summed = by_pair.groupBy("department").agg(*[F.sum(f"q{q}").cast("bigint").alias(f"q{q}") for q in range(1, 5)])
    assert rows(reports.hired_by_quarter_by_department(spark, mid_dir)) == rows(summed)


def test_department_year_counts_add_up(spark, mid_dir):
    per_year = reports.hires_per_department_year(spark, mid_dir).where(F.col("year") == DEFAULT_YEAR)
    total = per_year.agg(F.sum("hired")).first()[0]
    assert total == reports.mean_hires_per_department(spark, mid_dir).first().total_hired


def test_merge_laws(spark, mid_dir):
    valid = merges.valid_staged_hires(spark, mid_dir)
    assert valid.count() == valid.select("id_employee").distinct().count()
    assert merges.typed_staged_hires(spark, mid_dir).count() == loads.hire_load_summary(spark, mid_dir).first().staged
    stats = merges.fact_merge_stats(spark, mid_dir).first()
    inserted = merges.hire_merge_actions(spark, mid_dir).where("action = 'insert'").count()
    assert stats.final_count == stats.initial_count + inserted
    assert stats.total_processed == stats.valid_records + stats.invalid_records
    source = merges.dimension_merge_source(spark, mid_dir)
    for row in merges.dimension_merge_stats(spark, mid_dir).collect():
        ids = source.where(F.col("feed") == row.feed).count()
        assert row.inserted + row.changed + row.unchanged == ids
        assert row.updated == merges.matched_dimension_keys(spark, mid_dir).where(F.col("feed") == row.feed).count()
