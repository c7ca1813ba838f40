"""The fact in buckets of employees, of which a merge writes only those that change.

A snapshot of the whole fact costs as much as the table, however few hires a
merge brings. Here employees are dealt over a fixed number of folders by their
id; a merge reads the folders of its own employees and replaces those in which
a row is new or different. A merge that stops midway leaves some folders
replaced and the rest as they were; running it again ends with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rosterspark.model import DEFAULT_AS_OF, DEPARTMENTS, FACT_COLUMNS, FACT_SCHEMA, HIRES, JOBS
from rosterspark.operators.conform import typed_hires, valid_hires, with_hire_reason
from rosterspark.operators.merge import INSERT, hire_actions, merged_fact
from rosterspark.plans.loads import staging
from rosterspark.session import state_dir
from rosterspark.sources.tables import read_table

BUCKETS = 256


class BucketedFact:
    """Fact rows under ``folder``, dealt over ``buckets`` partitions, always the same number for one folder."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("id_employee"), F.lit(self.buckets)).cast("int"))

    def create(self, fact: DataFrame) -> None:
        """Write the first rows. The folder must be new."""
        self._placed(fact).repartition("bucket").write.partitionBy("bucket").parquet(self.folder)

    def read(self) -> DataFrame:
        """All rows, with their bucket."""
        return self.spark.read.schema(StructType([*FACT_SCHEMA.fields, StructField("bucket", IntegerType())])).parquet(self.folder)

    def merge(self, valid: DataFrame, as_of=DEFAULT_AS_OF) -> list[int]:
        """Upsert valid hires, one per employee; returns the buckets that were replaced.

        The new rows are first written aside, as the table can't be read while it
        is replaced.
        """
        placed = self._placed(valid)
        own = [r.bucket for r in placed.select("bucket").distinct().collect()]
        actions = hire_actions(valid, self.read().where(F.col("bucket").isin(own)))
        differs = (F.col("action") == INSERT) | F.coalesce("changed", F.lit(False))
        changed = [r.bucket for r in self._placed(actions.where(differs)).select("bucket").distinct().collect()]
        if changed:
            aside = state_dir(self.spark, "changed_buckets")
            self._placed(merged_fact(actions, as_of)).where(F.col("bucket").isin(changed)).write.parquet(aside)
            new = self.spark.read.parquet(aside).select(*FACT_COLUMNS, "bucket").repartition("bucket")
            new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.folder)
        return sorted(changed)


def refresh_hires_by_bucket(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert staged hires into a bucketed copy of the stored fact; returns the new fact."""
    fact = BucketedFact(spark, state_dir(spark, "bucketed_fact"))
    fact.create(read_table(spark, data_dir, HIRES.stored_table))
    departments, jobs = (read_table(spark, data_dir, f.stored_table) for f in (DEPARTMENTS, JOBS))
    fact.merge(valid_hires(with_hire_reason(typed_hires(staging(spark, data_dir, HIRES, as_of)), departments, jobs)), as_of)
    return fact.read().select(*FACT_COLUMNS)
