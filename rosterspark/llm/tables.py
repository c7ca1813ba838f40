"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterspark.session import state_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A corpus table by name: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def new_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` that every executor can reach."""
    return state_dir(spark, job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later jobs start from the files, whichever executors are lost meanwhile.
    """
    folder = new_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500):
    """Hand rows to Python a few at a time, as some hold very long texts."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def map_arrow(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """``mapInArrow`` whose tasks give free memory back, so that waiting Python workers stay small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame, keep: list[str], results: str, function: Callable[[pa.RecordBatch], dict[str, object]]
) -> DataFrame:
    """``keep`` columns of ``df`` beside what ``function`` makes of each Arrow batch.

    ``results`` names the new columns and their types as in DDL. The function
    returns one array (or sequence) per new column, as long as the batch.
    """
    fields = [df.schema[c] for c in keep] + StructType.fromDDL(results).fields
    names = [f.name for f in fields]
    schema = StructType(fields)
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = function(batch)
                columns = [batch.column(c) if c in keep else made[c] for c in names]
                columns = [
                    c.cast(t.type) if isinstance(c, pa.Array) else pa.array(c, t.type)
                    for c, t in zip(columns, types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_arrow(df, run, schema)
