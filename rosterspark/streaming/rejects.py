"""Continuous quarantine of rejected hire lines.

A file stream reads delivered lines; each micro-batch splits, checks and
writes its rejected lines to the quarantine table under its batch id.  The
stream checkpoint records which files were processed, and a batch that is
re-run after a failure keeps the output its first attempt completed, so the
quarantine keeps every rejected line.  Copies of a line are dropped within a
batch, and again where the quarantine is read, as a delivery may land in
several files and batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rosterspark.model import DEFAULT_AS_OF, HIRES
from rosterspark.operators.lines import distinct_lines, readable, with_fields
from rosterspark.operators.validation import with_error
from rosterspark.plans.loads import rejects
from rosterspark.session import state_dir
from rosterspark.sources.tables import table_path
from rosterspark.sources.snapshots import completed_batches, write_batch_output
from rosterspark.streaming.deliveries import line_stream

REJECTS_SCHEMA = "file_name string, delivered_at timestamp, line_no bigint, data array<string>, error string"


def run_reject_stream(spark: SparkSession, lines_path: str, folder: str, as_of=DEFAULT_AS_OF,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the reject stream under ``folder``; returns the quarantine."""
    quarantine = os.path.join(folder, "quarantine")

    def write_rejects(batch: DataFrame, batch_id: int) -> None:
        checked = with_error(with_fields(readable(batch)), HIRES, as_of)
        write_batch_output(rejects(checked), f"{quarantine}/batch_id={batch_id}")

    query = (line_stream(spark, lines_path, max_files_per_trigger).writeStream
             .foreachBatch(write_rejects)
             .option("checkpointLocation", os.path.join(folder, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if not completed_batches(spark, quarantine, latest_only=True):
        return spark.createDataFrame([], REJECTS_SCHEMA)
    found = spark.read.parquet(quarantine).select("file_name", "delivered_at", "line_no", "data", "error")
    return distinct_lines(found)


def streaming_rejects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                      run_id: str | None = None) -> DataFrame:
    """Quarantine rejected hire lines as deliveries stream in."""
    folder = state_dir(spark, "reject_stream", run_id)
    return run_reject_stream(spark, table_path(data_dir, HIRES.lines_table), folder, as_of)
