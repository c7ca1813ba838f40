"""Versioned Parquet snapshots: replace a table without ever losing it.

Plain Parquet has no transactions, and overwriting a folder that the same job
reads destroys it.  Each write therefore goes to a new version folder; Spark's
``_SUCCESS`` marker, written last by the commit protocol, makes a version
visible.  Readers take the newest complete version, so a failed or stopped
write leaves the previous snapshot in place, and a re-run simply adds a new
version with the same rows.  One writer per table is assumed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)$")


class SnapshotStore:
    """Tables kept as numbered snapshot folders under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), jvm

    def versions(self, table: str) -> list[int]:
        """Complete versions of ``table``, oldest first."""
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            match = _VERSION.match(status.getPath().getName())
            if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(match.group(1)))
        return sorted(found)

    def _next_version(self, table: str) -> int:
        fs, jvm = self._fs()
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        if not fs.exists(base):
            return 1
        numbers = [int(m.group(1)) for m in
                   (_VERSION.match(s.getPath().getName()) for s in fs.listStatus(base)) if m]
        return max(numbers, default=0) + 1

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    def next_path(self, table: str) -> str:
        """Folder of the version to be written next."""
        return self.path(table, self._next_version(table))

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``table``; returns its folder."""
        target = self.next_path(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target

    def latest(self, table: str) -> int | None:
        found = self.versions(table)
        return found[-1] if found else None

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Newest complete snapshot; an empty frame of ``schema`` if none yet."""
        version = self.latest(table)
        if version is None:
            if schema is None:
                raise FileNotFoundError(f"no snapshot of {table} under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, version))


def write_batch_output(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's output folder exactly once.

    A micro-batch re-run after a failure computes the same rows (its input
    is fixed by the stream's offset log), so a folder that an earlier attempt
    completed (``_SUCCESS`` present) is kept as it is; a partial one is
    rewritten.  Never replacing finished files keeps readers that already
    listed them valid.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(marker):
        return
    df.write.mode("overwrite").partitionBy(*partition_by or []).parquet(path)


def completed_batches(spark: SparkSession, folder: str, after: int | None = None,
                      before: int | None = None, latest_only: bool = False) -> list[int]:
    """Batch ids in (``after``, ``before``) whose ``batch_id=N`` folder under
    ``folder`` is complete.  Only ids in range are checked for their marker
    (newest first with ``latest_only``, stopping at the first complete one),
    so the cost follows the range, not the age of the stream."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    base = path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    ids = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("batch_id="):
            b = int(name.split("=", 1)[1])
            if (after is None or b > after) and (before is None or b < before):
                ids.append(b)
    found = []
    for b in sorted(ids, reverse=latest_only):
        if fs.exists(path(f"{folder}/batch_id={b}/_SUCCESS")):
            found.append(b)
            if latest_only:
                break
    return sorted(found)
