"""The fact as streaming state: every version a delivery brought, by employee.

Rewriting the whole fact on every micro-batch would make each batch cost as
much as the table.  Instead the state is

* a *base* snapshot, partitioned by a hash bucket of id_employee, and
* one *change* folder per micro-batch with what that batch decided.

A row says what one delivery does to one employee: the values it applies, or
that it applies nothing (``valid`` is false), and which batch decided so.
Rows of the starting fact have no delivery.  A delivery whose lines arrive
over several batches is decided again each time, and the last decision
counts.  An employee's current row is the valid version of the latest
delivery, so the order in which deliveries arrive doesn't matter, and applying
a change twice gives the same table.

A batch reads only the buckets of the employees it touches, and writes only
their rows.  Every ``compact_every`` batches the changes are folded into a new
base.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterspark.functions import ntz_literal
from rosterspark.model import DEFAULT_AS_OF, FACT_COLUMNS, FACT_SCHEMA
from rosterspark.sources.snapshots import SnapshotStore, completed_batches, write_batch_output

APPLIED = ["applied_delivered_at", "applied_file_name"]
VALUES = FACT_COLUMNS[1:5]
AUDIT = FACT_COLUMNS[5:]
STATE_COLUMNS = [*FACT_COLUMNS, *APPLIED, "decided_in", "valid"]
STATE_SCHEMA = T.StructType([
    *FACT_SCHEMA.fields,
    T.StructField("applied_delivered_at", T.TimestampType()),
    T.StructField("applied_file_name", T.StringType()),
    T.StructField("decided_in", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("bucket", T.IntegerType()),
])
BASE_TABLE = "fact_base"
MARKER_TABLE = "fact_compacted_through"


def last_decisions(rows: DataFrame, *by: str) -> DataFrame:
    """Per employee and delivery the version that the last batch left, if any.

    Pass rows already dealt out by employee: hardly any two combine before a
    shuffle, and later steps by employee then need no further one.  ``by`` names
    columns that keep sets of rows apart.
    """
    last = F.max(F.struct("decided_in", "valid", F.struct(*VALUES, *AUDIT).alias("row"))).alias("last")
    return (rows.groupBy("id_employee", *by, *APPLIED).agg(last).where("last.valid")
                .select("id_employee", *by, *[F.col(f"last.row.{c}").alias(c) for c in VALUES + AUDIT], *APPLIED,
                        "last.decided_in", "last.valid"))


def current_rows(versions: DataFrame, as_of=DEFAULT_AS_OF, by: tuple[str, ...] = ()) -> DataFrame:
    """The fact that ``versions`` add up to, one row per employee.

    Rows of the starting fact yield to any delivery but keep their audit
    columns; other employees count as inserted at ``as_of``.
    """
    stored = F.col(APPLIED[0]).isNull()
    latest = F.max(F.struct((~stored).alias("delivered"), *APPLIED, F.struct(*VALUES).alias("row"))).alias("latest")
    audit = F.max(F.when(stored, F.struct(*AUDIT))).alias("audit")
    return versions.groupBy("id_employee", *by).agg(latest, audit).select(
        "id_employee", *by, *[F.col(f"latest.row.{c}").alias(c) for c in VALUES],
        F.when(F.col("audit").isNull(), ntz_literal(as_of)).otherwise(F.col("audit.created_timestamp"))
         .alias("created_timestamp"),
        F.col("audit.updated_timestamp").alias("updated_timestamp"))


def rows_around(decisions: DataFrame, batch_id: int, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current rows as they were before a batch, with ``sign`` -1, and as they are after it, with 1."""
    signs = F.when(F.col("decided_in") < batch_id, F.array(F.lit(-1), F.lit(1))).otherwise(F.array(F.lit(1)))
    signed = decisions.repartition("id_employee").withColumn("sign", F.explode(signs))
    return current_rows(last_decisions(signed, "sign"), as_of, ("sign",))


class FactState:
    """Versions of fact rows, kept under ``folder``.

    ``buckets`` is fixed when the state is first written and stored with it.
    Choose it so that one bucket of the whole history is a few hundred MB.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 16, buckets: int = 64):
        self.spark = spark
        self.store = SnapshotStore(spark, os.path.join(folder, "tables"))
        self.changes_dir = os.path.join(folder, "fact_changes")
        self.compact_every = compact_every
        self.buckets = buckets
        self._marker: int | None = None

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id_employee"), F.lit(self.buckets)).cast("int")

    def _write_base(self, rows: DataFrame, through: int) -> None:
        """Write a new base, in as many files per bucket as its size asks for."""
        rows = rows.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        self.store.write(rows, BASE_TABLE, partition_by=["bucket"])
        self.store.write(self.spark.createDataFrame([(through, self.buckets)], "compacted_through long, buckets int"),
                         MARKER_TABLE)
        self._marker = through

    def initialise(self, initial_fact: DataFrame) -> None:
        if self.store.latest(MARKER_TABLE) is not None:
            self.buckets = self.store.read(MARKER_TABLE).first().buckets
            return
        self._write_base(initial_fact.select(
            *FACT_COLUMNS, F.lit(None).cast("timestamp").alias(APPLIED[0]), F.lit(None).cast("string").alias(APPLIED[1]),
            F.lit(-1).cast("long").alias("decided_in"), F.lit(True).alias("valid")), -1)

    def refresh_marker(self) -> None:
        """Forget the cached compaction marker (call at the start of a batch)."""
        self._marker = None

    def _compacted_through(self) -> int:
        if self._marker is None:
            self._marker = self.store.read(MARKER_TABLE).first().compacted_through
        return self._marker

    def versions(self, before: int | None = None) -> DataFrame:
        """Versions that stand, or that stood before a batch."""
        return last_decisions(self.decisions(before).repartition("id_employee"))

    def decisions(self, before: int | None = None, employees: DataFrame | None = None) -> DataFrame:
        """What was decided, of all employees or of those given.

        With ``before``, what was decided before that batch, which stays the same
        if it is read again after the batch has written its own changes.
        """
        rows = self.store.read(BASE_TABLE, STATE_SCHEMA)
        batches = completed_batches(self.spark, self.changes_dir, after=self._compacted_through(), before=before)
        if batches:
            paths = [f"{self.changes_dir}/batch_id={b}" for b in batches]
            rows = rows.unionByName(self.spark.read.schema(STATE_SCHEMA).parquet(*paths))
        if employees is not None:
            touched = [r.bucket for r in employees.select(self._bucket().alias("bucket")).distinct().collect()]
            rows = rows.where(F.col("bucket").isin(touched)).join(employees, "id_employee", "left_semi")
        return rows

    def write_changes(self, decisions: DataFrame, batch_id: int) -> None:
        write_batch_output(decisions.withColumn("bucket", self._bucket()), f"{self.changes_dir}/batch_id={batch_id}")

    def read_changes(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(STATE_SCHEMA).parquet(f"{self.changes_dir}/batch_id={batch_id}")

    def maybe_compact(self, batch_id: int) -> None:
        """At the start of a batch, fold the changes of earlier batches into a
        new base every ``compact_every`` batches.  The base never holds the
        running batch's own changes, so re-running that batch stays exact."""
        through = batch_id - 1
        if through < 0 or (through + 1) % self.compact_every or through <= self._compacted_through():
            return
        self._write_base(self.versions(before=batch_id), through)
