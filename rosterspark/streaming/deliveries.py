"""Continuous ingestion of hire deliveries with Structured Streaming.

Deliveries land as files in the line-table layout (file_name, delivered_at,
line_no, line).  A file may hold several deliveries, and a delivery may span
several files.  ``foreachBatch`` keeps the checked lines of each micro-batch
and decides every delivery it has lines of as a load of its own, from all
lines that have arrived so far.  What a delivery does to each employee goes to
the fact state (``fact_state.FactState``), where a later decision on the same
delivery replaces the earlier one.

So batches of any size, in any order, end in the same fact as applying every
delivery once in order.  Together with the stream checkpoint this makes
restarts neither lose nor repeat a delivery.  Each output is written once per
batch id; a batch that runs again finds them complete and keeps them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterspark.model import DEFAULT_AS_OF, DEFAULT_YEAR, DEPARTMENTS, FACT_COLUMNS, HIRES, JOBS, LINE_SCHEMA
from rosterspark.operators.aggregates import in_year, report_order
from rosterspark.operators.lines import DELIVERY_KEY, readable, with_fields
from rosterspark.operators.validation import with_error
from rosterspark.plans.loads import delivery_line_counts, rejects
from rosterspark.plans.replay import valid_rows_of_checked
from rosterspark.plans.reports import hired_by_quarter_of
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore, completed_batches, write_batch_output
from rosterspark.sources.tables import read_table, table_path
from rosterspark.streaming.fact_state import APPLIED, FactState, current_rows, rows_around

REPORT_TABLE = "report_hired_by_quarter"
INITIAL_REPORT_TABLE = "report_hired_by_quarter_initial"
REPORT_SCHEMA = T.StructType([T.StructField("department", T.StringType()), T.StructField("job", T.StringType())]
                             + [T.StructField(f"q{q}", T.LongType()) for q in range(1, 5)])


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming frame of delivered lines from a folder, or from one file."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not path.endswith("/") and os.path.splitext(path)[1] == ".parquet" and _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def decide(lines: DataFrame, earlier: DataFrame | None, departments: DataFrame, jobs: DataFrame,
           batch_id: int) -> DataFrame:
    """What the deliveries in ``lines`` do to each employee, as rows of the fact state.

    ``earlier`` holds the lines of these deliveries from earlier batches.  More
    lines can take a version back, as when an id turns out to be repeated; such
    employees get a row that isn't valid.
    """
    key = ["id_employee", *DELIVERY_KEY]
    valid = valid_rows_of_checked(lines if earlier is None else lines.unionByName(earlier), departments, jobs)
    decided = valid.withColumn("valid", F.lit(True))
    if earlier is not None:
        before = valid_rows_of_checked(earlier, departments, jobs)
        decided = decided.unionByName(before.join(valid, key, "left_anti").withColumn("valid", F.lit(False)))
    return decided.select(
        *FACT_COLUMNS[:5], *[F.lit(None).cast("timestamp_ntz").alias(c) for c in FACT_COLUMNS[5:]],
        F.col("delivered_at").alias(APPLIED[0]), F.col("file_name").alias(APPLIED[1]),
        F.lit(batch_id).cast("long").alias("decided_in"), "valid")


def report_delta(rows: DataFrame, departments: DataFrame, jobs: DataFrame, year: int) -> DataFrame:
    """Quarter counts to add to the report: the sum of ``sign``, which is -1 for
    each old row of the touched employees and 1 for each new one."""
    labelled = (rows.where(in_year(F.col("hire_datetime"), year))
                .join(departments.select("id_department", "department"), "id_department")
                .join(jobs.select("id_job", "job"), "id_job"))
    quarter = F.quarter("hire_datetime")
    sums = labelled.groupBy("department", "job").agg(
        *[F.sum(F.when(quarter == q, F.col("sign")).otherwise(0)).cast("bigint").alias(f"q{q}") for q in range(1, 5)])
    return sums.where("q1 != 0 or q2 != 0 or q3 != 0 or q4 != 0")


def apply_report_delta(report: DataFrame, delta: DataFrame) -> DataFrame:
    sums = report.unionByName(delta).groupBy("department", "job").agg(
        *[F.sum(f"q{q}").cast("bigint").alias(f"q{q}") for q in range(1, 5)])
    return sums.where((F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")) > 0)


@dataclass
class StreamResult:
    fact: DataFrame
    report: DataFrame
    rejects: DataFrame
    merge_counts: DataFrame
    history: DataFrame


def run_delivery_stream(spark: SparkSession, lines_path: str, folder: str, initial_fact: DataFrame,
                        departments: DataFrame, jobs: DataFrame, as_of=DEFAULT_AS_OF,
                        year: int = DEFAULT_YEAR, max_files_per_trigger: int | None = None,
                        available_now: bool = True, compact_every: int = 16) -> StreamResult:
    """Run (or resume) the delivery stream under ``folder`` until the landed
    files are processed; returns the fact, the live report and side outputs.

    ``folder`` holds the stream checkpoint and the snapshot tables; calling
    again with the same folder resumes where the checkpoint stopped.
    """
    store = SnapshotStore(spark, os.path.join(folder, "tables"))
    state = FactState(spark, folder, compact_every)
    state.initialise(initial_fact)
    if store.latest(INITIAL_REPORT_TABLE) is None:
        store.write(hired_by_quarter_of(initial_fact, departments, jobs, year), INITIAL_REPORT_TABLE)
    side = os.path.join(folder, "side")
    lines_dir = f"{side}/lines"
    deltas_dir = f"{side}/report_deltas"
    reports_dir = f"{side}/reports"

    def publish_report(batch_id: int) -> None:
        """Publish the report after this batch: the last report published
        before it plus the deltas since, so the work per batch does not grow
        with the number of batches.  Reports and deltas are written once per
        batch id, so a re-run batch publishes the same report."""
        earlier = completed_batches(spark, reports_dir, before=batch_id, latest_only=True)
        start = earlier[-1] if earlier else -1
        report = (spark.read.schema(REPORT_SCHEMA).parquet(f"{reports_dir}/batch_id={start}") if earlier
                  else store.read(INITIAL_REPORT_TABLE, REPORT_SCHEMA))
        deltas = [f"{deltas_dir}/batch_id={b}"
                  for b in completed_batches(spark, deltas_dir, after=start, before=batch_id + 1)]
        if deltas:
            report = apply_report_delta(report, spark.read.schema(REPORT_SCHEMA).parquet(*deltas))
        write_batch_output(report, f"{reports_dir}/batch_id={batch_id}")
        store.write(spark.read.schema(REPORT_SCHEMA).parquet(f"{reports_dir}/batch_id={batch_id}"), REPORT_TABLE)

    def earlier_lines(lines: DataFrame, batch_id: int) -> DataFrame | None:
        """Lines of the same deliveries that earlier batches brought.

        The range of delivery times reaches the scan, so row groups of other
        times are skipped.
        """
        batches = completed_batches(spark, lines_dir, before=batch_id)
        if not batches:
            return None
        first, last = lines.agg(F.min(F.unix_micros("delivered_at")), F.max(F.unix_micros("delivered_at"))).first()
        known = spark.read.schema(lines.schema).parquet(*[f"{lines_dir}/batch_id={b}" for b in batches])
        return known.where(F.col("delivered_at").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last)))) \
                    .join(lines.select(*DELIVERY_KEY).distinct(), DELIVERY_KEY, "left_semi")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        state.refresh_marker()
        state.maybe_compact(batch_id)
        checked = with_error(with_fields(readable(batch)), HIRES, as_of).drop("line")
        write_batch_output(checked, f"{lines_dir}/batch_id={batch_id}")
        lines = spark.read.schema(checked.schema).parquet(f"{lines_dir}/batch_id={batch_id}")
        if lines.isEmpty():
            return
        earlier = earlier_lines(lines, batch_id)
        state.write_changes(decide(lines, earlier, departments, jobs, batch_id), batch_id)
        changes = state.read_changes(batch_id)
        counts = (delivery_line_counts(lines if earlier is None else lines.unionByName(earlier))
                  .join(changes.where("valid").groupBy(F.col(APPLIED[1]).alias("file_name"), F.col(APPLIED[0]).alias("delivered_at"))
                        .agg(F.count("*").alias("valid_records")), DELIVERY_KEY, "left")
                  .fillna(0, ["valid_records"]).withColumn("counted_in", F.lit(batch_id).cast("long")))
        write_batch_output(counts, f"{side}/merge_counts/batch_id={batch_id}")
        touched = state.decisions(batch_id, changes.select("id_employee")).unionByName(changes)
        write_batch_output(report_delta(rows_around(touched, batch_id, as_of), departments, jobs, year),
                           f"{deltas_dir}/batch_id={batch_id}")
        publish_report(batch_id)

    writer = (line_stream(spark, lines_path, max_files_per_trigger).writeStream
              .foreachBatch(apply_batch)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    query.awaitTermination()
    return _result(spark, store, state, side, as_of)


def _read_side(spark: SparkSession, path: str, schema: str) -> DataFrame:
    batches = completed_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/batch_id={b}" for b in batches])


def _result(spark: SparkSession, store: SnapshotStore, state: FactState, side: str, as_of) -> StreamResult:
    state.refresh_marker()
    versions = state.versions()
    table = REPORT_TABLE if store.latest(REPORT_TABLE) is not None else INITIAL_REPORT_TABLE
    report = store.read(table, REPORT_SCHEMA).orderBy(*report_order("department", "job"))
    lines = _read_side(spark, f"{side}/lines", "file_name string, delivered_at timestamp, line_no bigint, "
                                               "fields array<string>, error string")
    counts = _read_side(spark, f"{side}/merge_counts", "file_name string, delivered_at timestamp, accepted bigint, "
                                                       "rejected bigint, valid_records bigint, counted_in bigint")
    numbers = ["accepted", "rejected", "valid_records"]
    counts = counts.groupBy(*DELIVERY_KEY).agg(F.max(F.struct("counted_in", *numbers)).alias("last")).select(
        *DELIVERY_KEY, *[f"last.{c}" for c in numbers])
    return StreamResult(current_rows(versions, as_of), report, rejects(lines), counts, history_of(versions))


def history_of(versions: DataFrame) -> DataFrame:
    """Versions that deliveries applied, numbered per employee in order of delivery."""
    in_order = Window.partitionBy("id_employee").orderBy(*APPLIED)
    return versions.where(F.col(APPLIED[0]).isNotNull()).select(
        "id_employee", F.col(APPLIED[1]).alias("file_name"), F.col(APPLIED[0]).alias("delivered_at"),
        F.row_number().over(in_order).cast("bigint").alias("version"), *FACT_COLUMNS[1:5])


def _stream_stored(spark: SparkSession, data_dir: str, as_of, run_id: str | None) -> StreamResult:
    folder = state_dir(spark, "hire_delivery_stream", run_id)
    return run_delivery_stream(spark, table_path(data_dir, HIRES.lines_table), folder,
                               read_table(spark, data_dir, HIRES.stored_table),
                               read_table(spark, data_dir, DEPARTMENTS.stored_table),
                               read_table(spark, data_dir, JOBS.stored_table), as_of)


def stream_hire_deliveries(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           run_id: str | None = None) -> DataFrame:
    """Stream the hire deliveries into the stored fact; returns the final fact."""
    return _stream_stored(spark, data_dir, as_of, run_id).fact


def streaming_hired_by_quarter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                               run_id: str | None = None) -> DataFrame:
    """The quarterly report kept current while deliveries stream into the fact."""
    return _stream_stored(spark, data_dir, as_of, run_id).report


def delivery_merge_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          run_id: str | None = None) -> DataFrame:
    """Per hire delivery merged by the stream: accepted and rejected lines and
    the valid records it brought to the fact."""
    return _stream_stored(spark, data_dir, as_of, run_id).merge_counts


def fact_row_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Every version that the stream's deliveries applied to each employee, to
    audit how a stored row came to be."""
    return _stream_stored(spark, data_dir, as_of, run_id).history
