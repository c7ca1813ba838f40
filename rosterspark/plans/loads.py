"""Bronze: load delivered CSV lines into string staging, with rejects.

A load reads the lines of every accepted delivery, splits them as CSV,
applies the feed's row rules (first failure wins), keeps the last accepted
line per raw id text in delivery order, and replaces the staging snapshot.
Rejected lines are reported with their fields and message, never dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.model import (
    BATCH_SIZE,
    DEFAULT_AS_OF,
    DEPARTMENTS,
    DIMENSION_FEEDS,
    FEEDS,
    HIRES,
    JOBS,
    MSG_REFUSED_FILE,
    Feed,
)
from rosterspark.operators.lines import (
    DELIVERY_KEY,
    LINE_KEY,
    delivery_order,
    distinct_lines,
    is_refused,
    readable,
    with_fields,
)
from rosterspark.operators.staging import last_line_per_id
from rosterspark.operators.validation import project_fields, with_error
from rosterspark.session import kept_dir, state_dir
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_lines


def checked_lines(spark: SparkSession, data_dir: str, feed: Feed, as_of=DEFAULT_AS_OF,
                  include_refused: bool = False) -> DataFrame:
    """Lines with ``fields`` and ``error`` (NULL when accepted).

    Refused deliveries are left out unless ``include_refused``, in which case
    a ``refused`` flag is added instead.  Copies of a line are still in: each
    reader drops them after choosing the few rows or columns it needs, so no
    shuffle carries all fields of all lines.
    """
    lines = read_lines(spark, data_dir, feed.name)
    if include_refused:
        lines = lines.withColumn("refused", is_refused(F.col("file_name")))
    else:
        lines = readable(lines)
    return with_error(with_fields(lines), feed, as_of).drop("line")


def line_marks(checked: DataFrame, *more: str) -> DataFrame:
    """One row per line with its key, whether it is ``accepted``, and then its id text."""
    accepted = F.col("error").isNull()
    return checked.select(*LINE_KEY, *more, accepted.alias("accepted"),
                          F.when(accepted, F.get(F.col("fields"), 0)).alias("id")).distinct()


def delivery_line_counts(checked: DataFrame) -> DataFrame:
    """Accepted and rejected lines of each delivery; copies of a line count once.

    A group notes which of 64 consecutive lines it has seen as the bits of one
    number, so far fewer rows than lines are shuffled.  Lines without a number
    or delivery time count once for each id text.
    """
    known = F.col("line_no").isNotNull() & F.col("delivered_at").isNotNull()
    accepted = F.col("error").isNull()
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("line_no", F.lit(64)).cast("int"))
    seen = checked.select(
        *DELIVERY_KEY, accepted.alias("accepted"), F.when(known, F.shiftright("line_no", 6)).alias("block"),
        F.when(~known, F.struct("line_no", F.when(accepted, F.get(F.col("fields"), 0)).alias("id"))).alias("other"),
        F.when(known, bit).alias("bit"))
    blocks = seen.groupBy("block", *DELIVERY_KEY, "accepted", "other").agg(F.bit_or("bit").alias("bits"))
    lines = F.coalesce(F.bit_count("bits"), F.lit(1)).cast("long")
    return blocks.groupBy(*DELIVERY_KEY).agg(
        F.sum(F.when(F.col("accepted"), lines).otherwise(0)).alias("accepted"),
        F.sum(F.when(F.col("accepted"), 0).otherwise(lines)).alias("rejected"))


def accepted_lines(checked: DataFrame, feed: Feed) -> DataFrame:
    """Accepted lines with their fields named by position."""
    return project_fields(checked.where(F.col("error").isNull()), feed)


def staging(spark: SparkSession, data_dir: str, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The staging rows a load of ``feed`` produces: one per raw id text.

    Copies of a line are harmless to a last-wins aggregate, so this reads the
    lines without a separate de-duplication shuffle.
    """
    lines = readable(read_lines(spark, data_dir, feed.name))
    return last_line_per_id(with_error(with_fields(lines), feed, as_of), feed)


def rejects(checked: DataFrame) -> DataFrame:
    """One record per rejected line: where it was, its fields and why."""
    return distinct_lines(checked.where(F.col("error").isNotNull()).select(
        "file_name", "delivered_at", "line_no", F.col("fields").alias("data"), "error"))


def load_summary(checked: DataFrame, feed: Feed, batch_size: int = BATCH_SIZE) -> DataFrame:
    """records, total_processed, total_rejected, total_batches, staged, outcome.

    total_processed counts accepted lines before one line per id is kept;
    staged counts distinct id texts among them.
    """
    counts = line_marks(checked).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("accepted")).alias("total_processed"),
        F.count_if(~F.col("accepted")).alias("total_rejected"),
        F.count_distinct("id").alias("staged"))
    outcome = (F.when(F.col("records") == 0, F.lit("empty"))
                .when(F.col("total_processed") == 0, F.lit("all_invalid"))
                .otherwise(F.lit("loaded")))
    return counts.select(
        "records", "total_processed", "total_rejected",
        F.ceil(F.col("total_processed") / F.lit(batch_size)).cast("bigint").alias("total_batches"),
        "staged", outcome.alias("outcome"))


# Progress batches generated per block before the blocks are spread over tasks.
BATCHES_PER_BLOCK = 4096


def batch_progress(accepted_count: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Progress report of accepted lines cut into consecutive batches.

    Takes a one-row frame with ``total_processed``.  Batches are fixed by the
    count alone (only the last may be short), so no line needs a global
    ordinal and no window runs over the lines themselves.  Batch numbers are
    generated in two levels, blocks first and batches within each block after
    a repartition, so even billions of lines do not make one task emit every
    batch.
    """
    n = F.col("total_processed")
    batches_total = F.ceil(n / F.lit(batch_size)).cast("bigint")
    blocks = accepted_count.where(n > 0).select(
        n, batches_total.alias("_batches"),
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.floor((batches_total - 1) / F.lit(BATCHES_PER_BLOCK)).cast("bigint"))).alias("_block"))
    first = F.col("_block") * BATCHES_PER_BLOCK + 1
    last = F.least(first + BATCHES_PER_BLOCK - 1, F.col("_batches"))
    batches = blocks.repartition("_block").select(n, F.explode(F.sequence(first, last)).alias("batch"))
    processed = F.least(F.col("batch") * batch_size, n)
    rows = processed - (F.col("batch") - 1) * batch_size
    suffix = F.when(rows < batch_size, F.lit(" (final batch)")).otherwise(F.lit(""))
    return batches.select(
        "batch", rows.alias("rows_in_batch"), processed.alias("processed"),
        F.concat(F.lit("Processed "), processed.cast("string"), F.lit(" rows"), suffix).alias("message"))


# ---------------------------------------------------------------------------
# Jobs that write: a load replaces its staging snapshot and keeps its rejects
# and summary beside it.


@dataclass
class LoadResult:
    staging: DataFrame
    rejects: DataFrame
    summary: DataFrame
    progress: DataFrame


def checked_records(records: DataFrame, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records of CSV files in the place of lines, with the same ``fields`` and ``error``."""
    named = records.select(*DELIVERY_KEY, F.col("row_num").alias("line_no"), F.col("data").alias("fields"))
    return with_error(named, feed, as_of)


def run_load(spark: SparkSession, data_dir: str, feed: Feed, store: SnapshotStore,
             as_of=DEFAULT_AS_OF) -> LoadResult:
    """Load the delivered lines of one feed; see ``store_load``."""
    return store_load(checked_lines(spark, data_dir, feed, as_of), feed, store)


def store_load(checked: DataFrame, feed: Feed, store: SnapshotStore) -> LoadResult:
    """Write staging, rejects, summary and progress of one load as snapshots.

    The summary snapshot also records ``rows_replaced``, the row count of the
    staging snapshot this load replaces.

    The checked lines feed four writes, so they are persisted once.  Each
    write is a new snapshot version, so a stop midway leaves the previous
    staging visible and a re-run writes the same rows again.
    """
    table = f"stg_{feed.name}"
    replaced = store.read(table).count() if store.latest(table) is not None else 0
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary_df = load_summary(checked, feed).withColumn("rows_replaced", F.lit(replaced).cast("bigint"))
        store.write(last_line_per_id(checked, feed), f"stg_{feed.name}")
        store.write(rejects(checked), f"rejects_{feed.name}")
        store.write(summary_df, f"load_summary_{feed.name}")
        summary = store.read(f"load_summary_{feed.name}")
        store.write(batch_progress(summary), f"load_progress_{feed.name}")
    finally:
        checked.unpersist()
    return LoadResult(store.read(f"stg_{feed.name}"), store.read(f"rejects_{feed.name}"),
                      store.read(f"load_summary_{feed.name}"), store.read(f"load_progress_{feed.name}"))


def _run(spark: SparkSession, data_dir: str, feed: Feed, as_of) -> LoadResult:
    store = SnapshotStore(spark, kept_dir(spark, f"load_{feed.name}", data_dir))
    return run_load(spark, data_dir, feed, store, as_of)


def load_departments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load department files into a fresh staging snapshot (id, department)."""
    return _run(spark, data_dir, DEPARTMENTS, as_of).staging


def load_jobs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load job files into a fresh staging snapshot (id, job)."""
    return _run(spark, data_dir, JOBS, as_of).staging


def load_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Validate hire lines and replace hire staging with the last line per id."""
    return _run(spark, data_dir, HIRES, as_of).staging


# ---------------------------------------------------------------------------
# Read-only views of a load.


def hire_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hire line (any file name) split into its ordered CSV fields."""
    lines = distinct_lines(read_lines(spark, data_dir, HIRES.name))
    return with_fields(lines).select("file_name", "delivered_at", "line_no", "fields")


def dimension_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every department and job line (any file name) split into CSV fields."""
    parts = [with_fields(distinct_lines(read_lines(spark, data_dir, f.name)))
             .select(F.lit(f.name).alias("feed"), "file_name", "delivered_at", "line_no", "fields")
             for f in DIMENSION_FEEDS]
    return parts[0].unionByName(parts[1])


def refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries every load refuses: the name does not end in '.csv'."""
    parts = []
    for feed in FEEDS:
        lines = read_lines(spark, data_dir, feed.name).where(is_refused(F.col("file_name")))
        parts.append(lines.groupBy(*DELIVERY_KEY)
                     .agg(F.count_distinct("line_no").alias("line_count"))
                     .select(F.lit(feed.name).alias("feed"), *DELIVERY_KEY, "line_count",
                             F.lit(MSG_REFUSED_FILE).alias("message")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def hire_rejects_view(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rejected hire lines with their fields and first failing rule."""
    return rejects(checked_lines(spark, data_dir, HIRES, as_of))


def hire_rejects(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the rejected hire lines as a table of their own; return it."""
    store = SnapshotStore(spark, state_dir(spark, "hire_rejects"))
    store.write(hire_rejects_view(spark, data_dir, as_of), "rejects_hires")
    return store.read("rejects_hires")


def dimension_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected department and job lines (not exactly two fields)."""
    parts = [rejects(checked_lines(spark, data_dir, f)).select(F.lit(f.name).alias("feed"), "*")
             for f in DIMENSION_FEEDS]
    return parts[0].unionByName(parts[1])


def hire_load_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One-row summary of a hire load."""
    return load_summary(checked_lines(spark, data_dir, HIRES, as_of), HIRES)


def dimension_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per dimension feed."""
    parts = [load_summary(checked_lines(spark, data_dir, f), f).select(F.lit(f.name).alias("feed"), "*")
             for f in DIMENSION_FEEDS]
    return parts[0].unionByName(parts[1])


def hire_batch_progress(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Batches of 1,000 accepted hire lines with running totals."""
    checked = checked_lines(spark, data_dir, HIRES, as_of)
    return batch_progress(line_marks(checked).agg(F.count_if(F.col("accepted")).alias("total_processed")))


# Keys over which the lines of one id are dealt when they join the line kept.
SALTS = 16


def superseded_hire_lines(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accepted hire lines that a later accepted line with the same id text
    replaces, each with the line that is kept.

    Lines are split and checked once; their ids are written aside and join
    themselves.  Only ids with several lines join, and each id's lines are dealt
    over ``SALTS`` keys, so an id that holds a large share of them isn't one task's.
    """
    accepted = accepted_lines(checked_lines(spark, data_dir, HIRES, as_of), HIRES)
    store = SnapshotStore(spark, state_dir(spark, "superseded_hire_lines"))
    store.write(accepted.select("id", *LINE_KEY).distinct(), "accepted_lines")
    lines = store.read("accepted_lines")
    kept = (lines.groupBy("id").agg(F.max(delivery_order()).alias("kept"), F.count("*").alias("n")).where("n > 1")
            .select("id", *[F.col(f"kept.{c}").alias(f"kept_{c}") for c in LINE_KEY],
                    F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    salted = lines.withColumn("salt", F.pmod(F.xxhash64(*LINE_KEY), F.lit(SALTS)).cast("int"))
    same = F.struct(*LINE_KEY) == F.struct(*[F.col(f"kept_{c}").alias(c) for c in LINE_KEY])
    return salted.join(kept, ["id", "salt"]).where(~same).drop("salt")


def reject_reason_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rejected lines per feed, delivery and message."""
    parts = []
    for feed in FEEDS:
        rej = rejects(checked_lines(spark, data_dir, feed, as_of))
        parts.append(rej.groupBy(*DELIVERY_KEY, "error").agg(F.count(F.lit(1)).alias("rejected"))
                     .select(F.lit(feed.name).alias("feed"), *DELIVERY_KEY, "error", "rejected"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def delivery_load_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per feed and delivery: refused, lines, accepted, rejected, staged ids."""
    return load_audit({feed.name: checked_lines(spark, data_dir, feed, as_of, include_refused=True) for feed in FEEDS})


def load_audit(checked: dict[str, DataFrame]) -> DataFrame:
    """As ``delivery_load_audit``, from each feed's checked lines with their ``refused`` flag.

    Every rule is decided by the line alone, so counting all deliveries in
    one aggregate equals loading each delivery by itself.
    """
    parts = []
    for name, lines in checked.items():
        marks = line_marks(lines, "refused")
        ok = ~F.col("refused") & F.col("accepted")
        bad = ~F.col("refused") & ~F.col("accepted")
        parts.append(marks.groupBy(*DELIVERY_KEY).agg(
            F.first("refused").alias("refused"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(ok).alias("accepted"),
            F.count_if(bad).alias("rejected"),
            F.count_distinct(F.when(ok, F.col("id"))).alias("ids"))
            .select(F.lit(name).alias("feed"), *DELIVERY_KEY, "refused", "lines", "accepted",
                    "rejected", "ids"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
