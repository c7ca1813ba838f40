"""Silver: conform staging and merge it into the stored dimensions and fact.

Dimension refreshes are SCD type 1 merges that change only differing labels;
the fact refresh overwrites every matched employee and inserts new ones.
Rows that cannot be stored are quarantined with a reason rather than failing
the merge, and every refresh reports its counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterspark.functions import to_int32
from rosterspark.model import (
    DEFAULT_AS_OF,
    DEPARTMENTS,
    DIMENSION_FEEDS,
    FACT_SCHEMA,
    FACT_SNAPSHOT_SCHEMA,
    FEEDS,
    HIRES,
    JOBS,
    MSG_EMPTY_STAGING,
    TABLE_SCHEMAS,
    Feed,
)
from rosterspark.operators.aggregates import pivot_metrics
from rosterspark.operators.conform import (
    dimension_source,
    typed_hires,
    valid_hires,
    with_dimension_reason,
    with_hire_reason,
)
from rosterspark.operators.merge import (
    INSERT,
    UNCHANGED,
    UPDATE,
    dimension_actions,
    hire_actions,
    merged_dimension,
    merged_fact,
)
from rosterspark.plans.loads import staging
from rosterspark.session import state_dir
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.tables import read_table


class EmptyStagingError(RuntimeError):
    """The fact merge refuses to run on empty staging."""


# ---------------------------------------------------------------------------
# Inputs


def stored(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """The stored table a feed merges into."""
    return read_table(spark, data_dir, feed.stored_table)


def _reasoned_hires(spark, data_dir, as_of, departments=None, jobs=None) -> DataFrame:
    departments = departments if departments is not None else stored(spark, data_dir, DEPARTMENTS)
    jobs = jobs if jobs is not None else stored(spark, data_dir, JOBS)
    return with_hire_reason(typed_hires(staging(spark, data_dir, HIRES, as_of)), departments, jobs)


def reasoned_dimension(spark, data_dir, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows of a dimension feed with their quarantine reason (or NULL)."""
    return with_dimension_reason(staging(spark, data_dir, feed, as_of), feed)


def _by_feed(build) -> DataFrame:
    parts = [build(f).select(F.lit(f.name).alias("feed"), "*") for f in DIMENSION_FEEDS]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Staged hires, typed and checked


def typed_staged_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged hires cast to the fact's types; NULL where a value does not convert."""
    return typed_hires(staging(spark, data_dir, HIRES, as_of)).drop("department_id", "job_id")


def hire_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged hires the fact merge skips, with the first reason each fails."""
    return (_reasoned_hires(spark, data_dir, as_of).where(F.col("reason").isNotNull())
            .select("id", "department_id", "job_id", "reason"))


def valid_staged_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Typed staged hires passing every merge rule: the fact upsert's source."""
    return valid_hires(_reasoned_hires(spark, data_dir, as_of))


def orphan_staged_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged hires with integer ids whose department or job is unknown."""
    typed = typed_hires(staging(spark, data_dir, HIRES, as_of)).where(
        F.col("id_employee").isNotNull() & F.col("id_department").isNotNull() & F.col("id_job").isNotNull())
    deps = stored(spark, data_dir, DEPARTMENTS).select(F.col("id_department").alias("_d")).distinct()
    jobs = stored(spark, data_dir, JOBS).select(F.col("id_job").alias("_j")).distinct()
    joined = (typed.join(deps, typed["id_department"] == deps["_d"], "left")
                   .join(jobs, F.col("id_job") == jobs["_j"], "left"))
    missing = (F.when(F.col("_d").isNull() & F.col("_j").isNull(), F.lit("both"))
                .when(F.col("_d").isNull(), F.lit("department"))
                .when(F.col("_j").isNull(), F.lit("job")))
    return (joined.select("id", "id_employee", "id_department", "id_job", missing.alias("missing"))
                  .where(F.col("missing").isNotNull()))


def staged_id_collisions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Integer keys reached by two or more raw id texts in one staging."""
    parts = []
    for feed in FEEDS:
        stg = staging(spark, data_dir, feed, as_of)
        label = F.col(feed.label_field) if feed is not HIRES else F.lit(None).cast("string")
        keyed = stg.select(F.col("id"), to_int32(F.col("id")).alias("id_value"), label.alias("label")) \
                   .where(F.col("id_value").isNotNull())
        grouped = keyed.groupBy("id_value").agg(
            F.array_sort(F.collect_set("id")).alias("raw_ids"),
            F.count_distinct("label").alias("_labels"))
        conflict = F.lit(True) if feed is HIRES else F.col("_labels") > 1
        parts.append(grouped.where(F.size("raw_ids") >= 2)
                     .select(F.lit(feed.name).alias("feed"), "id_value", "raw_ids", conflict.alias("conflict")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------------------------------------------
# Dimension staging


def dimension_quarantine(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged department and job rows the merges skip, with the reason."""
    return _by_feed(lambda f: reasoned_dimension(spark, data_dir, f, as_of)
                    .where(F.col("reason").isNotNull()).select("id", "label", "reason"))


def dimension_merge_source(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct typed (id, label) rows entering each dimension merge."""
    return _by_feed(lambda f: dimension_source(reasoned_dimension(spark, data_dir, f, as_of)))


def empty_staging_guard(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per staging snapshot: its row count and whether its merge may run."""
    parts = []
    for feed in FEEDS:
        n = F.col("staged_rows")
        allowed = n > 0 if feed is HIRES else F.lit(True)
        parts.append(staging(spark, data_dir, feed, as_of).agg(F.count(F.lit(1)).alias("staged_rows"))
                     .select(F.lit(feed.name).alias("feed"), "staged_rows", allowed.alias("merge_allowed"))
                     .withColumn("message", F.when(~F.col("merge_allowed"), F.lit(MSG_EMPTY_STAGING))))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _dimension_actions(spark, data_dir, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    source = dimension_source(reasoned_dimension(spark, data_dir, feed, as_of))
    return dimension_actions(source, stored(spark, data_dir, feed), feed)


def _action_view(actions: DataFrame) -> DataFrame:
    return actions.select("id", "action", "old_label", "new_label")


def department_merge_actions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """insert / update / unchanged / retain for every department id of the merge."""
    return _action_view(_dimension_actions(spark, data_dir, DEPARTMENTS, as_of))


def job_merge_actions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """insert / update / unchanged / retain for every job id of the merge."""
    return _action_view(_dimension_actions(spark, data_dir, JOBS, as_of))


def refreshed_dimension(spark: SparkSession, data_dir: str, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dimension after merging its staging (lazy, nothing written)."""
    return merged_dimension(_dimension_actions(spark, data_dir, feed, as_of), feed, as_of)


def _staged_int_ids(spark, data_dir, feed: Feed, as_of) -> DataFrame:
    return (staging(spark, data_dir, feed, as_of).select(to_int32(F.col("id")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def _matched_keys(spark, data_dir, feed: Feed, as_of, refreshed: DataFrame | None = None) -> DataFrame:
    refreshed = refreshed if refreshed is not None else refreshed_dimension(spark, data_dir, feed, as_of)
    dim = refreshed.select(F.col(feed.stored_key).alias("id"), F.col(feed.stored_label).alias("label"))
    return dim.join(_staged_int_ids(spark, data_dir, feed, as_of), "id", "left_semi")


def matched_dimension_keys(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refreshed dimension rows whose id is among the staged integer ids."""
    return _by_feed(lambda f: _matched_keys(spark, data_dir, f, as_of))


DIMENSION_STAT_NAMES = ["initial_count", "final_count", "total_processed", "inserted", "updated", "changed",
                        "unchanged", "quarantined"]


def dimension_counts(actions: DataFrame, reasoned: DataFrame, new_dim: DataFrame, feed: Feed) -> DataFrame:
    """One row of counts for a dimension refresh, from its merge actions, its
    checked staging and the dimension after the merge.  ``updated`` counts
    the merged rows whose id was staged (inserted and unchanged ones too)."""
    action = F.col("action")
    per_action = actions.agg(
        F.count_if(action != INSERT).alias("initial_count"),
        F.count_if(action == INSERT).alias("inserted"),
        F.count_if(action == UPDATE).alias("changed"),
        F.count_if(action == UNCHANGED).alias("unchanged"))
    final = new_dim.agg(F.count(F.lit(1)).alias("final_count"))
    per_row = reasoned.agg(F.count(F.lit(1)).alias("total_processed"),
                           F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    staged_ids = reasoned.select(F.col("id_value").alias(feed.stored_key)) \
                         .where(F.col(feed.stored_key).isNotNull()).distinct()
    updated = new_dim.join(staged_ids, feed.stored_key, "left_semi").agg(F.count(F.lit(1)).alias("updated"))
    return pivot_metrics([per_action, final, per_row, updated], DIMENSION_STAT_NAMES)


def dimension_stats(spark: SparkSession, data_dir: str, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row of counts for one dimension refresh (lazy, nothing written)."""
    reasoned = reasoned_dimension(spark, data_dir, feed, as_of)
    actions = dimension_actions(dimension_source(reasoned), stored(spark, data_dir, feed), feed)
    return dimension_counts(actions, reasoned, merged_dimension(actions, feed, as_of), feed)


def dimension_merge_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of both dimension refreshes, one row per feed."""
    return _by_feed(lambda f: dimension_stats(spark, data_dir, f, as_of))


# ---------------------------------------------------------------------------
# Fact merge views


def _hire_actions(spark, data_dir, as_of, departments=None, jobs=None, fact=None) -> DataFrame:
    fact = fact if fact is not None else stored(spark, data_dir, HIRES)
    return hire_actions(valid_hires(_reasoned_hires(spark, data_dir, as_of, departments, jobs)), fact)


def hire_merge_actions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """insert / update / retain per employee id, with real changes marked."""
    return _hire_actions(spark, data_dir, as_of).select("id_employee", "action", "changed")


def hires_changed_by_merge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Old and new values of stored hires the fact merge really changes."""
    acts = _hire_actions(spark, data_dir, as_of).where(F.col("changed"))
    cols = ["name", "hire_datetime", "id_department", "id_job"]
    return acts.select("id_employee", *[F.col(p + c) for c in cols for p in ("old_", "new_")])


def hires_moved_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored hires the fact merge moves to another calendar year."""
    acts = _hire_actions(spark, data_dir, as_of).where(F.col("action") == UPDATE)
    return (acts.select("id_employee", F.year("old_hire_datetime").alias("old_year"),
                        F.year("new_hire_datetime").alias("new_year"))
                .where(F.col("old_year") != F.col("new_year")))


def stale_fact_rows(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Stored hires restaged with an invalid row, which keep their old row."""
    bad = (_reasoned_hires(spark, data_dir, as_of)
           .where(F.col("reason").isNotNull() & F.col("id_employee").isNotNull())
           .groupBy("id_employee").agg(F.min("reason").alias("reason")))
    fact = stored(spark, data_dir, HIRES).select("id_employee", "id_department", "id_job")
    return fact.join(bad, "id_employee").select("id_employee", "reason", "id_department", "id_job")


FACT_STAT_NAMES = ["initial_count", "final_count", "total_processed", "valid_records", "invalid_records"]


def fact_counts(current: DataFrame, new_fact: DataFrame, reasoned: DataFrame) -> DataFrame:
    """One row of counts for the fact refresh, from the fact before and after
    and the checked staging."""
    initial = current.agg(F.count(F.lit(1)).alias("initial_count"))
    final = new_fact.agg(F.count(F.lit(1)).alias("final_count"))
    per_row = reasoned.agg(F.count(F.lit(1)).alias("total_processed"),
                           F.count_if(F.col("reason").isNull()).alias("valid_records"),
                           F.count_if(F.col("reason").isNotNull()).alias("invalid_records"))
    return pivot_metrics([initial, final, per_row], FACT_STAT_NAMES)


def fact_merge_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Counts of the fact refresh against the stored tables."""
    reasoned = _reasoned_hires(spark, data_dir, as_of)
    fact = stored(spark, data_dir, HIRES)
    return fact_counts(fact, merged_fact(hire_actions(valid_hires(reasoned), fact), as_of), reasoned)


# ---------------------------------------------------------------------------
# Refresh jobs: write the new table as a snapshot, with stats and quarantine


@dataclass
class RefreshResult:
    table: DataFrame
    stats: DataFrame
    quarantine: DataFrame


def run_dimension_refresh(spark: SparkSession, feed: Feed, staged: DataFrame, current: DataFrame,
                          store: SnapshotStore, as_of=DEFAULT_AS_OF) -> RefreshResult:
    """Merge staged rows of a dimension into ``current`` and write the result.

    The quarantine and the new dimension are written as new snapshots; the
    old dimension stays readable until the new one is complete.  The typed,
    checked staging feeds every output, so it is persisted once.
    """
    reasoned = with_dimension_reason(staged, feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write(reasoned.where(F.col("reason").isNotNull()).select("id", "label", "reason"),
                    f"quarantine_{feed.name}")
        actions = dimension_actions(dimension_source(reasoned), current, feed)
        store.write(merged_dimension(actions, feed, as_of), feed.stored_table)
        new_dim = store.read(feed.stored_table, TABLE_SCHEMAS[feed.stored_table])
        store.write(dimension_counts(actions, reasoned, new_dim, feed), f"merge_stats_{feed.name}")
    finally:
        reasoned.unpersist()
    return RefreshResult(new_dim, store.read(f"merge_stats_{feed.name}"),
                         store.read(f"quarantine_{feed.name}"))


def run_fact_refresh(spark: SparkSession, staged: DataFrame, departments: DataFrame, jobs: DataFrame,
                     current: DataFrame, store: SnapshotStore, as_of=DEFAULT_AS_OF) -> RefreshResult:
    """Upsert valid staged hires into ``current`` and write the new fact.

    Fails with EmptyStagingError, writing nothing, when staging is empty.
    The checked staging is persisted once for the guard, the quarantine, the
    merge and the counts.  The fact is written partitioned by hire year so
    yearly reports read only their partition.
    """
    reasoned = with_hire_reason(typed_hires(staged), departments, jobs).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if reasoned.isEmpty():
            raise EmptyStagingError(MSG_EMPTY_STAGING)
        store.write(reasoned.where(F.col("reason").isNotNull())
                    .select("id", "department_id", "job_id", "reason"), "quarantine_hires")
        actions = hire_actions(valid_hires(reasoned), current)
        new_fact = merged_fact(actions, as_of).withColumn("hire_year", F.year("hire_datetime"))
        store.write(new_fact, HIRES.stored_table, partition_by=["hire_year"])
        fact = store.read(HIRES.stored_table, FACT_SNAPSHOT_SCHEMA).select(*[f.name for f in FACT_SCHEMA.fields])
        store.write(fact_counts(current, fact, reasoned), "merge_stats_hires")
    finally:
        reasoned.unpersist()
    return RefreshResult(fact, store.read("merge_stats_hires"), store.read("quarantine_hires"))


def refresh_departments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge staged departments into dim_departments; returns the new table."""
    store = SnapshotStore(spark, state_dir(spark, "refresh_departments"))
    return run_dimension_refresh(spark, DEPARTMENTS, staging(spark, data_dir, DEPARTMENTS, as_of),
                                 stored(spark, data_dir, DEPARTMENTS), store, as_of).table


def refresh_jobs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge staged jobs into dim_jobs; returns the new table."""
    store = SnapshotStore(spark, state_dir(spark, "refresh_jobs"))
    return run_dimension_refresh(spark, JOBS, staging(spark, data_dir, JOBS, as_of),
                                 stored(spark, data_dir, JOBS), store, as_of).table


def refresh_hires(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert staged hires into the stored fact; returns the new fact."""
    store = SnapshotStore(spark, state_dir(spark, "refresh_hires"))
    return run_fact_refresh(spark, staging(spark, data_dir, HIRES, as_of),
                            stored(spark, data_dir, DEPARTMENTS), stored(spark, data_dir, JOBS),
                            stored(spark, data_dir, HIRES), store, as_of).table


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of each delivered and stored table."""
    names = ["department_lines", "job_lines", "hire_lines", "dim_departments", "dim_jobs",
             "fact_hired_employees"]
    parts = []
    for name in names:
        df = read_table(spark, data_dir, name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(F.sum("_n").cast("bigint").alias("row_count"),
                                 F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
                             "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def quarantine_reason_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staged rows the merges skip, counted per feed and reason: a data-quality
    measure to follow from load to load.  Counts are aggregated map-side."""
    hires = (_reasoned_hires(spark, data_dir, as_of).where(F.col("reason").isNotNull())
             .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(HIRES.name).alias("feed"), "reason", "rows"))
    dims = _by_feed(lambda f: reasoned_dimension(spark, data_dir, f, as_of).where(F.col("reason").isNotNull())
                    .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
    return dims.unionByName(hires)
