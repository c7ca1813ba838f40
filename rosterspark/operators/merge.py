"""Merges into stored tables: classify each key, then build the new table.

Parquet has no MERGE, so a merge is a full outer join of the stored table and
the merge source on the key.  The join yields one row per key with its
action, from which both the new table and the merge counts are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspark.functions import ntz_literal
from rosterspark.model import DEFAULT_AS_OF, FACT_COLUMNS, Feed
from rosterspark.operators.conform import VALID_HIRE_COLUMNS

INSERT, UPDATE, UNCHANGED, RETAIN = "insert", "update", "unchanged", "retain"


def dimension_actions(source: DataFrame, stored: DataFrame, feed: Feed) -> DataFrame:
    """One row per id in the source (id, label) or the stored dimension:
    id, action, old_label, new_label and the stored audit columns.

    insert: source only; update: label differs (exact compare); unchanged:
    equal label; retain: stored only.  Nothing is ever deleted.
    """
    new = source.select("id", F.col("label").alias("new_label"), F.lit(True).alias("_staged"))
    old = stored.select(F.col(feed.stored_key).alias("id"), F.col(feed.stored_label).alias("old_label"),
                        "created_timestamp", "updated_timestamp", F.lit(True).alias("_stored"))
    joined = old.join(new, "id", "full_outer")
    action = (F.when(F.col("_stored").isNull(), F.lit(INSERT))
               .when(F.col("_staged").isNull(), F.lit(RETAIN))
               .when(F.col("old_label").eqNullSafe(F.col("new_label")), F.lit(UNCHANGED))
               .otherwise(F.lit(UPDATE)))
    return joined.select("id", action.alias("action"), "old_label", "new_label",
                         "created_timestamp", "updated_timestamp")


def merged_dimension(actions: DataFrame, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dimension after an SCD type 1 merge: new ids are inserted at
    ``as_of``, changed labels are overwritten with updated_timestamp
    ``as_of``, everything else stays as stored."""
    action = F.col("action")
    stamp = ntz_literal(as_of)
    return actions.select(
        F.col("id").alias(feed.stored_key),
        F.when(action.isin(INSERT, UPDATE), F.col("new_label")).otherwise(F.col("old_label"))
         .alias(feed.stored_label),
        F.when(action == INSERT, stamp).otherwise(F.col("created_timestamp")).alias("created_timestamp"),
        F.when(action == UPDATE, stamp).otherwise(F.col("updated_timestamp")).alias("updated_timestamp"))


_VALUES = [c for c in VALID_HIRE_COLUMNS if c != "id_employee"]


def hire_actions(valid: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per id_employee in the valid source or the stored fact, with
    old_* and new_* values, stored audit columns, action (insert, update or
    retain) and changed (for updates: does any value differ)."""
    new = valid.select("id_employee", *[F.col(c).alias("new_" + c) for c in _VALUES],
                       F.lit(True).alias("_staged"))
    old = fact.select("id_employee", *[F.col(c).alias("old_" + c) for c in _VALUES],
                      "created_timestamp", "updated_timestamp", F.lit(True).alias("_stored"))
    joined = old.join(new, "id_employee", "full_outer")
    action = (F.when(F.col("_stored").isNull(), F.lit(INSERT))
               .when(F.col("_staged").isNull(), F.lit(RETAIN))
               .otherwise(F.lit(UPDATE)))
    same = None
    for c in _VALUES:
        test = F.col("old_" + c).eqNullSafe(F.col("new_" + c))
        same = test if same is None else same & test
    return joined.select("id_employee", action.alias("action"),
                         F.when(action == UPDATE, ~same).alias("changed"),
                         *[F.col("old_" + c) for c in _VALUES], *[F.col("new_" + c) for c in _VALUES],
                         "created_timestamp", "updated_timestamp")


def merged_fact(actions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The fact after the upsert: every match is overwritten (audit columns
    kept), new ids are inserted at ``as_of`` with no update time, and stored
    rows without a valid source row stay."""
    action = F.col("action")
    values = [F.when(action == RETAIN, F.col("old_" + c)).otherwise(F.col("new_" + c)).alias(c)
              for c in _VALUES]
    return actions.select(
        "id_employee", *values,
        F.when(action == INSERT, ntz_literal(as_of)).otherwise(F.col("created_timestamp"))
         .alias("created_timestamp"),
        F.when(action == INSERT, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("updated_timestamp"))
         .alias("updated_timestamp")).select(*FACT_COLUMNS)


def latest_versions(valid_by_delivery: DataFrame) -> DataFrame:
    """Per id_employee, the valid row of the latest delivery that has one.

    Applying deliveries one after another to a table where a valid row
    replaces the stored one and an invalid row leaves it ends with exactly
    this row per employee, because validity is decided within each delivery.
    So the replay is one aggregate instead of a loop over deliveries; a max
    over a struct combines map-side, which keeps hot employees cheap.
    Returns id_employee, the values, and the winning delivery's
    applied_delivered_at and applied_file_name.
    """
    version = F.struct(F.col("delivered_at"), F.col("file_name"), F.struct(*_VALUES).alias("v"))
    latest = valid_by_delivery.groupBy("id_employee").agg(F.max(version).alias("_w"))
    return latest.select("id_employee", *[F.col("_w.v." + c).alias(c) for c in _VALUES],
                         F.col("_w.delivered_at").alias("applied_delivered_at"),
                         F.col("_w.file_name").alias("applied_file_name"))
