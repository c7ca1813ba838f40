"""Integrity checks Parquet does not enforce: each returns its violations.

An empty result means the table may be written; any row means it must not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspark.operators.conform import too_long


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
              .where(F.col("key_value").isNull() | (F.col("rows") > 1))
              .select(F.lit(table).alias("table_name"), "key_value", "rows"))


def column_violations(df: DataFrame, table: str, key: str, required: list[str],
                      limited: list[str]) -> DataFrame:
    """One row per row and broken rule: a required column is NULL, or a
    length-limited column is too long.  One pass over the table."""
    checks: list[Column] = []
    for c in required:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                         F.lit("required").alias("rule"))))
    for c in limited:
        checks.append(F.when(too_long(F.col(c)), F.struct(F.lit(c).alias("column_name"),
                                                         F.lit("too long").alias("rule"))))
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(key).alias("key_value"), F.explode(broken).alias("v"))
              .select(F.lit(table).alias("table_name"), "key_value", "v.column_name", "v.rule"))


def missing_parents(child: DataFrame, child_key: str, fk: str, parent: DataFrame, parent_key: str,
                    parent_name: str) -> DataFrame:
    """Child rows whose foreign key has no parent (a NULL key counts as missing)."""
    keys = parent.select(F.col(parent_key).alias(fk)).distinct()
    return (child.select(child_key, fk).join(keys, fk, "left_anti")
                 .select(child_key, F.lit(parent_name).alias("parent"), F.col(fk).alias("parent_id")))


def recheck_parents(known: DataFrame, changes: DataFrame, child: DataFrame, child_key: str, fk: str,
                    before: DataFrame, after: DataFrame, parent_key: str, parent_name: str) -> DataFrame:
    """What ``missing_parents`` finds after a change, from the change alone.

    ``known`` is what the last check found, ``changes`` the child rows that are
    new or replaced, ``before`` and ``after`` the parents. Only the changed rows
    and those that refer to removed parents are looked at; if none was removed,
    adaptive execution leaves out the scan of ``child``.
    """
    key = lambda parent: parent.select(F.col(parent_key).alias(fk)).distinct()
    changed = changes.select(child_key)
    removed = key(before).join(key(after), fk, "left_anti")
    left_alone = (child.select(child_key, fk).join(removed, fk, "left_semi").join(changed, child_key, "left_anti")
                       .select(child_key, F.lit(parent_name).alias("parent"), F.col(fk).alias("parent_id")))
    still = (known.where(F.col("parent") == parent_name).join(changed, child_key, "left_anti")
                  .join(key(after).withColumnRenamed(fk, "parent_id"), "parent_id", "left_anti"))
    return (missing_parents(changes, child_key, fk, after, parent_key, parent_name)
            .unionByName(left_alone).unionByName(still))


def referencing_counts(fact: DataFrame, fk: str) -> DataFrame:
    """Fact rows per referenced key (partial aggregation before the shuffle)."""
    return fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("id")) \
               .agg(F.count(F.lit(1)).alias("referencing_hires"))
