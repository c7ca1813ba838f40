"""Conform staged strings to the stored types and find rows a merge must skip.

Staging keeps every value as written.  Before a merge each staged row is
typed; rows that cannot be stored are quarantined with the first reason they
fail instead of aborting the whole merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterspark.functions import parse_hire_datetime, to_int32
from rosterspark.model import (
    MAX_LABEL_CHARS,
    REASON_CONFLICTING_LABELS,
    REASON_DEPARTMENT_NOT_INT,
    REASON_ID_NOT_INT,
    REASON_JOB_NOT_INT,
    REASON_LABEL_TOO_LONG,
    REASON_NAME_TOO_LONG,
    REASON_REPEATED_ID,
    REASON_UNKNOWN_DEPARTMENT,
    REASON_UNKNOWN_JOB,
    Feed,
)


def too_long(text: Column, limit: int = MAX_LABEL_CHARS) -> Column:
    """More than ``limit`` characters once trailing spaces are dropped."""
    return F.length(F.rtrim(text)) > limit


def typed_hires(staging: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Staged hires with the fact's types; NULL where a value does not convert.

    The raw id and the raw department and job texts are kept beside the typed
    values.  Two raw ids may give the same id_employee.
    """
    within = list(within or [])
    return staging.select(
        *within, "id",
        to_int32(F.col("id")).alias("id_employee"),
        "name",
        parse_hire_datetime(F.col("datetime")).alias("hire_datetime"),
        to_int32(F.col("department_id")).alias("id_department"),
        to_int32(F.col("job_id")).alias("id_job"),
        "department_id", "job_id")


def _key_set(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct() \
             .withColumn(alias + "_known", F.lit(True))


def with_hire_reason(typed: DataFrame, departments: DataFrame | None, jobs: DataFrame | None,
                     within: list[str] | None = None, repeated: Column | None = None) -> DataFrame:
    """Adds ``reason``: the first merge rule a typed staged hire fails, or NULL.

    Rules in order: the three ids are integers; the department and the job
    exist; the name fits; no other staged row (in the same ``within`` group)
    has the same integer id.  Dimension lookups are joins against the small
    dimension key sets, which Spark broadcasts while their size stays under
    its threshold; the repeated-id test is a window count over the staged
    rows (one per raw id text), so staging is not computed twice.  Staging that
    already knows which ids are ``repeated`` spares that window.  Without a
    dimension, all of its ids count as known.
    """
    within = list(within or [])
    # Rows sharing an integer id are counted with a window over the staged
    # rows, so staging is computed once.  Rows without an integer id are
    # keyed by their own text: their count is never used, and they cannot
    # pile up in a single NULL group.
    same_id = Window.partitionBy(*within, "id_employee",
                                 F.when(F.col("id_employee").isNull(), F.col("id")))
    if repeated is None:
        repeated = F.count(F.lit(1)).over(same_id) > 1
    joined = typed.withColumn("_repeated", repeated)
    for dimension, key, alias in ((departments, "id_department", "_dep"), (jobs, "id_job", "_job")):
        if dimension is None:
            joined = joined.withColumn(alias + "_known", F.lit(True))
        else:
            joined = joined.join(_key_set(dimension, key, alias), F.col(key) == F.col(alias), "left")
    reason = (F.when(F.col("id_employee").isNull(), F.lit(REASON_ID_NOT_INT))
               .when(F.col("id_department").isNull(), F.lit(REASON_DEPARTMENT_NOT_INT))
               .when(F.col("id_job").isNull(), F.lit(REASON_JOB_NOT_INT))
               .when(F.col("_dep_known").isNull(), F.lit(REASON_UNKNOWN_DEPARTMENT))
               .when(F.col("_job_known").isNull(), F.lit(REASON_UNKNOWN_JOB))
               .when(too_long(F.col("name")), F.lit(REASON_NAME_TOO_LONG))
               .when(F.col("_repeated"), F.lit(REASON_REPEATED_ID)))
    return joined.withColumn("reason", reason) \
                 .drop("_dep", "_dep_known", "_job", "_job_known", "_repeated")


VALID_HIRE_COLUMNS = ["id_employee", "name", "hire_datetime", "id_department", "id_job"]


def valid_hires(reasoned: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Typed staged hires without a reason: the source rows of the fact upsert."""
    within = list(within or [])
    return reasoned.where(F.col("reason").isNull()).select(*within, *VALID_HIRE_COLUMNS)


def with_dimension_reason(staging: DataFrame, feed: Feed, within: list[str] | None = None) -> DataFrame:
    """Staged dimension rows as (id, label, id_value, reason), per ``within`` group.

    Rules in order: the id is an integer; the label fits; no staged row with
    the same integer id carries a different label (all such rows fail).
    Empty labels are allowed.
    """
    within = list(within or [])
    typed = staging.select(*within, "id", F.col(feed.label_field).alias("label"),
                           to_int32(F.col("id")).alias("id_value"))
    labels = (typed.where(F.col("id_value").isNotNull()).groupBy(*within, "id_value")
                   .agg((F.count_distinct("label") > 1).alias("_conflict")))
    joined = typed.join(labels, [*within, "id_value"], "left")
    reason = (F.when(F.col("id_value").isNull(), F.lit(REASON_ID_NOT_INT))
               .when(too_long(F.col("label")), F.lit(REASON_LABEL_TOO_LONG))
               .when(F.col("_conflict"), F.lit(REASON_CONFLICTING_LABELS)))
    return joined.select(*within, "id", "label", "id_value", reason.alias("reason"))


def dimension_source(reasoned: DataFrame, within: list[str] | None = None) -> DataFrame:
    """Distinct (id, label) rows that enter a dimension merge."""
    return (reasoned.where(F.col("reason").isNull())
                    .select(*(within or []), F.col("id_value").alias("id"), "label").distinct())
