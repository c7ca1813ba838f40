"""As-of join: each row gets the last change of its key that isn't later than the row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_last_change(rows: DataFrame, changes: DataFrame, key: str, at: str, value: str, order: list[str], salts: int = 16) -> DataFrame:
    """``rows`` with the ``value`` of the last of ``changes`` of the same ``key`` up to and including their ``at``.

    Rows and changes are sorted together and the last value is carried forward,
    so no row meets more than one change, as it would in a join by range.
    Changes at equal times apply in the given ``order``.  The value is null before
    a key's first change.  Each key's rows are dealt over ``salts`` groups that
    all get its changes, so a key with a large share of the rows isn't one
    task's; changes should be far fewer than rows.
    """
    events = rows.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(True).alias("_is_row"), F.struct(*rows.columns).alias("_row"),
        F.pmod(F.xxhash64(*rows.columns), F.lit(salts)).cast("int").alias("_salt"))
    marks = changes.select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(False).alias("_is_row"), F.struct(F.col(value).alias("value")).alias("_change"),
        F.struct(*order).alias("_order"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    merged = Window.partitionBy("_key", "_salt").orderBy("_at", "_is_row", "_order")
    found = F.last("_change", ignorenulls=True).over(merged.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = events.unionByName(marks, allowMissingColumns=True).withColumn("_found", found)
    return both.where("_is_row").select("_row.*", F.col("_found.value").alias(value))
