"""Staging: the last accepted line per raw id text replaces earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterspark.functions import to_int32
from rosterspark.model import Feed


def last_line_per_id(checked: DataFrame, feed: Feed, within: list[str] | None = None,
                     per_number: bool = False) -> DataFrame:
    """One row per id text (per ``within`` group, e.g. a delivery): the fields
    of the latest accepted line in delivery order.

    Takes checked lines (``fields`` and ``error``).  Rejected lines enter the
    aggregate as NULL instead of being filtered out first: a filter on the
    checked result would be pushed below any repartition into the scan, while
    a conditional aggregate keeps the per-line work where the lines are
    spread.  A max over a struct is combined in each map task, so even an id
    repeated on a third of all lines costs one row per task in the shuffle.
    Exact copies of a line tie and are equal.

    The aggregate sorts by its keys, so the id, which tells most lines apart,
    comes first, and only what it needs of a line is sorted.

    With ``per_number``, id texts that stand for the same integer share one row,
    and ``repeated`` says whether there are several.  A merge that refuses such
    ids then needn't group the staged rows again.  Texts that aren't integers
    share a row too, which no merge takes.
    """
    within = list(within or [])
    fields, accepted = F.col("fields"), F.col("error").isNull()
    text = F.get(fields, 0)
    # Lines of one delivery differ in their number only.
    order = F.struct(*[c for c in ("delivered_at", "file_name", "line_no") if c not in within])
    value = F.struct(*[F.get(fields, i).alias(n) for i, n in enumerate(feed.fields) if i > 0])
    line = F.when(accepted, F.struct(order.alias("order"), value.alias("value"))).alias("_line")
    latest = F.max("_line").alias("_latest")
    if per_number:
        lines = checked.select(*within, F.when(accepted, to_int32(text)).alias("_number"),
                               F.when(accepted, text).alias("_id"), line)
        grouped = lines.groupBy("_number", *within).agg(
            latest, F.min("_id").alias("id"), F.max("_id").alias("_last_id"))
        more = [(F.col("id") != F.col("_last_id")).alias("repeated")]
    else:
        grouped, more = checked.select(*within, text.alias("id"), line).groupBy("id", *within).agg(latest), []
    return grouped.where(F.col("_latest").isNotNull()).select(
        *within, "id", *[F.col("_latest.value." + n).alias(n) for n in feed.fields[1:]], *more)
