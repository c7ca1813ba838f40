"""Row rules of the loads: each line gets the message of its first failure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterspark.functions import ntz_literal, parse_hire_datetime
from rosterspark.model import (
    DEFAULT_AS_OF,
    HIRES,
    MSG_BAD_DATETIME,
    MSG_COLUMN_COUNT,
    MSG_FUTURE_DATETIME,
    MSG_MISSING_VALUE,
    Feed,
)


def dimension_error(fields: Column) -> Column:
    """Departments and jobs have a single rule: exactly two fields."""
    return F.when(F.coalesce(F.size(fields), F.lit(-1)) != 2, F.lit(MSG_COLUMN_COUNT))


def hire_error(fields: Column, as_of=DEFAULT_AS_OF, parsed: Column | None = None) -> Column:
    """First failing hire rule, in order: five fields; no empty field (spaces
    are a value); a real ISO datetime; not after ``as_of``.  ``parsed`` may
    carry the already parsed datetime field."""
    rule = F.when(F.coalesce(F.size(fields), F.lit(-1)) != len(HIRES.fields), F.lit(MSG_COLUMN_COUNT))
    for position, field in enumerate(HIRES.fields):
        rule = rule.when(F.get(fields, position) == "", F.lit(MSG_MISSING_VALUE.format(field=field)))
    parsed = parsed if parsed is not None else parse_hire_datetime(F.get(fields, 2))
    return (rule.when(parsed.isNull(), F.lit(MSG_BAD_DATETIME))
                .when(parsed > ntz_literal(as_of), F.lit(MSG_FUTURE_DATETIME)))


def with_error(split_lines: DataFrame, feed: Feed, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Adds ``error``: NULL for an accepted line, else the rule's message.

    For hires the datetime field is parsed once into a column of its own,
    which both datetime rules then read.
    """
    fields = F.col("fields")
    if feed is not HIRES:
        return split_lines.withColumn("error", dimension_error(fields))
    with_ts = split_lines.withColumn("_hired_at", parse_hire_datetime(F.get(fields, 2)))
    return with_ts.withColumn("error", hire_error(fields, as_of, F.col("_hired_at"))).drop("_hired_at")


def project_fields(df: DataFrame, feed: Feed, source: str = "fields") -> DataFrame:
    """Names the fields of accepted lines by position, as written."""
    return df.select("*", *[F.get(F.col(source), i).alias(name) for i, name in enumerate(feed.fields)])
