"""Hire datetimes: strict ISO parsing and zone-independent arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DDTHH:MM:SSZ where every part but the year may have one digit, the
# day may also be a space and one digit, and T and Z may be lower case.  No
# fraction, offset or surrounding space; year 0000 does not exist.
ISO_UTC_PATTERN = (
    r"^(?!0000)([0-9]{4})-(1[0-2]|0[1-9]|[1-9])-(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
    r"[Tt](2[0-3]|[01][0-9]|[0-9]):([0-5][0-9]|[0-9]):([0-5][0-9]|[0-9])[Zz]\z"
)

# The same in full: two digits for each part, T and Z in upper case.
FULL_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_hire_datetime(text: Column) -> Column:
    """timestamp_ntz written by ``text`` (a UTC wall clock), else NULL.

    Text in full form is cast as it is.  For other text a pattern fixes the
    layout and ranges; a second, simple pass pulls out the six numbers, once
    for all of them, which are zero-padded into the full form.  The cast
    refuses dates and times that do not exist (February 30).
    Casting text to timestamp_ntz does not use the session time zone, so
    daylight-saving gaps cannot move the value.
    """
    def padded(parts: Column) -> Column:
        return F.concat(
            parts[0], F.lit("-"), F.lpad(parts[1], 2, "0"), F.lit("-"), F.lpad(parts[2], 2, "0"), F.lit(" "),
            F.lpad(parts[3], 2, "0"), F.lit(":"), F.lpad(parts[4], 2, "0"), F.lit(":"), F.lpad(parts[5], 2, "0"))

    normalized = F.transform(F.array(F.regexp_extract_all(text, F.lit("[0-9]+"), 0)), padded)[0]
    return (F.when(text.rlike(FULL_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz"))
             .when(text.rlike(ISO_UTC_PATTERN), normalized.try_cast("timestamp_ntz")))


def ntz_literal(value) -> Column:
    """timestamp_ntz literal from 'YYYY-MM-DD HH:MM:SS' text or a naive datetime; a column stays as it is."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value).replace("T", " ")).cast("timestamp_ntz")


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall clock read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_wall_clock(ts: Column) -> Column:
    """What a clock in UTC shows at an instant, whatever the session's time zone."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def utc_micros(value) -> int:
    """Microseconds since the epoch of 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value).replace("T", " "))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (value - epoch) // _dt.timedelta(microseconds=1)
