"""Column expressions: pure, JVM-side building blocks used by every job."""

from rosterspark.functions.csv import split_csv_line
from rosterspark.functions.numbers import to_int32
from rosterspark.functions.timestamps import (
    epoch_micros_ntz,
    ntz_literal,
    parse_hire_datetime,
    utc_micros,
    utc_wall_clock,
)

__all__ = [
    "epoch_micros_ntz",
    "ntz_literal",
    "parse_hire_datetime",
    "split_csv_line",
    "to_int32",
    "utc_micros",
    "utc_wall_clock",
]
