"""Integer keys written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal integer with an optional sign, after trimming spaces and line feeds.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def to_int32(text: Column) -> Column:
    """bigint value of a 32-bit integer written as text, else NULL.

    Spaces and line feeds around the digits are ignored, leading zeros are allowed
    ('00123' is 123); decimals, exponents, letters, '' and values outside the
    32-bit range give NULL.  Never raises, so it is safe on unvalidated rows.
    """
    trimmed = F.trim(text, F.lit(" \n"))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("int")).cast("bigint")
