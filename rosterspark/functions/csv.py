"""Split one delivered CSV line into its fields without a Python UDF.

Spark's CSV reader drops blank lines, turns empty fields into NULL and stops
flagging ragged rows once columns are pruned, so the loads read lines as
text and split them with one regular expression instead.

Rules (the usual ones for headerless, comma-separated, double-quoted files):
commas separate fields; a field opened by a double quote runs to its closing
quote (or to the end of the line when it is never closed), may contain
commas, and two quotes inside stand for one; the quotes are removed and any
text after the closing quote up to the next comma joins the field; nothing is
trimmed; an empty line has no fields at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field preceded by its comma: a quoted field (closed, or running to the
# end of the line), else plain text up to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|"(?:[^"]++|"")*+\z|[^,]*+)'
# A quoted field: group 1 is the text inside the quotes, group 2 the tail.
QUOTED_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'


def _unquote(token: Column) -> Column:
    inner = F.replace(F.regexp_extract(token, QUOTED_PATTERN, 1), F.lit('""'), F.lit('"'))
    return F.when(token.startswith('"'), F.concat(inner, F.regexp_extract(token, QUOTED_PATTERN, 2))) \
            .otherwise(token)


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields; [] for an empty line.

    Most lines hold no double quote; for them a plain split on commas gives
    the same fields, so only quoted lines pay for the pattern and unquoting.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return (F.when(line == "", F.array().cast("array<string>"))
             .when(F.instr(line, '"') == 0, F.split(line, ",", -1))
             .otherwise(F.transform(tokens, _unquote)))
