"""Report exports as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_lines(lines: DataFrame, path: str) -> None:
    """Write (line_no, json) rows as a text file of JSON objects in line order.

    The folder must be new.  A global sort on line_no range-partitions
    the lines, so reading the part files in name order gives report order.
    """
    lines.select("line_no", "json").orderBy("line_no").select("json").write.text(path)
