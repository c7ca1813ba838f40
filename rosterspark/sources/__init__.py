"""Reading delivered lines and stored tables; writing snapshots and exports."""

from rosterspark.sources.tables import read_lines, read_table
from rosterspark.sources.snapshots import SnapshotStore
from rosterspark.sources.exports import write_json_lines

__all__ = ["SnapshotStore", "read_lines", "read_table", "write_json_lines"]
