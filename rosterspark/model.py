"""The hiring data model: feeds, stored tables, rule messages and defaults.

A *feed* is one kind of delivered file (departments, jobs or hires).  Each
feed lands as raw lines, is staged as strings keyed by the raw ``id`` text,
and is merged into a stored table keyed by the integer id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Clock used by loads and merges when the caller gives none (UTC wall clock).
DEFAULT_AS_OF = "2026-01-01 00:00:00"
# Year reported by the gold reports when the caller gives none.
DEFAULT_YEAR = 2021
# Loads report progress in batches of this many accepted lines.
BATCH_SIZE = 1000
# Longest label or name a stored table accepts, in characters.
MAX_LABEL_CHARS = 100

# Messages of the load rules, in the order the rules are applied.
MSG_REFUSED_FILE = "Only CSV files are allowed"
MSG_COLUMN_COUNT = "Invalid number of columns"
MSG_MISSING_VALUE = "Missing value for {field}"
MSG_BAD_DATETIME = "Invalid datetime format"
MSG_FUTURE_DATETIME = "Hire datetime cannot be in the future"
MSG_EMPTY_STAGING = "No data found in staging table"

# Reasons of the merge rules for staged hires, in the order they are tested.
REASON_ID_NOT_INT = "id not an integer"
REASON_DEPARTMENT_NOT_INT = "department_id not an integer"
REASON_JOB_NOT_INT = "job_id not an integer"
REASON_UNKNOWN_DEPARTMENT = "unknown department"
REASON_UNKNOWN_JOB = "unknown job"
REASON_NAME_TOO_LONG = "name too long"
REASON_REPEATED_ID = "repeated id"

# Reasons of the merge rules for staged dimension rows, in test order.
REASON_LABEL_TOO_LONG = "label too long"
REASON_CONFLICTING_LABELS = "conflicting labels"

# Delivered files must carry this exact (case-sensitive) suffix.
CSV_SUFFIX = ".csv"


@dataclass(frozen=True)
class Feed:
    """One delivered feed and the stored table it refreshes."""

    name: str           # 'departments', 'jobs' or 'hires'
    lines_table: str    # raw delivered lines
    fields: tuple       # CSV fields by position
    stored_table: str   # merge target
    stored_key: str     # integer primary key of the merge target
    stored_label: str | None = None  # label column of a dimension

    @property
    def label_field(self) -> str:
        return self.fields[1]


DEPARTMENTS = Feed("departments", "department_lines", ("id", "department"),
                   "dim_departments", "id_department", "department")
JOBS = Feed("jobs", "job_lines", ("id", "job"), "dim_jobs", "id_job", "job")
HIRES = Feed("hires", "hire_lines",
             ("id", "name", "datetime", "department_id", "job_id"),
             "fact_hired_employees", "id_employee")

DIMENSION_FEEDS = (DEPARTMENTS, JOBS)
FEEDS = (DEPARTMENTS, JOBS, HIRES)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

_AUDIT = [
    T.StructField("created_timestamp", T.TimestampNTZType()),
    T.StructField("updated_timestamp", T.TimestampNTZType()),
]

DIM_DEPARTMENTS_SCHEMA = T.StructType([
    T.StructField("id_department", T.LongType()),
    T.StructField("department", T.StringType()),
    *_AUDIT,
])
DIM_JOBS_SCHEMA = T.StructType([
    T.StructField("id_job", T.LongType()),
    T.StructField("job", T.StringType()),
    *_AUDIT,
])
FACT_SCHEMA = T.StructType([
    T.StructField("id_employee", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("hire_datetime", T.TimestampNTZType()),
    T.StructField("id_department", T.LongType()),
    T.StructField("id_job", T.LongType()),
    *_AUDIT,
])

# A written fact snapshot is partitioned by the year of hire.
FACT_SNAPSHOT_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("hire_year", T.IntegerType())])

TABLE_SCHEMAS = {
    "department_lines": LINE_SCHEMA,
    "job_lines": LINE_SCHEMA,
    "hire_lines": LINE_SCHEMA,
    "dim_departments": DIM_DEPARTMENTS_SCHEMA,
    "dim_jobs": DIM_JOBS_SCHEMA,
    "fact_hired_employees": FACT_SCHEMA,
}

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
