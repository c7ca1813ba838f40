"""Binary record files in any store that Spark reaches.

Tasks hand over finished records as binary rows and Spark's own text writer
puts them into files, so retried tasks and the commit of a job behave as for
any table. The writer ends every record with a fixed mark; a format built on
this module chooses a mark that its readers skip or check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_records(df: DataFrame, record: str, folder: str, mark: bytes, records_per_file: int) -> None:
    """Write the ``record`` column to new files in ``folder``, in the order of each partition."""
    rows = df.select(F.col(record).cast("string").alias("value"))
    writer = rows.write.option("lineSep", mark.decode("ascii")).option("maxRecordsPerFile", records_per_file)
    writer.text(folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Name, position and content of each file.

    ``part`` and ``piece`` are the numbers of the writing task and of its file,
    which give the order in which the rows were written.
    """
    files = spark.read.format("binaryFile").load(folder)
    number = r"part-(\d+)-.*?(?:-c(\d+))?(?:\.\w+)*$"
    return files.select(
        F.regexp_extract("path", number, 1).cast("long").alias("part"),
        F.regexp_extract("path", number, 2).cast("long").alias("piece"),
        "content",
    )
