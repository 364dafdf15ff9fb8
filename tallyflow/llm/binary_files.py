"""Writing and reading binary files through Spark, on any file system it knows.

Spark has no writer for raw bytes, but its text writer puts out string values
as they are, followed by a separator. A format that can hold a fixed
separator between its parts can so be written with Spark's commit protocol,
which survives failed and repeated tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_parts(parts: DataFrame, folder: str, separator: bytes) -> None:
    """Write the binary column ``part``, one file for each partition, ``separator`` after each value."""
    (parts.select(F.col("part").cast("string").alias("value")).write
     .option("lineSep", separator.decode("ascii")).option("maxRecordsPerFile", 0).text(folder))


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of each file."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")
