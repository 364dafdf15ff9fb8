"""Scanning text files line by line while keeping each line's origin.

``spark.read.text`` splits big files into blocks and packs small files into
shared tasks, so line numbers are not part of the scan. They are rebuilt
without gathering a file in one task: inside a block the lines come in file
order, so a line's number is the count of lines in earlier blocks of its file
(an aggregate with one row per block) plus its position inside the block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.sources.files import existing_paths


def _scan(spark: SparkSession, paths: Sequence[str], line_sep: str | None) -> DataFrame:
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    return reader.text(list(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("source"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"))


def read_lines(spark: SparkSession, paths: str | Sequence[str], skip_missing: bool = False,
               keep_path: bool = False, line_sep: str | None = None, numbered: bool = True) -> DataFrame:
    """Lines of many text files: ``(source, line_no, line)``.

    ``source`` is the file name without folder and ``line_no`` the 1-based
    line number; the line ends (LF, CR or CRLF) are removed, or only
    ``line_sep`` when given (``"\\n"`` keeps a CR before LF in the line). A listed path
    that does not exist fails the read, or is skipped with ``skip_missing``.
    ``keep_path`` adds the full file path as ``path``. Without ``numbered``
    there is no ``line_no``, and the text is read only once.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if skip_missing:
        paths = existing_paths(spark, paths)
    if not paths:
        cols = "source string, " + ("line_no bigint, " if numbered else "") + "line string" + (", path string" if keep_path else "")
        return spark.createDataFrame([], cols)
    raw = _scan(spark, paths, line_sep)
    if not numbered:
        return raw.select("source", "line", *([F.col("_path").alias("path")] if keep_path else []))
    blocks = (raw.groupBy("_path", "_block")
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")))
    blocks = blocks.select(
        "_path", "_block", "_first",
        F.coalesce(F.sum("_n").over(Window.partitionBy("_path").orderBy("_block")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    out = (raw.join(blocks, ["_path", "_block"])
           .select("source", (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
                   "line", F.col("_path").alias("path")))
    return out if keep_path else out.drop("path")
