"""Text sinks: tab-separated counts, ranked word reports and compaction.

Every sink writes plain text lines (no quoting, escaping or header), so the
files read back byte for byte. Count and report sinks write a new folder and
then put it in the place of their destination, so a failure leaves the earlier
output where it is. After a success that output stays beside the new one, as
``<destination>.before-<id>``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.session import checkpoint_root
from tallyflow.sources.files import replace_folder
from tallyflow.sources.lines import read_lines
from tallyflow.sources.records import parse_counts


def counts_text(counts: DataFrame) -> DataFrame:
    """``user_id TAB reg_date TAB trans_count``, a NULL date written ``null``."""
    return counts.select(F.concat_ws("\t", F.col("user_id"), F.coalesce(F.col("reg_date"), F.lit("null")),
                                     F.col("trans_count").cast("string")).alias("value"),
                         "user_id")


def _replace_text(lines: DataFrame, dest: str) -> None:
    fresh = f"{dest.rstrip('/')}.new-{uuid.uuid4().hex}"
    lines.select("value").write.text(fresh)
    replace_folder(lines.sparkSession, fresh, dest)


def write_counts(counts: DataFrame, dest: str, num_files: int | None = None) -> None:
    """Replace ``dest`` with tab-separated counts, sorted by ``user_id`` in each file.

    With ``num_files`` the rows are range-partitioned by ``user_id`` into that
    many files, so the files are also in key order; otherwise each existing
    partition is sorted where it is (no extra shuffle).
    """
    lines = counts_text(counts)
    if num_files:
        lines = lines.repartitionByRange(num_files, "user_id")
    _replace_text(lines.sortWithinPartitions("user_id"), dest)


def read_counts(spark: SparkSession, glob: str) -> DataFrame:
    """Stored counts back as ``(user_id, reg_date, trans_count)``; blank lines skipped."""
    lines = spark.read.text(glob).select(F.col("value").alias("line"))
    return parse_counts(lines)


def read_counts_files(spark: SparkSession, dest: str) -> DataFrame:
    """Stored counts with the name of the file each came from: ``(file, ...)``."""
    lines = spark.read.text(f"{dest.rstrip('/')}/part-*").select(
        F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))
    return parse_counts(lines, keep=("file",))


def write_word_report(top: DataFrame, dest: str) -> None:
    """Replace ``dest`` with one file of ``word:count`` lines in rank order."""
    lines = (top.select("rank", F.concat(F.col("word"), F.lit(":"), F.col("count").cast("string")).alias("value"))
             .repartition(1).sortWithinPartitions("rank"))
    _replace_text(lines, dest)


def compact_files(spark: SparkSession, paths: Sequence[str], dest: str, num_files: int = 4, line_sep: str | None = "\n") -> DataFrame:
    """Merge many small text files into ``num_files`` files at ``dest``.

    Files are taken in ascending name order and lines in file order; every
    line is written once, byte for byte (lines split on LF only, so a CR
    stays part of its line), and the output files in name order
    concatenate to that sequence. Returns ``(seq, file, line_no, line)``:
    ``seq`` is the line's 1-based place in the output, ``file`` and
    ``line_no`` its source. Without ``line_sep``, lines also end at CR and CRLF, which become LF.
    """
    checkpoint_root(spark)
    lines = read_lines(spark, paths, keep_path=True, line_sep=line_sep)
    per_file = lines.groupBy("source", "path").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_file.select(
        "source", "path",
        F.coalesce(F.sum("_n").over(Window.orderBy("source", "path")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    ordered = (lines.join(offsets, ["source", "path"])
               .select((F.col("_before") + F.col("line_no")).alias("seq"),
                       F.col("source").alias("file"), "line_no", "line")
               .checkpoint(eager=True))
    (ordered.repartitionByRange(num_files, "seq").sortWithinPartitions("seq")
     .select(F.col("line").alias("value")).write.mode("overwrite").text(dest))
    return ordered


def write_partials(partials: DataFrame, dest: str) -> None:
    """Replace ``dest`` with stage-one partials as text lines
    ``user_id TAB salt TAB reg_date TAB trans_count`` (NULL date as ``null``)."""
    lines = partials.select(F.concat_ws(
        "\t", F.col("user_id"), F.col("salt").cast("string"),
        F.coalesce(F.col("reg_date"), F.lit("null")), F.col("trans_count").cast("string")).alias("value"))
    _replace_text(lines, dest)


def read_partials(spark: SparkSession, dest: str) -> DataFrame:
    """Stage-one partials back as ``(user_id, salt, reg_date, trans_count)``.

    Fields are taken from the right, so a user id containing a tab reads
    back whole.
    """
    lines = spark.read.text(f"{dest.rstrip('/')}/part-*").where(F.col("value") != "")
    fields = F.split(F.col("value"), "\t", -1)
    n = F.size(fields)
    return lines.select(F.array_join(F.slice(fields, F.lit(1), n - 3), "\t").alias("user_id"),
                        F.element_at(fields, -3).cast("int").alias("salt"),
                        F.when(F.element_at(fields, -2) == "null", F.lit(None).cast("string"))
                        .otherwise(F.element_at(fields, -2)).alias("reg_date"),
                        F.element_at(fields, -1).cast("long").alias("trans_count"))
