"""A versioned result folder with a ledger of applied input files.

Layout under ``root``: ``data/v=<n>/`` holds version ``n`` of the result and
``ledger/`` is a parquet table of ``(version, file)`` rows, one per input
file folded into that version. A version becomes current only once its
ledger rows are written, so a run that stops halfway leaves the previous
version current and a rerun rewrites the unfinished one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.files import path_exists


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/ledger"


def data_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/data/v={version}"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """``(version, file)`` rows of every committed version (empty if none)."""
    path = ledger_path(root)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "version long, file string")
    return spark.read.parquet(path)


def current_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version, or None for an empty store."""
    row = ledger(spark, root).agg(F.max("version").alias("v")).collect()[0]
    return row.v


def commit(spark: SparkSession, root: str, version: int, files: Iterable[str] | DataFrame) -> None:
    """Record ``files`` as folded into ``version``, making it current."""
    if isinstance(files, DataFrame):
        rows = files.select(F.lit(version).cast("long").alias("version"), F.col("file")).distinct()
    else:
        rows = spark.createDataFrame([(version, f) for f in files] or [(version, None)],
                                     "version long, file string")
    rows.write.mode("append").parquet(ledger_path(root))
