"""File-system checks done through the session's Hadoop configuration.

Listing and existence checks are driver-side metadata calls on the path's
file system (local, HDFS, object stores), never reads of the data.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` (a file or folder, no glob) exists."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def replace_folder(spark: SparkSession, fresh: str, dest: str) -> None:
    """Put the finished folder ``fresh`` in the place of ``dest``.

    An earlier ``dest`` stays beside it as ``<dest>.before-<id>``; nothing is removed.
    """
    fs, target = _fs_path(spark, dest.rstrip("/"))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, path(f"{dest.rstrip('/')}.before-{uuid.uuid4().hex}")):
        raise OSError(f"cannot move the earlier output {dest}")
    if not fs.rename(path(fresh), target):
        raise OSError(f"cannot move {fresh} to {dest}")


def replace_table(df: DataFrame, dest: str) -> DataFrame:
    """Write ``df`` as parquet beside ``dest``, put it in its place once it is complete, and return it as written."""
    fresh = f"{dest.rstrip('/')}.new-{uuid.uuid4().hex}"
    df.write.parquet(fresh)
    replace_folder(df.sparkSession, fresh, dest)
    return df.sparkSession.read.parquet(dest)


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The given paths that exist, in their given order."""
    return [p for p in paths if path_exists(spark, p)]


def files_fingerprint(*tables: DataFrame) -> str:
    """A text that changes with the path, size or time of any file behind these scans."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file")
    files = reduce(DataFrame.union, [t.select(file) for t in tables]).distinct()
    return format((files.agg(F.bit_xor("file")).first()[0] or 0) % (1 << 64), "016x")


def list_files(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Full paths of the files directly in ``folder`` whose names start with ``prefix``."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and name.startswith(prefix):
            out.append(status.getPath().toString())
    return sorted(out)


def committed_versions(spark: SparkSession, folder: str, prefix: str = "v=") -> list[int]:
    """Numbers ``n`` of the subfolders ``<prefix><n>`` of ``folder`` that hold a
    ``_SUCCESS`` marker (fully written), ascending."""
    fs, hpath = _fs_path(spark, folder)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(prefix):]))
    return sorted(out)
