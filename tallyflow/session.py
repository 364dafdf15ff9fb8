"""Session helpers: building a session and locating shared scratch storage.

Iterative operators cut their lineage with reliable checkpoints, and jobs
that need scratch space keep it beside those checkpoints, under the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tallyflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators rely on.

    Adaptive execution coalesces small shuffles, splits skewed join
    partitions and turns joins whose measured side is small into broadcast
    joins; the session time zone is UTC because all timestamps are instants.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` from the session; raises if neither the
    setting nor the SparkContext names one, because a machine-local default
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if current is None:
        if not configured:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder "
                "shared by all executors")
        sc.setCheckpointDir(configured)
    return (configured or current).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tallyflow-work/{name}-{uuid.uuid4().hex}"
