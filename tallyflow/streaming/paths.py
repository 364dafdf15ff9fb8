"""Watch events over a streamed path write log, with per-path state.

Every micro-batch is handled by the same distributed operators as the batch
feeds (:mod:`tallyflow.operators.paths`), so a hot path that takes a large
share of the writes is spread over many tasks rather than handed to one
state-function call:

1. the path state left by earlier micro-batches is the newest row per path
   under ``out/path_changes`` with a smaller batch id;
2. writes at or below their path's ``last_seq`` are dropped as replays, and
   a write repeated inside the micro-batch counts once;
3. each touched path's state enters as a seed write, so every write sees
   its previous one across micro-batch borders;
4. value and child events follow from the previous write, and the new state
   of the touched paths from partial aggregations.

``foreachBatch`` writes everything of micro-batch ``b`` to
``.../batch_id=b`` with overwrite and reads only batch ids below ``b``, so a
replayed micro-batch recomputes and replaces its own output exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.paths import (STATE_COLUMNS, advance_state, child_change_events, unapplied_writes,
                                       value_events, with_prior_writes)
from tallyflow.sources.files import path_exists
from tallyflow.streaming.runner import run_available

CHANGE_SCHEMA = ("path string, last_seq long, exists boolean, data string, created_seq long, modified_seq long, "
                 "version long, modified_ts timestamp, batch_id int")


def state_before(spark: SparkSession, out: str, batch_id: int) -> DataFrame | None:
    """Each path's state after the micro-batches before ``batch_id``, or None before the first."""
    folder = f"{out.rstrip('/')}/path_changes"
    if not path_exists(spark, folder):
        return None
    # The schema is given, so a folder holding only the leftovers of an
    # interrupted first micro-batch reads as empty instead of failing.
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(folder).where(F.col("batch_id") < F.lit(batch_id))
    newest = changes.groupBy("path").agg(
        F.max_by(F.struct(*STATE_COLUMNS[1:]), "batch_id").alias("_s"))
    return newest.select("path", *[F.col(f"_s.{c}").alias(c) for c in STATE_COLUMNS[1:]])


def apply_micro_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the events and state changes of one micro-batch of the log."""
    out = out.rstrip("/")
    state = state_before(spark, out, batch_id)
    fresh = batch.select("seq", "path", "op", "data", "ts").dropDuplicates(["path", "seq"])
    writes = unapplied_writes(fresh, state).checkpoint(eager=True)
    prev = with_prior_writes(writes, state)
    value_events(prev).write.mode("overwrite").parquet(f"{out}/value_changes/batch_id={batch_id}")
    child_change_events(prev).write.mode("overwrite").parquet(f"{out}/child_events/batch_id={batch_id}")
    advance_state(writes, state).write.mode("overwrite").parquet(f"{out}/path_changes/batch_id={batch_id}")


def run_path_watch(spark: SparkSession, log: DataFrame, out: str, checkpoint: str) -> None:
    """Drive the watch stream over a streamed log ``(seq, path, op, data, ts)``.

    Events land under ``out/value_changes`` and ``out/child_events``, path
    states under ``out/path_changes``, all partitioned by micro-batch.
    """
    run_available(log.select("seq", "path", "op", "data", "ts"), checkpoint,
                  lambda batch, batch_id: apply_micro_batch(spark, batch, batch_id, out))


def read_events(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """All ``value_changes`` or ``child_events`` written so far."""
    return spark.read.parquet(f"{out.rstrip('/')}/{kind}").drop("batch_id")


def snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The path tree from the newest state of every path:
    ``(path, data, created_seq, modified_seq, version, modified_ts)``."""
    newest = state_before(spark, out, 1 << 62)
    return (newest.where(F.col("exists"))
            .select("path", "data", "created_seq", "modified_seq", "version", "modified_ts"))
