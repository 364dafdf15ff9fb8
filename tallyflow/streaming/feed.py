"""Keeping every user's newest-n feed current while messages stream in.

Per micro-batch only the authors with new messages change: their newest-n
lists are recomputed from the stored lists plus the new rows, and only the
viewers who follow them get new feeds. Both tables are versioned by
micro-batch (``v=<batch_id>``) and each version is built from the newest
fully written one before it, so a replayed micro-batch rebuilds the same
version instead of applying its messages twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import feed as ops
from tallyflow.sources.files import committed_versions
from tallyflow.streaming.runner import run_available

NEWEST_SCHEMA = "author_id bigint, rank int, message_id bigint, created_at timestamp"
FEED_SCHEMA = "viewer_id bigint, rank int, message_id bigint, author_id bigint, created_at timestamp"


def _latest(spark: SparkSession, folder: str, below: int | None, schema: str) -> DataFrame:
    versions = [v for v in committed_versions(spark, folder) if below is None or v < below]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{folder}/v={versions[-1]}")


def apply_messages(spark: SparkSession, batch: DataFrame, batch_id: int, sources: DataFrame, out: str,
                   n: int = 10) -> None:
    """Fold one micro-batch of messages into the stored per-author lists and feeds."""
    incoming = batch.where(F.col("user_id").isNotNull()).select("message_id", "user_id", "created_at")
    incoming = incoming.checkpoint(eager=True)
    touched = incoming.select(F.col("user_id").alias("author_id")).distinct()
    newest_prev = _latest(spark, f"{out}/newest", batch_id, NEWEST_SCHEMA)
    candidates = (newest_prev.join(touched, "author_id", "left_semi")
                  .select("message_id", F.col("author_id").alias("user_id"), "created_at")
                  .unionByName(incoming))
    newest = (newest_prev.join(touched, "author_id", "left_anti")
              .unionByName(ops.newest_per_author(candidates, n).select("author_id", F.col("rank").cast("int"),
                                                                       "message_id", "created_at")))
    newest.write.mode("overwrite").parquet(f"{out}/newest/v={batch_id}")
    newest = spark.read.parquet(f"{out}/newest/v={batch_id}")
    viewers = sources.join(touched, "author_id", "left_semi").select("viewer_id").distinct()
    fresh = ops.recent_feeds(sources.join(viewers, "viewer_id", "left_semi"), newest, n)
    feeds_prev = _latest(spark, f"{out}/feeds", batch_id, FEED_SCHEMA)
    feeds = feeds_prev.join(viewers, "viewer_id", "left_anti").unionByName(fresh)
    feeds.write.mode("overwrite").parquet(f"{out}/feeds/v={batch_id}")


def maintain_feeds(spark: SparkSession, messages: DataFrame, sources: DataFrame, out: str, checkpoint: str,
                   n: int = 10) -> DataFrame:
    """Run the messages stream and return the newest feed table."""
    out = out.rstrip("/")
    sources = sources.checkpoint(eager=True)
    run_available(messages, checkpoint, lambda df, bid: apply_messages(spark, df, bid, sources, out, n))
    return _latest(spark, f"{out}/feeds", None, FEED_SCHEMA)
