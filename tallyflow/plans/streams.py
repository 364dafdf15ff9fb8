"""Streaming queries over the tables of a data folder.

Each query reads its table as a stream, runs until everything available is
consumed, and returns the maintained result table. Checkpoints and outputs
go to fresh folders under the shared checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import feed as feed_ops
from tallyflow.operators import sessions
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path
from tallyflow.streaming import counts, feed, paths
from tallyflow.streaming.keyed import maintain_by_key
from tallyflow.streaming.runner import stream_table


def _work(spark: SparkSession, name: str, work: str | None) -> str:
    return (work or scratch_path(spark, name)).rstrip("/")


def streaming_trade_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running trade counts per user from ``trade_lines`` read as a stream."""
    work = _work(spark, "stream-trades", work)
    lines = stream_table(spark, f"{data_dir}/trade_lines.parquet")
    return counts.maintain_table(spark, counts.trade_counts_stream(lines), f"{work}/counts", f"{work}/checkpoint")


def streaming_word_counts(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Running corpus token counts from ``word_lines`` read as a stream."""
    work = _work(spark, "stream-words", work)
    lines = stream_table(spark, f"{data_dir}/word_lines.parquet")
    return counts.maintain_table(spark, counts.word_counts_stream(lines), f"{work}/counts", f"{work}/checkpoint")


def streaming_top_words(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The top-100 tokens kept current while ``word_lines`` streams in."""
    work = _work(spark, "stream-top-words", work)
    lines = stream_table(spark, f"{data_dir}/word_lines.parquet")
    return counts.maintain_top_words(spark, lines, f"{work}/out", f"{work}/checkpoint")


def _watch(spark: SparkSession, data_dir: str, work: str | None) -> str:
    work = _work(spark, "stream-paths", work)
    log = stream_table(spark, f"{data_dir}/path_log.parquet")
    paths.run_path_watch(spark, log, f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


def streaming_value_changes(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Data-watch events from ``path_log`` read as a stream."""
    return paths.read_events(spark, _watch(spark, data_dir, work), "value_changes")


def streaming_child_events(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Children-watch events from ``path_log`` read as a stream."""
    return paths.read_events(spark, _watch(spark, data_dir, work), "child_events")


def path_watch_job(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Whole watch job: stream the log, write both event feeds and the path snapshot.

    The snapshot table is written to ``work/out/snapshot`` and returned.
    """
    out = _watch(spark, data_dir, work)
    paths.snapshot(spark, out).write.mode("overwrite").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def streaming_recent_feeds(spark: SparkSession, data_dir: str, work: str | None = None,
                           n: int = 10) -> DataFrame:
    """Every user's feed kept current while ``messages`` streams in."""
    work = _work(spark, "stream-feeds", work)
    sources = feed_ops.feed_sources(table(spark, data_dir, "accounts"), table(spark, data_dir, "follows"))
    messages = stream_table(spark, f"{data_dir}/messages.parquet")
    return feed.maintain_feeds(spark, messages, sources, f"{work}/out", f"{work}/checkpoint", n)


def streaming_user_sessions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each user's sessions kept current while ``events`` streams in, late and out of order."""
    work = _work(spark, "stream-sessions", work)
    events = stream_table(spark, f"{data_dir}/events.parquet").select("event_id", "user_id", F.col("ts").cast("timestamp").alias("ts"))
    return (maintain_by_key(spark, events, "user_id", sessions.user_sessions, f"{work}/out", f"{work}/checkpoint")
            .select("user_id", "started_at", "ended_at", "events"))


def streaming_post_reactions(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each follow or unfollow request with the author's latest post of the week before, while both stream in."""
    work = _work(spark, "stream-reactions", work)
    posts = stream_table(spark, f"{data_dir}/messages.parquet").select(
        F.col("user_id").alias("author_id"), F.col("created_at").alias("at"), "message_id", F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast("string").alias("op"))
    requests = stream_table(spark, f"{data_dir}/follow_requests.parquet").select(
        F.col("followee_id").alias("author_id"), F.col("requested_at").alias("at"), F.lit(None).cast("long").alias("message_id"), "request_id", "op")
    found = maintain_by_key(spark, posts.union(requests), "author_id", feed_ops.post_reactions, f"{work}/out", f"{work}/checkpoint")
    return found.select("request_id", "op", "author_id", "message_id", "posted_at")


# Reference SQL (DuckDB dialect): the latest post of the week before each request.
POST_REACTIONS_SQL = """
SELECT request_id, op, followee_id AS author_id, arg_max(message_id, (created_at, message_id)) AS message_id, max(created_at) AS posted_at
FROM follow_requests LEFT JOIN messages
  ON user_id = followee_id AND created_at <= requested_at AND created_at >= requested_at - INTERVAL 168 HOURS
GROUP BY request_id, op, followee_id
"""
