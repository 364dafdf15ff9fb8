"""Activity grouped into sessions by the time that passes between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SortedGroups

GAP = "6 hours"


def user_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """``(user_id, started_at, ended_at, events)`` for each session in ``events (event_id, user_id, ts)``.

    A row starts a session if it is ``gap`` or more after the user's row before it.
    ``events`` counts distinct ids. Rows without a user or time belong to no
    session. Sorted rows carry the last time along, so a user with most of all
    rows is spread over many tasks.
    """
    rows = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", F.col("ts").cast("timestamp").alias("ts"), "event_id").distinct()
    groups = SortedGroups(rows, ["user_id"], ["ts", "event_id"])
    known = groups.before(groups.rows, "ts", "_last")
    starts = F.when(F.col("_last").isNull() | (F.col("ts") >= F.col("_last") + F.expr(f"INTERVAL {gap}")), F.col("ts"))
    session = groups.before(known.withColumn("_start", starts), "_start", "_open").withColumn("started_at", F.coalesce("_start", "_open"))
    ids = session.groupBy("user_id", "started_at", "event_id").agg(F.max("ts").alias("ts"))
    return ids.groupBy("user_id", "started_at").agg(F.max("ts").alias("ended_at"), F.count("event_id").alias("events"))


# Reference SQL (DuckDB dialect) for sessions with a gap of six hours.
USER_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 6 HOURS, true) AS starts FROM e),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, starts DESC, event_id ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(DISTINCT event_id) AS events FROM n GROUP BY user_id, session
"""
