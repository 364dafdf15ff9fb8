"""Feed queries and the refresh job over ``accounts``, ``messages``,
``follows`` and ``follow_requests``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import feed as ops
from tallyflow.operators import influence, words
from tallyflow.plans.tables import table
from tallyflow.session import scratch_path
from tallyflow.sources.files import path_exists, replace_table

FEED_SIZE = 10
FEATURED_VIEWER = 7


def _sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.feed_sources(table(spark, data_dir, "accounts"), table(spark, data_dir, "follows"))


def feed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every viewer's authors: itself (for accounts) and its followees."""
    return _sources(spark, data_dir)


def _updated_follows(spark: SparkSession, data_dir: str, out: str | None,
                     update: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Write the follows table that ``update`` makes from the stored one and the requests; return it as written."""
    out = out or scratch_path(spark, "follows")
    update(table(spark, data_dir, "follows"), table(spark, data_dir, "follow_requests")).write.parquet(out)
    return spark.read.parquet(out)


def follow(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the batch's follow requests and write the updated follows table to the new folder ``out``."""
    return _updated_follows(spark, data_dir, out, ops.follow)


def unfollow(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply the batch's unfollow requests and write the updated follows table to the new folder ``out``."""
    return _updated_follows(spark, data_dir, out, ops.unfollow)


def apply_follow_requests(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Merge the whole request batch in order and write the updated follows table to the new folder ``out``."""
    return _updated_follows(spark, data_dir, out, ops.apply_follow_requests)


def recent_feeds(spark: SparkSession, data_dir: str, n: int = FEED_SIZE) -> DataFrame:
    """Every viewer's newest ``n`` messages."""
    newest = ops.newest_per_author(table(spark, data_dir, "messages"), n)
    return ops.recent_feeds(_sources(spark, data_dir), newest, n)


def recent_feed(spark: SparkSession, data_dir: str, viewer_id: int = FEATURED_VIEWER,
                n: int = FEED_SIZE) -> DataFrame:
    """One viewer's newest ``n`` messages."""
    return ops.recent_feed(_sources(spark, data_dir), table(spark, data_dir, "messages"), viewer_id, n)


def recent_by_author(spark: SparkSession, data_dir: str, n: int = FEED_SIZE) -> DataFrame:
    """Each viewer's authors' newest ``n`` messages each."""
    newest = ops.newest_per_author(table(spark, data_dir, "messages"), n)
    return ops.recent_by_author(_sources(spark, data_dir), newest)


def follow_suggestions(spark: SparkSession, data_dir: str, n: int = FEED_SIZE) -> DataFrame:
    """For every user, the ``n`` accounts to follow next."""
    return ops.follow_suggestions(table(spark, data_dir, "accounts"), table(spark, data_dir, "follows"), n)


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's followers and influence in the follow graph."""
    return influence.author_influence(table(spark, data_dir, "accounts"), table(spark, data_dir, "follows"))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every week, the words in posts whose use by different authors rose most."""
    return words.trending_words(table(spark, data_dir, "messages").dropDuplicates(["message_id"]))


def post_messages(spark: SparkSession, store: str, batch: DataFrame) -> DataFrame:
    """Append a batch of posts to the parquet message store at ``store``.

    Only message ids not yet stored are appended, once each, so replaying a
    batch or rerunning after a failure adds nothing twice. Returns the store.
    """
    if path_exists(spark, f"{store.rstrip('/')}/_SUCCESS") or path_exists(spark, store):
        stored = spark.read.parquet(store)
        fresh = ops.new_posts(stored, batch).checkpoint(eager=True)
    else:
        fresh = ops.new_posts(batch.limit(0), batch)
    fresh.write.mode("append").parquet(store)
    return spark.read.parquet(store)


def post_reach_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """How many followers each post's author had, and how many came and went until the next post.

    The reach table replaces ``dest`` once it is complete and is returned as written.
    """
    changes = ops.follower_changes(table(spark, data_dir, "follows"), table(spark, data_dir, "follow_requests"))
    return replace_table(ops.post_reach(table(spark, data_dir, "messages"), changes), dest or scratch_path(spark, "post-reach"))


def new_posts_job(spark: SparkSession, data_dir: str, store: str, batch: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """Store a batch of posts, refresh the feeds, and tell what each viewer's feed gains and loses.

    ``store/messages`` gets the new posts, each once; ``store/feeds`` holds the
    feeds last written, or is made from the stored posts first. The new feeds
    take its place once they are complete. A run that stops before that leaves
    the old feeds, so that a rerun still reports every change; a rerun after it
    changes nothing and returns no rows.

    Returns ``(viewer_id, message_id, change, rank, author_id)``, where ``change``
    is ``entered`` or ``left`` and ``rank`` is the one in the feed that has the message.
    """
    messages, feeds = (f"{store.rstrip('/')}/{name}" for name in ("messages", "feeds"))
    sources = _sources(spark, data_dir)

    def current_feeds() -> DataFrame:
        return ops.recent_feeds(sources, ops.newest_per_author(spark.read.parquet(messages), n), n)

    if not path_exists(spark, messages):
        batch.limit(0).write.parquet(messages)
    if not path_exists(spark, feeds):
        current_feeds().write.parquet(feeds)
    post_messages(spark, messages, batch)
    fresh = current_feeds().checkpoint()
    changes = ops.feed_changes(spark.read.parquet(feeds), fresh).checkpoint()
    if not changes.isEmpty():
        replace_table(fresh, feeds)
    return changes


def feed_refresh_job(spark: SparkSession, data_dir: str, out: str | None = None,
                     n: int = FEED_SIZE) -> DataFrame:
    """Whole feed job: merge the request batch, rebuild every feed, write both.

    Edges come from :func:`tallyflow.operators.feed.apply_follow_requests`;
    viewers are all accounts and all followers, each seeing itself and its
    followees. The updated edges and the feed table replace ``out/follows``
    and ``out/feeds``; the same inputs always give the same tables.
    Returns the feed as written.
    """
    out = (out or scratch_path(spark, "feed-refresh")).rstrip("/")
    edges = ops.apply_follow_requests(table(spark, data_dir, "follows"),
                                      table(spark, data_dir, "follow_requests"))
    edges.write.mode("overwrite").parquet(f"{out}/follows")
    edges = spark.read.parquet(f"{out}/follows")
    viewers = (table(spark, data_dir, "accounts").select(F.col("user_id").alias("viewer_id"))
               .unionByName(edges.select(F.col("follower_id").alias("viewer_id"))))
    sources = ops.sources_with_self(viewers, edges)
    newest = ops.newest_per_author(table(spark, data_dir, "messages"), n)
    feeds = ops.recent_feeds(sources, newest, n)
    feeds.write.mode("overwrite").parquet(f"{out}/feeds")
    return spark.read.parquet(f"{out}/feeds")


# Reference SQL (DuckDB dialect) for the feed queries.
FEED_SOURCES_SQL = """
SELECT user_id AS viewer_id, user_id AS author_id FROM accounts
UNION SELECT follower_id, followee_id FROM follows
"""

_DISTINCT_MESSAGES = """
m AS (SELECT DISTINCT message_id, user_id, created_at FROM messages WHERE user_id IS NOT NULL)
"""

RECENT_FEEDS_SQL = "WITH src AS (" + FEED_SOURCES_SQL + "), " + _DISTINCT_MESSAGES + """
, r AS (
  SELECT s.viewer_id, CAST(row_number() OVER (PARTITION BY s.viewer_id
                                              ORDER BY m.created_at DESC, m.message_id DESC) AS INTEGER) AS rank,
         m.message_id, m.user_id AS author_id, m.created_at
  FROM src s JOIN m ON m.user_id = s.author_id
)
SELECT * FROM r WHERE rank <= 10
"""

RECENT_FEED_SQL = "SELECT * FROM (" + RECENT_FEEDS_SQL + ") WHERE viewer_id = 7"

RECENT_BY_AUTHOR_SQL = "WITH src AS (" + FEED_SOURCES_SQL + "), " + _DISTINCT_MESSAGES + """
, r AS (
  SELECT user_id AS author_id,
         CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, message_id DESC) AS INTEGER) AS rank,
         message_id, created_at
  FROM m
)
SELECT s.viewer_id, r.author_id, r.rank, r.message_id, r.created_at
FROM src s JOIN r ON r.author_id = s.author_id WHERE r.rank <= 10
"""

FOLLOW_SQL = """
SELECT follow_id, follower_id, followee_id, followed_at FROM follows
UNION ALL
SELECT arg_min(request_id, (requested_at, request_id)), follower_id, followee_id, min(requested_at)
FROM follow_requests r
WHERE op = 'follow'
  AND NOT EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = r.follower_id AND f.followee_id = r.followee_id)
GROUP BY follower_id, followee_id
"""

UNFOLLOW_SQL = """
SELECT follow_id, follower_id, followee_id, followed_at FROM follows f
WHERE NOT EXISTS (SELECT 1 FROM follow_requests r WHERE r.op = 'unfollow'
                  AND r.follower_id = f.follower_id AND r.followee_id = f.followee_id)
"""

APPLY_FOLLOW_REQUESTS_SQL = """
WITH e AS (
  SELECT follower_id, followee_id, 0 AS phase, followed_at AS t, follow_id AS id, true AS is_follow FROM follows
  UNION ALL
  SELECT follower_id, followee_id, 1, requested_at, request_id, op = 'follow' FROM follow_requests
), o AS (
  SELECT *, row_number() OVER (PARTITION BY follower_id, followee_id ORDER BY phase, t, id) AS k FROM e
), s AS (
  SELECT follower_id, followee_id, max(k) FILTER (WHERE NOT is_follow) AS last_unf FROM o
  GROUP BY follower_id, followee_id
)
SELECT arg_min(o.id, o.k) AS follow_id, o.follower_id, o.followee_id, arg_min(o.t, o.k) AS followed_at
FROM o JOIN s USING (follower_id, followee_id)
WHERE o.is_follow AND (s.last_unf IS NULL OR o.k > s.last_unf)
GROUP BY o.follower_id, o.followee_id
"""

FEED_REFRESH_SQL = "WITH edges AS (" + APPLY_FOLLOW_REQUESTS_SQL + """
), viewers AS (SELECT user_id AS v FROM accounts UNION SELECT follower_id FROM edges),
src AS (SELECT v AS viewer_id, v AS author_id FROM viewers UNION SELECT follower_id, followee_id FROM edges),
""" + _DISTINCT_MESSAGES + """
, r AS (
  SELECT s.viewer_id, CAST(row_number() OVER (PARTITION BY s.viewer_id
                                              ORDER BY m.created_at DESC, m.message_id DESC) AS INTEGER) AS rank,
         m.message_id, m.user_id AS author_id, m.created_at
  FROM src s JOIN m ON m.user_id = s.author_id
)
SELECT * FROM r WHERE rank <= 10
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH e AS (SELECT DISTINCT follower_id AS f, followee_id AS t FROM follows WHERE follower_id <> followee_id),
c AS (SELECT a.f AS user_id, b.t AS suggested_id, count(*) AS via FROM e a JOIN e b ON b.f = a.t
      WHERE a.f <> b.t AND b.t IN (SELECT user_id FROM accounts) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY via DESC, suggested_id) AS INTEGER) AS rank,
       suggested_id, via
FROM c WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.f = c.user_id AND e.t = c.suggested_id)
QUALIFY rank <= 10
"""

POST_REACH_SQL = """
WITH events AS (
  SELECT follower_id, followee_id, followed_at AS moment, 0 AS source, follow_id AS id, 'follow' AS op FROM follows UNION ALL
  SELECT follower_id, followee_id, requested_at, 1, request_id, op FROM follow_requests),
turns AS (SELECT *, lag(op, 1, 'unfollow') OVER (PARTITION BY follower_id, followee_id ORDER BY moment, source, id) AS before
          FROM events WHERE follower_id <> followee_id),
changes AS (SELECT followee_id AS user_id, moment, CASE op WHEN 'follow' THEN 1 ELSE -1 END AS change FROM turns WHERE op <> before),
posts AS (SELECT DISTINCT message_id, user_id, created_at FROM messages WHERE user_id IS NOT NULL),
spans AS (SELECT *, lead(created_at) OVER (PARTITION BY user_id ORDER BY created_at, message_id) AS until FROM posts)
SELECT message_id, user_id AS author_id, created_at, CAST(coalesce(sum(change) FILTER (moment < created_at), 0) AS BIGINT) AS followers,
       count(*) FILTER (change = 1 AND moment >= created_at AND (until IS NULL OR moment < until)) AS gained,
       count(*) FILTER (change = -1 AND moment >= created_at AND (until IS NULL OR moment < until)) AS lost
FROM spans LEFT JOIN changes USING (user_id) GROUP BY message_id, user_id, created_at, until
"""

TRENDING_WORDS_SQL = r"""
WITH p AS (SELECT DISTINCT message_id, user_id, content, CAST(date_trunc('week', created_at) AS DATE) AS week_start FROM messages),
w AS (SELECT DISTINCT week_start, user_id,
             unnest(string_split_regex(content, '[\x09-\x0D\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word
      FROM p WHERE user_id IS NOT NULL),
c AS (SELECT week_start, word, count(*) AS authors FROM w WHERE word <> '' GROUP BY ALL),
r AS (SELECT c.*, c.authors - coalesce(b.authors, 0) AS rise FROM c LEFT JOIN c b ON b.word = c.word AND b.week_start + 7 = c.week_start)
SELECT week_start, CAST(row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, authors DESC, word) AS INTEGER) AS rank, word, authors, rise
FROM r WHERE rise > 0 QUALIFY rank <= 10
"""
