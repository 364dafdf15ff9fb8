"""Microblog feeds: posting, following, and every user's newest messages.

"Newest" means ``created_at`` descending, then ``message_id`` descending.
Rows repeating a ``message_id`` are copies and count once; messages without
an author appear in no feed.

Fan-out is bounded before the join: a message outside its author's newest
``n`` cannot be in anyone's newest ``n``, so each author is cut to ``n``
messages first (a window limit that Spark applies on both sides of the
shuffle, so a prolific author never reaches one task whole), and the join
with the follow graph produces at most ``n`` rows per follow edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SortedGroups, dealt_out

PAIR = ["follower_id", "followee_id"]
EDGE_COLUMNS = ["follow_id", "follower_id", "followee_id", "followed_at"]


def _newest_first(*extra: str) -> list[Column]:
    return [F.desc("created_at"), F.desc("message_id"), *extra]


def new_posts(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append: one per ``message_id`` not yet stored."""
    return (batch.dropDuplicates(["message_id"])
            .join(stored.select("message_id"), "message_id", "left_anti")
            .select("message_id", "user_id", "content", "created_at"))


def follow(follows: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an edge for every requested pair not already followed.

    ``requests`` rows with ``op = 'follow'``; the new edge takes id and time
    from the pair's earliest request (``requested_at``, then ``request_id``).
    Stored rows, repeats included, are kept unchanged.
    """
    earliest = (requests.where(F.col("op") == "follow")
                .groupBy(*PAIR)
                .agg(F.min(F.struct("requested_at", "request_id")).alias("_first")))
    new = (earliest.join(follows.select(*PAIR), PAIR, "left_anti")
           .select(F.col("_first.request_id").alias("follow_id"), *PAIR,
                   F.col("_first.requested_at").alias("followed_at")))
    return follows.select(*EDGE_COLUMNS).unionByName(new)


def unfollow(follows: DataFrame, requests: DataFrame) -> DataFrame:
    """Delete every stored edge whose pair a ``op = 'unfollow'`` request names."""
    named = requests.where(F.col("op") == "unfollow").select(*PAIR)
    return follows.select(*EDGE_COLUMNS).join(named, PAIR, "left_anti").select(*EDGE_COLUMNS)


def apply_follow_requests(follows: DataFrame, requests: DataFrame) -> DataFrame:
    """Merge a mixed batch of follow and unfollow requests, in request order.

    Per pair the events are its stored rows (each a follow, by
    ``followed_at`` then ``follow_id``) and then its requests (by
    ``requested_at`` then ``request_id``). A pair stays followed when its last
    event is a follow, and keeps the id and time of the first follow after
    its last unfollow. One row per followed pair.

    Events are grouped per pair (a pair's history is short), so this is one
    shuffle by pair followed by in-place aggregation.
    """
    stored = follows.select(*PAIR, F.lit(0).alias("_phase"), F.col("followed_at").alias("_t"),
                            F.col("follow_id").alias("_id"), F.lit(True).alias("_is_follow"))
    asked = requests.select(*PAIR, F.lit(1).alias("_phase"), F.col("requested_at").alias("_t"),
                            F.col("request_id").alias("_id"), (F.col("op") == "follow").alias("_is_follow"))
    events = stored.unionByName(asked).withColumn("_key", F.struct("_phase", "_t", "_id"))
    per_pair = Window.partitionBy(*PAIR)
    marked = events.withColumn(
        "_last_unfollow", F.max(F.when(~F.col("_is_follow"), F.col("_key"))).over(per_pair))
    kept = marked.where(F.col("_is_follow") & (F.col("_last_unfollow").isNull()
                                               | (F.col("_key") > F.col("_last_unfollow"))))
    first = kept.groupBy(*PAIR).agg(F.min("_key").alias("_first"))
    return first.select(F.col("_first._id").alias("follow_id"), *PAIR,
                        F.col("_first._t").alias("followed_at"))


def feed_sources(accounts: DataFrame, follows: DataFrame) -> DataFrame:
    """``(viewer_id, author_id)``: every account itself, and every follow edge, once."""
    own = accounts.select(F.col("user_id").alias("viewer_id"), F.col("user_id").alias("author_id"))
    followed = follows.select(F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("author_id"))
    return own.unionByName(followed).distinct()


def sources_with_self(viewers: DataFrame, follows: DataFrame) -> DataFrame:
    """``(viewer_id, author_id)`` where every viewer sees itself and its followees."""
    own = viewers.select(F.col("viewer_id"), F.col("viewer_id").alias("author_id"))
    followed = follows.select(F.col("follower_id").alias("viewer_id"), F.col("followee_id").alias("author_id"))
    return own.unionByName(followed).distinct()


def newest_per_author(messages: DataFrame, n: int = 10) -> DataFrame:
    """Each author's ``n`` newest distinct messages: ``(author_id, rank, message_id, created_at)``.

    A dense rank keeps copies of a message together, so the window limit
    (applied before and after the shuffle) keeps at most ``n`` distinct
    messages per author and task; copies are then dropped on that small set.
    """
    authored = messages.where(F.col("user_id").isNotNull()).select(
        "message_id", F.col("user_id").alias("author_id"), "created_at")
    by_author = Window.partitionBy("author_id").orderBy(*_newest_first())
    cut = (authored.withColumn("_dr", F.dense_rank().over(by_author)).where(F.col("_dr") <= n)
           .drop("_dr").dropDuplicates(["message_id"]))
    return cut.withColumn("rank", F.row_number().over(by_author)).select(
        "author_id", "rank", "message_id", "created_at")


def recent_feeds(sources: DataFrame, newest: DataFrame, n: int = 10) -> DataFrame:
    """Every viewer's ``n`` newest messages over its authors.

    ``newest`` comes from :func:`newest_per_author` with the same ``n``.
    Returns ``(viewer_id, rank, message_id, author_id, created_at)``; a
    viewer whose authors have no messages gets no row.
    """
    # dealt out before they are sorted: the join makes n rows of one, too many to sort in the task that joins them
    candidates = dealt_out(sources.join(newest.drop("rank"), "author_id"), n * sources.count(), "viewer_id")
    by_viewer = Window.partitionBy("viewer_id").orderBy(*_newest_first())
    return (candidates.withColumn("rank", F.row_number().over(by_viewer)).where(F.col("rank") <= n)
            .select("viewer_id", F.col("rank").cast("int").alias("rank"), "message_id", "author_id",
                    "created_at"))


def feed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(viewer_id, message_id, change, rank, author_id)``: messages that are in one of two versions of the feeds only."""
    sides = [f.select("viewer_id", "message_id", F.struct("rank", "author_id").alias(c)) for f, c in ((old, "_old"), (new, "_new"))]
    only = sides[0].join(sides[1], ["viewer_id", "message_id"], "full").where(F.col("_old").isNull() | F.col("_new").isNull())
    return only.select("viewer_id", "message_id", F.when(F.col("_old").isNull(), "entered").otherwise("left").alias("change"),
                       F.coalesce("_new", "_old").alias("_at")).select("viewer_id", "message_id", "change", "_at.*")


def follower_changes(follows: DataFrame, requests: DataFrame) -> DataFrame:
    """``(author_id, at, change, follower_id)``: each time an account comes to be followed by another (1) or no longer is (-1).

    Stored follows and requests apply in order of time; at equal times stored
    follows come first, then the smaller id. What repeats the present state is no change.
    """
    stored = follows.select(*PAIR, F.col("followed_at").alias("at"), F.lit(0).alias("_source"), F.col("follow_id").alias("_id"), F.lit(1).alias("change"))
    asked = requests.select(*PAIR, F.col("requested_at").alias("at"), F.lit(1).alias("_source"), F.col("request_id").alias("_id"),
                            F.when(F.col("op") == "follow", 1).otherwise(-1).alias("change"))
    in_order = Window.partitionBy(*PAIR).orderBy("at", "_source", "_id")  # a pair's history is short
    events = stored.union(asked).where("follower_id <> followee_id")
    return (events.withColumn("_before", F.lag("change", 1, -1).over(in_order)).where("change <> _before")
            .select(F.col("followee_id").alias("author_id"), "at", "change", "follower_id"))


def post_reach(messages: DataFrame, changes: DataFrame) -> DataFrame:
    """``(message_id, author_id, created_at, followers, gained, lost)`` for each post that has an author.

    ``followers`` counts those just before the post. Each of the ``changes`` from
    :func:`follower_changes` belongs to the author's latest post at or before it. Posts
    and changes of an author are sorted together and the latest post is carried
    along, so an author with most of all followers is spread over many tasks.
    """
    posts = messages.where("user_id IS NOT NULL").select("message_id", "user_id", "created_at").distinct()
    rows = (posts.select(F.col("user_id").alias("author_id"), F.col("created_at").alias("at"), F.lit(0).alias("change"), F.col("message_id").alias("post"),
                         F.lit(None).cast("long").alias("follower_id"))
            .unionByName(changes.select("author_id", "at", "change", "follower_id", F.lit(None).cast("long").alias("post"))))
    # at equal times posts come first
    groups = SortedGroups(rows, ["author_id"], ["at", F.col("post").asc_nulls_last(), "change", "follower_id"])
    reach = groups.before(groups.rows, "change", "followers", total=True)
    since = (groups.before(groups.rows, "post", "message_id").where("change <> 0 AND message_id IS NOT NULL").groupBy("message_id")
             .agg(F.count_if(F.col("change") == 1).alias("gained"), F.count_if(F.col("change") == -1).alias("lost")))
    return (reach.where("post IS NOT NULL").select(F.col("post").alias("message_id"), "author_id", F.col("at").alias("created_at"), "followers")
            .join(since, "message_id", "left")
            .select("message_id", "author_id", "created_at", "followers", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("gained", "lost")]))


def post_reactions(rows: DataFrame, within: str = "7 days") -> DataFrame:
    """``(request_id, op, author_id, message_id, posted_at)``: the author's latest post before each follow or unfollow request.

    ``rows`` holds posts and requests together: ``(author_id, at, message_id, request_id, op)``, with no ``request_id`` for
    a post. A post older than ``within`` does not count; ties go to the larger ``message_id``.
    """
    # at equal times posts come first, so that a request sees them
    groups = SortedGroups(rows, ["author_id"], ["at", F.col("request_id").asc_nulls_first(), "message_id"])
    post = F.when(F.col("request_id").isNull(), F.struct("message_id", "at"))
    seen = groups.before(groups.rows.withColumn("_post", post), "_post", "_last").where("request_id IS NOT NULL")
    recent = F.col("_last.at") + F.expr(f"INTERVAL {within}") >= F.col("at")
    return seen.select("request_id", "op", "author_id", F.when(recent, F.col("_last.message_id")).alias("message_id"),
                       F.when(recent, F.col("_last.at")).alias("posted_at"))


def recent_by_author(sources: DataFrame, newest: DataFrame) -> DataFrame:
    """For every viewer, each of its authors' newest messages with the author's rank."""
    return (sources.join(newest, "author_id")
            .select("viewer_id", "author_id", F.col("rank").cast("int").alias("rank"), "message_id",
                    "created_at"))


def recent_feed(sources: DataFrame, messages: DataFrame, viewer_id: int, n: int = 10) -> DataFrame:
    """One viewer's ``n`` newest messages; the viewer filter reaches the scans first."""
    mine = sources.where(F.col("viewer_id") == F.lit(viewer_id))
    authored = messages.join(mine.select(F.col("author_id").alias("user_id")), "user_id", "left_semi")
    return recent_feeds(mine, newest_per_author(authored, n), n)


def follow_suggestions(accounts: DataFrame, follows: DataFrame, n: int = 10) -> DataFrame:
    """``(user_id, rank, suggested_id, via)``: the ``n`` accounts that most of a user's followees follow.

    ``via`` counts those followees. A user is never its own candidate, nor is
    anyone it follows already; ties go to the smaller id.
    """
    edges = follows.where("follower_id <> followee_id").select(*PAIR).distinct().checkpoint()
    known = edges.join(accounts.select(F.col("user_id").alias("followee_id")), "followee_id", "left_semi")
    seen = edges.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("via_id"))
    found = (seen.join(known.select(F.col("follower_id").alias("via_id"), F.col("followee_id").alias("suggested_id")), "via_id")
             .where("user_id <> suggested_id").select("user_id", "suggested_id", F.lit(1).alias("_via")))
    followed = edges.select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("suggested_id"), F.lit(None).cast("int").alias("_via"))
    ways = (edges.groupBy(F.col("followee_id").alias("id")).agg(F.count("*").alias("_in"))
            .join(edges.groupBy(F.col("follower_id").alias("id")).agg(F.count("*").alias("_out")), "id")
            .agg(F.sum(F.col("_in") * F.col("_out"))).first()[0])
    # there are far more ways over a followee than follows
    new = (dealt_out(found.union(followed), (ways or 0) + edges.count(), "user_id", "suggested_id").groupBy("user_id", "suggested_id")
           .agg(F.count("_via").alias("via"), F.count("*").alias("_rows")).where("via = _rows"))
    best = Window.partitionBy("user_id").orderBy(F.desc("via"), "suggested_id")
    return (new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("user_id", "rank", "suggested_id", "via"))
