"""Feeds: follow-request merging, per-viewer newest messages, posting."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyflow.operators import feed as ops
from tallyflow.plans import feed as plans
from tests.oracle import assert_same

FEED_TABLES = ["accounts", "messages", "follows", "follow_requests"]
ORACLE_CASES = [
    ("feed_sources", plans.FEED_SOURCES_SQL),
    ("recent_feeds", plans.RECENT_FEEDS_SQL),
    ("recent_feed", plans.RECENT_FEED_SQL),
    ("recent_by_author", plans.RECENT_BY_AUTHOR_SQL),
    ("follow_suggestions", plans.FOLLOW_SUGGESTIONS_SQL),
    ("post_reach_job", plans.POST_REACH_SQL),
    ("trending_words", plans.TRENDING_WORDS_SQL),
    ("follow", plans.FOLLOW_SQL),
    ("unfollow", plans.UNFOLLOW_SQL),
    ("apply_follow_requests", plans.APPLY_FOLLOW_REQUESTS_SQL),
    ("feed_refresh_job", plans.FEED_REFRESH_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE_CASES, ids=[c[0] for c in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(plans, name)(spark, data_dir), data_dir, sql, FEED_TABLES)


def _t(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)


@pytest.fixture()
def small_feed(spark):
    # Accounts 1-4; user 2 posts 1-12, user 1 posts 13, user 3 posts 14; 12 and 13 tie in time.
    accounts = spark.createDataFrame([(i, f"u{i}") for i in range(1, 5)], "user_id bigint, user_name string")
    msgs = [(i, 2, "m", _t(i)) for i in range(1, 13)] + [(13, 1, "m", _t(12)), (14, 3, "m", _t(14))]
    msgs.append((5, 2, "m", _t(5)))  # a replayed copy
    messages = spark.createDataFrame(msgs, "message_id bigint, user_id bigint, content string, created_at timestamp")
    follows = spark.createDataFrame([(1, 1, 2, _t(0)), (2, 1, 1, _t(0))],
                                    "follow_id bigint, follower_id bigint, followee_id bigint, followed_at timestamp")
    return accounts, messages, follows


def _feed(sources, messages, viewer):
    rows = ops.recent_feed(sources, messages, viewer).orderBy("rank").collect()
    return [r.message_id for r in rows]


def test_small_feed_orders(small_feed):
    accounts, messages, follows = small_feed
    sources = ops.feed_sources(accounts, follows)
    assert _feed(sources, messages, 1) == [13, 12, 11, 10, 9, 8, 7, 6, 5, 4]
    assert _feed(sources, messages, 2) == [12, 11, 10, 9, 8, 7, 6, 5, 4, 3]
    assert _feed(sources, messages, 3) == [14]
    assert _feed(sources, messages, 4) == []
    none = follows.limit(0)
    assert _feed(ops.feed_sources(accounts, none), messages, 1) == [13]


def test_feeds_for_all_equal_single_viewer(small_feed):
    accounts, messages, follows = small_feed
    sources = ops.feed_sources(accounts, follows)
    every = ops.recent_feeds(sources, ops.newest_per_author(messages))
    for viewer in range(1, 5):
        got = [r.message_id for r in every.where(f"viewer_id = {viewer}").orderBy("rank").collect()]
        assert got == _feed(sources, messages, viewer)


def test_follow_requests_in_order(spark):
    follows = spark.createDataFrame([(1, 1, 2, _t(0))],
                                    "follow_id bigint, follower_id bigint, followee_id bigint, followed_at timestamp")
    reqs = spark.createDataFrame(
        [(10, 1, 2, _t(5), "unfollow"), (11, 1, 2, _t(6), "follow"), (12, 1, 2, _t(7), "follow"),
         (13, 3, 4, _t(1), "follow"), (14, 3, 4, _t(2), "unfollow"), (15, 5, 6, _t(3), "unfollow")],
        "request_id bigint, follower_id bigint, followee_id bigint, requested_at timestamp, op string")
    got = sorted(tuple(r) for r in ops.apply_follow_requests(follows, reqs).collect())
    assert got == [(11, 1, 2, _t(6))]


@pytest.mark.parametrize("name", ["follow", "unfollow", "apply_follow_requests"])
def test_updated_follows_are_written(spark, data_root, tmp_out, name):
    out = os.path.join(tmp_out, name)
    returned = getattr(plans, name)(spark, os.path.join(data_root, "sf0.001"), out)
    assert sorted(spark.read.parquet(out).collect()) == sorted(returned.collect()) != []


def test_post_messages_is_idempotent(spark, tmp_out, small_feed):
    _, messages, _ = small_feed
    store = os.path.join(tmp_out, "store")
    first = messages.where("message_id <= 6")
    plans.post_messages(spark, store, first)
    plans.post_messages(spark, store, messages)
    again = plans.post_messages(spark, store, messages)
    ids = sorted(r.message_id for r in again.collect())
    assert ids == list(range(1, 15))


def test_new_posts_change_the_feeds_once(spark, tmp_out, small_feed):
    accounts, messages, follows = small_feed
    tables = f"{tmp_out}/tables"
    accounts.write.parquet(f"{tables}/accounts.parquet")
    follows.write.parquet(f"{tables}/follows.parquet")
    store, early = f"{tmp_out}/store", F.col("message_id") < 12

    first = plans.new_posts_job(spark, tables, store, messages.where(early))
    assert {(r.viewer_id, r.change) for r in first.collect()} == {(1, "entered"), (2, "entered")}
    old = {(r.viewer_id, r.message_id) for r in spark.read.parquet(f"{store}/feeds").collect()}
    changes = plans.new_posts_job(spark, tables, store, messages.where(~early)).collect()
    assert {tuple(r) for r in changes if r.viewer_id == 1} == {(1, 13, "entered", 1, 1), (1, 12, "entered", 2, 2), (1, 2, "left", 10, 2), (1, 3, "left", 9, 2)}
    new = {(r.viewer_id, r.message_id) for r in spark.read.parquet(f"{store}/feeds").collect()}
    moved = {c: {(r.viewer_id, r.message_id) for r in changes if r.change == c} for c in ("entered", "left")}
    assert new == old - moved["left"] | moved["entered"]

    assert plans.new_posts_job(spark, tables, store, messages.where(~early)).isEmpty()
    assert spark.read.parquet(f"{store}/messages").count() == 14
    assert {(r.viewer_id, r.message_id) for r in spark.read.parquet(f"{store}/feeds").collect()} == new


def test_feed_candidates_are_dealt_out_before_they_are_sorted(spark):
    sources = spark.range(100).selectExpr("id AS viewer_id", "id % 7 AS author_id")
    newest = spark.range(70).selectExpr("id % 7 AS author_id", "1 AS rank", "id AS message_id", "TIMESTAMP '2025-01-01' AS created_at")
    plan = ops.recent_feeds(sources, newest)._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange"):]
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" not in below


def test_more_rows_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("tallyflow.operators.ordering.TASK_ROWS", 100)
    follows = spark.range(100).selectExpr("id AS follower_id", "(id + 1) % 100 AS followee_id")
    newest = spark.range(100).selectExpr("id AS author_id", "1 AS rank", "id AS message_id", "TIMESTAMP '2025-01-01' AS created_at")
    feeds = ops.recent_feeds(follows.toDF("viewer_id", "author_id"), newest, n=7)
    suggested = ops.follow_suggestions(spark.range(100).toDF("user_id"), follows)
    for df, tasks in ((feeds, 7), (suggested, 2)):
        assert f", {tasks}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()
        assert df.count() == 100
