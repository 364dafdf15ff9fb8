"""Influence in the follow graph against solving its equations directly."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tallyflow.operators.graph import IterationLimitError
from tallyflow.operators.influence import author_influence
from tallyflow.plans import feed as plans


def solve(accounts, follows):
    edges = {(a, b) for a, b in follows if a != b}
    users = sorted({*accounts, *(u for edge in follows for u in edge)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    share = np.zeros((n, n))
    for a, b in edges:
        share[at[b], at[a]] = 1
    followers, followees = share.sum(axis=1), share.sum(axis=0)
    share = np.where(followees > 0, share / np.maximum(followees, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))
    return {u: (followers[i], exact[i]) for u, i in at.items()}


def check(rows, want):
    assert {r.user_id: r.followers for r in rows} == {u: f for u, (f, _) in want.items()}
    assert all(abs(r.influence / want[r.user_id][1] - 1) < 1e-3 for r in rows)
    assert abs(sum(r.influence for r in rows) - 1) < 1e-3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    accounts, follows = (spark.read.parquet(f"{data_dir}/{t}.parquet").collect() for t in ("accounts", "follows"))
    check(plans.author_influence(spark, data_dir).collect(), solve([r.user_id for r in accounts], [(r.follower_id, r.followee_id) for r in follows]))


def test_slow_cycle_and_limit(spark):
    edges = [(1, 2), (2, 1), (3, 1), (3, 1), (4, 4), (5, 6)]
    accounts = spark.createDataFrame([(i,) for i in (1, 2, 9)], "user_id long")
    follows = spark.createDataFrame(edges, "follower_id long, followee_id long")
    check(author_influence(accounts, follows).collect(), solve([1, 2, 9], edges))
    with pytest.raises(IterationLimitError):
        author_influence(accounts, follows, max_rounds=3)
    assert author_influence(accounts.limit(0), follows.limit(0)).count() == 0
