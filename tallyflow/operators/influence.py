"""Ranking accounts by who follows them.

An account passes ``DAMPING`` of its influence on to the accounts it follows, in
equal shares, and every account gets an equal share of the rest. Accounts that
follow nobody share theirs out among all. These rules have one solution ``x``,
and iterating them approaches it.

The error is known at every step. If one more step changes no account by more
than ``e`` times the least share that an account gets from the start,
``(1 - DAMPING) / N``, then each influence is within ``e`` of the exact one, as a
ratio: a change of at most ``e * b`` leaves an error of at most ``e`` times the sum
of all that ``b`` brings in time, which is ``x`` itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.graph import IterationLimitError, observed_write
from tallyflow.session import scratch_path

DAMPING = 0.85


def author_influence(accounts: DataFrame, follows: DataFrame, max_error: float = 5e-4, max_rounds: int = 200) -> DataFrame:
    """``(user_id, followers, influence)`` for every account, followee and follower; influences sum to 1.

    Repeated follows count once and self-follows not at all. Each ``influence`` is within the share ``max_error`` of
    the exact value; :class:`IterationLimitError` is raised if ``max_rounds`` do not reach that.
    """
    spark, work = accounts.sparkSession, scratch_path(accounts.sparkSession, "influence")
    pairs = follows.select("follower_id", "followee_id")
    users = (accounts.select("user_id").union(pairs.select("follower_id")).union(pairs.select("followee_id"))
             .where("user_id IS NOT NULL").distinct())
    edges = pairs.where("follower_id <> followee_id").distinct().checkpoint(eager=True)
    followees = edges.groupBy(F.col("follower_id").alias("user_id")).agg(F.count("*").alias("followees"))
    followers = edges.groupBy(F.col("followee_id").alias("user_id")).agg(F.count("*").alias("followers"))
    known = (users.join(followees, "user_id", "left").join(followers, "user_id", "left")
             .select("user_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("followees", "followers")]).checkpoint(eager=True))
    n = known.count()
    if not n:
        return known.select("user_id", "followers", F.lit(0.0).alias("influence"))

    lost = F.sum(F.when(F.col("followees") == 0, F.col("influence")).otherwise(0.0)).alias("lost")
    state = observed_write(known.withColumn("influence", F.lit(1.0 / n)), f"{work}/round=0", lost)
    for number in range(max_rounds):
        held = spark.read.parquet(f"{work}/round={number}").select("user_id", "followees", "followers", "influence")
        shares = held.where("followees > 0").select(F.col("user_id").alias("follower_id"), (F.col("influence") / F.col("followees")).alias("share"))
        gained = edges.join(shares, "follower_id").groupBy(F.col("followee_id").alias("user_id")).agg(F.sum("share").alias("gained"))
        least = (1 - DAMPING) / n
        new = F.lit(least + DAMPING * state["lost"] / n) + DAMPING * F.coalesce("gained", F.lit(0.0))
        moved = F.max(F.abs(F.col("influence") - F.col("_old"))).alias("moved")
        step = (held.withColumnRenamed("influence", "_old").join(gained, "user_id", "left")
                .select("user_id", "followees", "followers", new.alias("influence"), "_old"))
        state = observed_write(step, f"{work}/round={number + 1}", lost, moved)
        if state["moved"] <= max_error * least:
            return spark.read.parquet(f"{work}/round={number + 1}").select("user_id", "followers", "influence")
    raise IterationLimitError(f"influence is not within {max_error} after {max_rounds} rounds")
