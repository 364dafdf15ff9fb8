"""Per-user trade counts over registration and trade lines.

The count is a full outer match: one row per user id seen on either side,
a user without trades counts 0 and a trade without a user keeps a NULL date.
Users and trades are stacked and aggregated once, so Spark combines each
user's rows map-side before the only shuffle; a user holding a third of all
trades reaches the exchange as one partial row per input task.

The two-stage form spreads each user's trades over salt buckets, counts per
(user, bucket), stores those partials and merges them per user later, so no
stage ever needs one user's trades in one place and stage one can be stored
and resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SortedGroups

from tallyflow.functions import digits_mod

USER_TAG, TRADE_TAG = 0, 1
TAG_NAMES = {USER_TAG: "USER", TRADE_TAG: "TRADE"}


def tag_name(tag) -> "F.Column":
    """The origin label of a tag code: 0 is ``USER``, 1 is ``TRADE``, else NULL."""
    c = F.col(tag) if isinstance(tag, str) else tag
    return F.when(c == USER_TAG, F.lit("USER")).when(c == TRADE_TAG, F.lit("TRADE"))


def tagged_union(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Stack parsed users and trades as ``(user_id, payload, tag, tag_name)``.

    A user row carries its ``reg_date`` as payload (tag 0), a trade row its
    ``trans_id`` (tag 1).
    """
    u = users.select("user_id", F.col("reg_date").alias("payload"), F.lit(USER_TAG).alias("tag"))
    t = trades.select("user_id", F.col("trans_id").alias("payload"), F.lit(TRADE_TAG).alias("tag"))
    return u.unionByName(t).withColumn("tag_name", tag_name("tag"))


def with_salt(trades: DataFrame, buckets: int = 10, by: str = "trans_id") -> DataFrame:
    """Add ``salt``: the digits of ``by`` modulo ``buckets``, 0 for non-digits.

    The bucket depends on the trade, not the user, so one user's trades
    spread over all buckets; it is a pure function of the row, so a retried
    task puts every row in the same bucket again.
    """
    return trades.withColumn("salt", digits_mod(F.col(by), buckets))


def with_hashed_salt(trades: DataFrame, buckets: int = 10) -> DataFrame:
    """Add ``salt``: a bucket hashed from where the line stands, ``file`` and ``line_no``.

    Spreads trades evenly whatever their ids look like, even if all lines
    share one id, and gives a line the same bucket in every run.
    """
    return trades.withColumn("salt", F.pmod(F.xxhash64("file", "line_no"), F.lit(buckets)).cast("int"))


def user_trade_counts(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Full outer match of users and trades: ``(user_id, reg_date, trans_count)``.

    ``reg_date`` is the greatest non-NULL date among the user's lines;
    ``trans_count`` counts every trade row, repeats included. Rows with a
    NULL ``user_id`` are ignored.
    """
    return _counts_with_dates(users.select("user_id", "reg_date"), trades, "user_id")


def _counts_with_dates(users: DataFrame, trades: DataFrame, *keys: str) -> DataFrame:
    """Trades counted and dates taken apart, each by its own aggregate, then matched by ``keys``.

    A greatest text date needs sorted input; kept apart from the trades, only
    the user lines are sorted and the trades are counted by hash. Both
    aggregates leave their rows where the match needs them.
    """
    counts = trades.where(F.col("user_id").isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("trans_count"))
    dates = users.where(F.col("user_id").isNotNull()).groupBy(*keys).agg(F.max("reg_date").alias("reg_date"))
    return (dates.join(counts, list(keys), "full")
            .select(*keys, "reg_date", F.coalesce("trans_count", F.lit(0)).cast("long").alias("trans_count")))


def partial_trade_counts(users: DataFrame, salted_trades: DataFrame) -> DataFrame:
    """Stage one: ``(user_id, salt, reg_date, trans_count)`` per user and bucket.

    User rows sit in bucket 0; a bucket row exists when at least one line of
    the user landed there.
    """
    dated = users.select("user_id", F.lit(0).alias("salt"), "reg_date")
    return _counts_with_dates(dated, salted_trades.withColumn("salt", F.col("salt").cast("int")), "user_id", "salt")


def merge_trade_counts(partials: DataFrame) -> DataFrame:
    """Stage two: one row per user from stored partials.

    ``reg_date`` is the greatest partial date that is neither NULL nor empty;
    ``trans_count`` the sum of the partial counts.
    """
    return (partials.groupBy("user_id")
            .agg(F.max(F.when(F.col("reg_date") != "", F.col("reg_date"))).alias("reg_date"),
                 F.sum("trans_count").cast("long").alias("trans_count")))


def salted_trade_counts(users: DataFrame, trades: DataFrame, buckets: int = 10) -> DataFrame:
    """The counts of :func:`user_trade_counts`, through bucketed partials."""
    return merge_trade_counts(partial_trade_counts(users, with_salt(trades, buckets)))


def unmatched_trade_users(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Users seen on one side only: ``(user_id, side, lines)``.

    ``side`` is ``trade_only`` (trades but no registration) or ``user_only``
    (registered, never traded); ``lines`` counts that side's lines.
    """
    u = users.select("user_id", F.lit(False).alias("_trade"))
    t = trades.select("user_id", F.lit(True).alias("_trade"))
    per_user = (u.unionByName(t).where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count_if(~F.col("_trade")).alias("_users"),
                     F.count_if(F.col("_trade")).alias("_trades")))
    return (per_user.where((F.col("_users") == 0) | (F.col("_trades") == 0))
            .select("user_id",
                    F.when(F.col("_users") == 0, F.lit("trade_only")).otherwise(F.lit("user_only")).alias("side"),
                    F.greatest("_users", "_trades").alias("lines")))


def top_trading_users(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most trades: ``(rank, user_id, reg_date, trans_count)``.

    Ties go to the smaller ``user_id``; the sort and cut run as one
    take-ordered step, so only ``k`` rows per task cross the network.
    """
    top = counts.orderBy(F.desc("trans_count"), F.asc("user_id")).limit(k)
    return _ranked(top, [F.desc("trans_count"), F.asc("user_id")]).select(
        "rank", "user_id", "reg_date", "trans_count")


def bucket_histogram(salted_trades: DataFrame, bucket: str = "salt") -> DataFrame:
    """Rows per bucket, and how many belong to the hottest user.

    ``(bucket, rows, hot_rows)``; the hottest user has the most rows, ties to
    the smaller ``user_id``. The hottest user is found by an aggregate and a
    one-row cut, then matched with a broadcast of that single row.
    """
    per_user = salted_trades.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    hot = (per_user.orderBy(F.desc("_n"), F.asc("user_id")).limit(1)
           .select(F.col("user_id").alias("_hot_user")))
    joined = salted_trades.join(F.broadcast(hot), F.col("user_id") == F.col("_hot_user"), "left")
    return (joined.groupBy(F.col(bucket).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count("_hot_user").alias("hot_rows")))


def approx_trading_users(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct trading users (HyperLogLog++), as ``users`` double."""
    return trades.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def _ranked(top: DataFrame, order) -> DataFrame:
    """Number an already-cut, bounded result 1..n in ``order``."""
    from pyspark.sql import Window
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def cohort_trades(users: DataFrame, trades: DataFrame) -> DataFrame:
    """Active users, trades and amount for each registration month and trade month.

    Trades that repeat user, id, amount and date are one trade. The cohort is
    the month of a user's greatest ``reg_date``, NULL if that doesn't start
    with a valid date or the user never registered. Trades are summed per user
    and month before users are joined, so a hot user is one row for each month.
    """
    date = F.col("reg_date")
    valid = date.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & F.try_to_date(F.substring(date, 1, 10), "yyyy-MM-dd").isNotNull()
    cohorts = (users.groupBy("user_id").agg(F.max("reg_date").alias("reg_date"))
               .select("user_id", F.when(valid, F.substring(date, 1, 7)).alias("cohort_month")))
    monthly = (trades.select("user_id", "trans_id", "amount", "trans_date").distinct()
               .groupBy("user_id", F.date_format("trans_date", "yyyy-MM").alias("trade_month"))
               .agg(F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("amount")))
    return (monthly.join(cohorts, "user_id", "left").groupBy("cohort_month", "trade_month")
            .agg(F.count(F.lit(1)).alias("active_users"), F.sum("trades").alias("trades"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")))


def trade_statements(trades: DataFrame) -> DataFrame:
    """``(user_id, entry, trans_id, trans_date, amount, balance)``: each user's trades in order, with the running sum of amounts.

    Trades that are equal in all these fields are one. They go by date, id and
    amount, missing ones last. Entries and balances are running values over
    sorted rows, so a user with most of all trades is spread over many tasks.
    """
    fields = ["trans_date", "trans_id", "amount"]
    once = trades.select("user_id", *fields).distinct().withColumns(
        {"_one": F.lit(1).cast("long"), "_value": F.coalesce("amount", F.lit(0)).cast("decimal(18,2)")})
    groups = SortedGroups(once, ["user_id"], [F.col(c).asc_nulls_last() for c in fields])
    counted = groups.before(groups.before(groups.rows, "_one", "_entries", total=True), "_value", "_sum", total=True)
    return counted.select("user_id", (F.col("_entries") + 1).alias("entry"), "trans_id", "trans_date", "amount",
                          (F.col("_sum") + F.col("_value")).cast("decimal(28,2)").alias("balance"))
