"""Folding new batches of input files into stored totals.

Stored totals live in a versioned store (:mod:`tallyflow.sources.store`)
together with the names of the files already folded in. A fold reads the
current totals, counts only the batch files not yet in the ledger, merges
both with one aggregation, writes the next version and records the files.
Refolding a batch that is already recorded changes nothing, and the result
always equals a full recount over every folded file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import paths as path_ops
from tallyflow.operators import trades as trade_ops
from tallyflow.operators import words as word_ops
from tallyflow.sources import records, sinks, store

AMOUNT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_SIZE = 2048


def _fresh(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    done = store.ledger(spark, root).where(F.col("file").isNotNull()).select("file").distinct()
    return batch_lines.join(done, "file", "left_anti")


def init_trade_store(spark: SparkSession, root: str, counts: DataFrame, files: DataFrame) -> None:
    """Start a trade-count store at version 0 from ``counts`` over ``files`` (column ``file``)."""
    sinks.write_counts(counts, store.data_path(root, 0))
    store.commit(spark, root, 0, files)


def read_trade_store(spark: SparkSession, root: str) -> DataFrame:
    """The current stored counts ``(user_id, reg_date, trans_count)``."""
    version = store.current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], "user_id string, reg_date string, trans_count bigint")
    return sinks.read_counts(spark, f"{store.data_path(root, version)}/part-*")


def fold_trade_batch(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Fold trade lines of new files into the stored per-user counts.

    ``trans_count`` becomes stored plus batch count; ``reg_date`` stays the
    stored one; users first seen in the batch get a row with a NULL date.
    Returns the current counts after the fold.
    """
    version = store.current_version(spark, root)
    fresh = _fresh(spark, root, batch_lines).checkpoint(eager=True)
    if fresh.isEmpty():
        return read_trade_store(spark, root)
    batch = trade_ops.user_trade_counts(
        spark.createDataFrame([], "user_id string, reg_date string"),
        records.read_trades(fresh, on_malformed="drop"))
    merged = (read_trade_store(spark, root).unionByName(batch)
              .groupBy("user_id")
              .agg(F.max("reg_date").alias("reg_date"), F.sum("trans_count").cast("long").alias("trans_count")))
    nxt = 0 if version is None else version + 1
    sinks.write_counts(merged, store.data_path(root, nxt))
    store.commit(spark, root, nxt, fresh.select("file"))
    return read_trade_store(spark, root)


def init_word_store(spark: SparkSession, root: str, counts: DataFrame, files: DataFrame) -> None:
    """Start a word-count store at version 0 from ``(word, count)`` over ``files``."""
    counts.write.mode("overwrite").parquet(store.data_path(root, 0))
    store.commit(spark, root, 0, files)


def read_word_store(spark: SparkSession, root: str) -> DataFrame:
    """The current stored corpus totals ``(word, count)``."""
    version = store.current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], "word string, count bigint")
    return spark.read.parquet(store.data_path(root, version))


def fold_word_batch(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Fold token counts of new text files into the stored corpus totals."""
    version = store.current_version(spark, root)
    fresh = _fresh(spark, root, batch_lines).checkpoint(eager=True)
    if fresh.isEmpty():
        return read_word_store(spark, root)
    batch = word_ops.word_counts(word_ops.tokenize(fresh))
    merged = (read_word_store(spark, root).unionByName(batch)
              .groupBy("word").agg(F.sum("count").cast("long").alias("count"))
              .checkpoint(eager=True))
    nxt = 0 if version is None else version + 1
    merged.write.mode("overwrite").parquet(store.data_path(root, nxt))
    store.commit(spark, root, nxt, fresh.select("file"))
    return read_word_store(spark, root)


def read_amount_quantiles(spark: SparkSession, root: str, quantiles: dict[str, float] = AMOUNT_QUANTILES) -> DataFrame:
    """``(trade_month, amounts, ...)``: the number of amounts of each month, and a column for each of the ``quantiles``."""
    version = store.current_version(spark, root)
    if version is None:
        stored = spark.createDataFrame([], "trade_month string, sketch binary")
    else:
        stored = spark.read.parquet(store.data_path(root, version))
    return stored.select("trade_month", F.kll_sketch_get_n_double("sketch").alias("amounts"),
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).cast("decimal(18,2)").alias(c) for c, q in quantiles.items()])


def fold_amount_batch(spark: SparkSession, root: str, batch_lines: DataFrame) -> DataFrame:
    """Add the trade amounts of new files to the stored summaries of each month.

    A summary is a quantile sketch of bounded size. With ``SKETCH_SIZE`` items to
    a level, the rank of an estimate is off by about 0.1 % of the month's amounts,
    however many batches were added. Only the lines of files not in the ledger are read. Returns the
    quantiles after the fold.
    """
    version = store.current_version(spark, root)
    fresh = _fresh(spark, root, batch_lines)
    files = fresh.select("file").distinct().checkpoint(eager=True)
    if not files.isEmpty():
        trades = records.read_trades(fresh, on_malformed="drop").where("amount IS NOT NULL")
        sketches = (trades.groupBy(F.date_format("trans_date", "yyyy-MM").alias("trade_month"))
                    .agg(F.kll_sketch_agg_double(F.col("amount").cast("double"), F.lit(SKETCH_SIZE)).alias("sketch")))
        if version is not None:
            sketches = (sketches.unionByName(spark.read.parquet(store.data_path(root, version)))
                        .groupBy("trade_month").agg(F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
        nxt = 0 if version is None else version + 1
        sketches.write.mode("overwrite").parquet(store.data_path(root, nxt))
        store.commit(spark, root, nxt, files)
    return read_amount_quantiles(spark, root)


_PERIODS = "path string, from_seq long, to_seq long, data string, writes long"


def read_path_history(spark: SparkSession, root: str) -> DataFrame:
    """``(path, from_seq, to_seq, data, writes)``: every value that each path held, in the batches applied so far."""
    version = store.current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], _PERIODS)
    ended = [f"{store.data_path(root, v)}/ended" for v in range(version + 1)]
    return spark.read.schema(_PERIODS).parquet(*ended, f"{store.data_path(root, version)}/holding")


def apply_path_batch(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Add a batch of path writes to the stored history; return the whole history.

    Each version stores the periods that ended in its batch, which never change
    again, and all periods that still hold. The ledger notes the last ``seq`` of
    each batch, and writes up to the last one noted are left out, so a batch that is applied again changes nothing.
    """
    version = store.current_version(spark, root)
    applied = None if version is None else store.ledger(spark, root).agg(F.max(F.col("file").cast("long"))).first()[0]
    fresh = log if applied is None else log.where(F.col("seq") > applied)
    last = fresh.agg(F.max("seq")).first()[0]
    if last is not None:
        holding = None if version is None else spark.read.schema(_PERIODS).parquet(f"{store.data_path(root, version)}/holding")
        nxt = 0 if version is None else version + 1
        touched = fresh.select("path").distinct()
        periods = path_ops.value_periods(fresh, None if holding is None else holding.join(touched, "path", "left_semi")).checkpoint()
        still = periods.where("to_seq IS NULL")
        if holding is not None:
            still = still.union(holding.join(touched, "path", "left_anti").select(still.columns))
        periods.where("to_seq IS NOT NULL").write.mode("overwrite").parquet(f"{store.data_path(root, nxt)}/ended")
        still.write.mode("overwrite").parquet(f"{store.data_path(root, nxt)}/holding")
        store.commit(spark, root, nxt, [str(last)])
    return read_path_history(spark, root)
