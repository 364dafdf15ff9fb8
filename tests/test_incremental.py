"""Stored totals and summaries to which new files are added."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tallyflow.plans import incremental
from tallyflow.sources import records


def test_quantiles_stay_within_their_error(spark, data_root, tmp_out):
    lines = spark.read.parquet(f"{data_root}/sf0.01/trade_lines.parquet")
    third = F.pmod(F.xxhash64("file"), F.lit(3))
    for batch in (0, 1, 2):
        got = incremental.fold_amount_batch(spark, tmp_out, lines.where(third == batch)).collect()
    again = incremental.fold_amount_batch(spark, tmp_out, lines.where(third == 1)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)

    amounts = defaultdict(list)
    for r in records.read_trades(lines, "drop").where("amount IS NOT NULL").select(F.date_format("trans_date", "yyyy-MM").alias("m"), "amount").collect():
        amounts[r.m].append(r.amount)
    assert {r.trade_month: r.amounts for r in got} == {m: len(a) for m, a in amounts.items()}
    assert max(map(len, amounts.values())) > incremental.SKETCH_SIZE // 4
    for row in got:
        own = amounts[row.trade_month]
        for column, q in incremental.AMOUNT_QUANTILES.items():
            assert sum(a < row[column] for a in own) <= (q + 0.005) * len(own)
            assert sum(a <= row[column] for a in own) >= (q - 0.005) * len(own)


def test_adding_counts_twice_changes_nothing(spark, tmp_out):
    lines = spark.createDataFrame([("f1", 1, "1,a,2.00,2024-01-01"), ("f1", 2, "2,b,2.00,2024-01-01"), ("f2", 1, "3,a,1.00,2024-01-02")],
                                  "file string, line_no long, line string")
    trades, words = f"{tmp_out}/trades", f"{tmp_out}/words"
    for batch in ("f1", "f2", "f2", "f1"):
        counts = incremental.fold_trade_batch(spark, trades, lines.where(F.col("file") == batch))
        totals = incremental.fold_word_batch(spark, words, lines.where(F.col("file") == batch))
    assert {r.user_id: r.trans_count for r in counts.collect()} == {"a": 2, "b": 1}
    assert {r.word: r["count"] for r in totals.collect()}["2.00"] == 2
