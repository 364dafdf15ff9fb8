"""Running trade and token counts over streams of text lines.

The counts are streaming aggregations whose state lives in the checkpoint;
each micro-batch rewrites the result table from the complete aggregate, so
replaying a micro-batch after a restart cannot double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators import words as word_ops
from tallyflow.sources import records
from tallyflow.streaming.runner import run_available


def trade_counts_stream(lines: DataFrame) -> DataFrame:
    """Streaming ``(user_id, trans_count)`` over well-formed trade lines."""
    trades = records.read_trades(lines, on_malformed="drop")
    return trades.groupBy("user_id").agg(F.count(F.lit(1)).alias("trans_count"))


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Streaming ``(word, count)`` over comma-token lines."""
    return word_ops.word_counts(word_ops.tokenize(lines))


def maintain_table(spark: SparkSession, aggregate: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep ``out`` equal to the complete aggregate after every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(aggregate, checkpoint, write, output_mode="complete")
    return spark.read.parquet(out)


def maintain_top_words(spark: SparkSession, lines: DataFrame, out: str, checkpoint: str,
                       k: int = 100) -> DataFrame:
    """Keep ``out/counts`` and the ranked ``out/top`` current after every micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.checkpoint(eager=True)
        counts.write.mode("overwrite").parquet(f"{out}/counts")
        word_ops.top_words(counts, k).write.mode("overwrite").parquet(f"{out}/top")

    run_available(word_counts_stream(lines), checkpoint, write, output_mode="complete")
    return spark.read.parquet(f"{out}/top")
