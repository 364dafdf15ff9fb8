"""Results for each key that stay right however late and in whatever order rows arrive.

A late row can change a result of any age, so no state ever expires. Each
micro-batch stores its own rows, and derives anew the results of the keys it
has rows for, from all their rows so far. Keys without new rows cost nothing.

Micro-batch ``b`` writes to ``batch_id=b`` with overwrite and reads no later
batch, so one that is replayed after a stop replaces its own output. A key's
current results are those of the last batch that has rows for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyflow.sources.files import path_exists
from tallyflow.streaming.runner import run_available


def _stored(spark: SparkSession, out: str, schema: StructType, until: int) -> DataFrame:
    """All rows of the micro-batches up to ``until``, with their ``batch_id``."""
    numbered, folder = StructType([*schema.fields, StructField("batch_id", IntegerType())]), f"{out}/rows"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], numbered)
    return spark.read.schema(numbered).parquet(folder).where(F.col("batch_id") <= until)


def maintain_by_key(spark: SparkSession, rows: DataFrame, key: str, derive: Callable[[DataFrame], DataFrame],
                    out: str, checkpoint: str) -> DataFrame:
    """Run the stream ``rows`` and return ``derive`` of all rows that arrived so far.

    ``derive`` takes whole keys, without repeated rows, and keeps the column ``key``. Rows without a key are left out.
    """
    out, schema = out.rstrip("/"), rows.schema

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.where(F.col(key).isNotNull()).distinct().write.mode("overwrite").parquet(f"{out}/rows/batch_id={batch_id}")
        stored = _stored(spark, out, schema, batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select(key).distinct()
        derived = derive(stored.join(touched, key, "left_semi").drop("batch_id").distinct())
        derived.write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")

    run_available(rows, checkpoint, apply)
    if not path_exists(spark, f"{out}/results"):
        return derive(spark.createDataFrame([], schema))
    last = _stored(spark, out, schema, 1 << 30).groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{out}/results").join(last, [key, "batch_id"], "left_semi").drop("batch_id")
