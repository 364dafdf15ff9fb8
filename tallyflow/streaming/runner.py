"""Stream sources and a runner that drives a query until its input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


MAX_FILES_PER_BATCH = 256


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """A parquet table as a stream: a folder of part files, or a single file.

    Files are picked up in the order they appear; ``max_files_per_trigger``
    bounds a micro-batch.
    """
    schema = spark.read.parquet(path).schema
    # written as a pattern the name may be a file's, which a stream does not take otherwise
    folder, _, name = path.rstrip("/").rpartition("/")
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
            .parquet(f"{folder}/{{{name}}}"))


def run_available(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "append", name: str | None = None) -> None:
    """Run ``stream`` over everything available now, then stop.

    ``on_batch(batch_df, batch_id)`` must be idempotent per ``batch_id``: a
    restart replays the last unfinished micro-batch.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
