"""Running values over sorted groups against window functions that gather whole groups."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyflow.operators.ordering import SortedGroups


def test_running_values_across_partitions(spark):
    # one group has most rows and lies in several partitions; a quarter of the values are missing
    rows = spark.range(4000).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 13)).alias("k"),
                                    F.xxhash64("id").alias("t"), F.when(F.col("id") % 4 > 0, F.col("id")).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep small partitions apart
    try:
        groups = SortedGroups(rows, ["k"], ["t"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert groups.rows.where("k = 'hot'").select("_pid").distinct().count() > 1
    got = groups.before(groups.before(groups.rows, "v", "last"), "v", "total", total=True).select("k", "t", "last", "total")
    earlier = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("k", "t", F.last("v", ignorenulls=True).over(earlier).alias("last"), F.coalesce(F.sum("v").over(earlier), F.lit(0)).alias("total"))
    assert got.count() == 4000 and got.exceptAll(want).isEmpty()
