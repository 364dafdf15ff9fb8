"""Leaving out rows that a join would drop, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24


def with_likely_match(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """All ``rows`` whose ``columns`` equal those of a row of ``keys``, and few others.

    Every key sets one of 2^24 bits, and a row stays if its own bit is set. The
    bits travel to all tasks as at most 262,144 longs, however many keys there
    are; very many keys only let more rows through. An exact join has to follow.
    """
    def bit() -> Column:
        return F.xxhash64(*columns).bitwiseAND((1 << BITS) - 1)

    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bit").bitwiseAND(63).cast("int"))
    words = (keys.select(bit().alias("_bit")).groupBy(F.shiftright("_bit", 6).alias("_word")).agg(F.bit_or(one).alias("_set")))
    return (rows.withColumn("_bit", bit()).withColumn("_word", F.shiftright("_bit", 6)).join(F.broadcast(words), "_word")
            .where(F.getbit("_set", F.col("_bit").bitwiseAND(63).cast("int")) == 1).drop("_bit", "_word", "_set"))
