"""Connected components of id pairs, by alternating large-star and small-star rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.operators.graph import component_roots


def component_ids(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for each id of ``links (a, b)``: the smallest id it can reach.

    Ids are longs and not NULL. Only linked ids appear in the result. Every
    round is a distributed join, cut by a reliable checkpoint.
    """
    links = links.select("a", "b").checkpoint()
    ends = links.select(F.col("a").alias("pos")).union(links.select(F.col("b").alias("pos"))).distinct()
    roots = component_roots(ends, links.select(F.col("a").alias("src_pos"), F.col("b").alias("dst_pos")))
    return roots.select(F.col("pos").alias("id"), F.col("root_pos").alias("component_id"))
