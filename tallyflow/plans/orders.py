"""Order reports over ``orders``, ``customer`` and ``nation``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.plans.tables import table


def order_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and value by nation and market segment, for each nation, for each segment and overall.

    ``level`` names the grouping, so a missing nation or segment is told from a
    subtotal. Orders are summed for each customer before anything is joined,
    and a customer has one nation and segment, so one more pass gives all
    four levels, without counting distinct customers. Values are added as
    decimals, so that the same orders always give the same sums.
    """
    orders = (table(spark, data_dir, "orders").groupBy("o_custkey")
              .agg(F.count("*").alias("orders"), F.sum(F.col("o_totalprice").try_cast("decimal(28,6)")).alias("value")))
    customers = table(spark, data_dir, "customer").select("c_custkey", "c_nationkey", F.col("c_mktsegment").alias("segment"))
    nations = table(spark, data_dir, "nation").select("n_nationkey", F.col("n_name").alias("nation"))
    known = (orders.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
             .join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left"))
    level = (F.when(F.grouping_id() == 0, "nation_segment").when(F.grouping_id() == 1, "nation")
             .when(F.grouping_id() == 2, "segment").otherwise("total"))
    return (known.groupingSets([["nation", "segment"], ["nation"], ["segment"], []], "nation", "segment")
            .agg(level.alias("level"), F.sum("orders").alias("orders"), F.count("o_custkey").alias("customers"),
                 F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("value"))
            .select("level", "nation", "segment", "orders", "customers", "value"))


# Reference SQL (DuckDB dialect): each level counted for itself.
ORDER_SUBTOTALS_SQL = """
WITH o AS (SELECT n_name AS nation, c_mktsegment AS segment, o_custkey, o_totalprice
           FROM orders LEFT JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey)
""" + "UNION ALL".join(f"""
SELECT '{level}' AS level, {nation} AS nation, {segment} AS segment, count(*) AS orders, count(DISTINCT o_custkey) AS customers,
       CAST(coalesce(sum(CAST(o_totalprice AS DECIMAL(28,6))), 0) AS DOUBLE) AS value
FROM o GROUP BY ALL
""" for level, nation, segment in [("nation_segment", "nation", "segment"), ("nation", "nation", "CAST(NULL AS VARCHAR)"),
                                   ("segment", "CAST(NULL AS VARCHAR)", "segment"),
                                   ("total", "CAST(NULL AS VARCHAR)", "CAST(NULL AS VARCHAR)")])
